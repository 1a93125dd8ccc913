WITH rates AS (FROM exchange_rates),
$steps,
between_two AS (
    SELECT own.currency_symbol, own.rate_date, own.exchange_rate, own.prev_rate,
           later.exchange_rate AS next_rate
    FROM steps own
    JOIN steps later ON later.currency_symbol = own.currency_symbol AND later.n = own.n + 1
)
SELECT *, CASE WHEN exchange_rate < 0 THEN 'negative' WHEN exchange_rate = 0 THEN 'zero'
               WHEN exchange_rate < prev_rate THEN 'too_low' ELSE 'too_high' END AS kind
FROM between_two
WHERE prev_rate > 0 AND next_rate > 0
  AND (exchange_rate > 3 * greatest(prev_rate, next_rate)::DECIMAL(20, 6)
       OR 3 * exchange_rate::DECIMAL(20, 6) < least(prev_rate, next_rate))
