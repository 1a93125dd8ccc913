WITH rates AS (FROM exchange_rates),
closes AS (
    SELECT currency_symbol, last_day(rate_date) AS day, arg_max(exchange_rate, rate_date) AS rate
    FROM rates
    GROUP BY ALL
),
days AS (SELECT DISTINCT day FROM closes),
$standings,
outcomes AS (
    SELECT known.day + 1 AS month_start,
           (later.rate::DECIMAL(19, 6) - known.rate) / known.rate * 100 AS outcome,
           rank() OVER (PARTITION BY known.day ORDER BY place) <= 10 AS leads
    FROM (FROM closes JOIN standings USING (currency_symbol, day)) known
    JOIN closes later
      ON later.currency_symbol = known.currency_symbol AND later.day = last_day(known.day + 1)
    WHERE known.rate <> 0
)
SELECT month_start, count(*) FILTER (leads) AS leader_count,
       count(*) FILTER (leads AND outcome > 0) AS leader_risen,
       avg(outcome) FILTER (leads) AS leader_return, count(*) AS market_count,
       count(*) FILTER (outcome > 0) AS market_risen, avg(outcome) AS market_return
FROM outcomes
GROUP BY ALL
