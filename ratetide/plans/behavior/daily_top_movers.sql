WITH rates AS (FROM exchange_rates),
$steps,
moves AS (
    SELECT rate_date, currency_symbol, if(pct_change > 0, 'gainer', 'loser') AS side,
           round(pct_change::DECIMAL(38, 13), 5)::DOUBLE AS pct_change
    FROM returns
)
SELECT *, rank() OVER (PARTITION BY rate_date, side ORDER BY abs(pct_change) DESC) AS mover_rank
FROM moves
WHERE pct_change <> 0
QUALIFY mover_rank <= 5
