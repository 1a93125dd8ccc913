WITH rates AS (FROM exchange_rates),
$steps,
$streaks,
months AS (
    SELECT date_trunc('month', end_date)::DATE AS month_start, currency_symbol,
           count(*) AS streak_count,
           round(avg(perc_change)::DECIMAL(38, 12), 4)::DOUBLE AS avg_cons_perc_change
    FROM streaks
    WHERE start_rate <> 0
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY month_start ORDER BY avg_cons_perc_change DESC) AS month_rank
FROM months
QUALIFY month_rank <= 5
