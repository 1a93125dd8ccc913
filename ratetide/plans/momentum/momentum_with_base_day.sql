WITH rates AS (FROM exchange_rates),
$steps,
$streaks
SELECT currency_symbol, count(*) AS streak_count,
       round(avg((end_rate - base_rate) / base_rate * 100)::DECIMAL(38, 12), 4)::DOUBLE
           AS avg_full_change,
       rank() OVER (ORDER BY avg_full_change DESC) AS avg_full_change_rank
FROM streaks
WHERE base_rate > 0
GROUP BY currency_symbol
