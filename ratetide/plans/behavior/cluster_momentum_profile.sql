WITH rates AS (FROM exchange_rates),
$steps,
$streaks,
periods AS (SELECT *, 'ever' AS period FROM returns),
$behavior
SELECT volatility_cluster, trend_cluster, count(DISTINCT currency_symbol) AS symbols,
       count(streak_length) AS streaks, avg(streak_length) AS avg_streak_length,
       avg(perc_change) AS avg_streak_change
FROM behavior LEFT JOIN (FROM streaks WHERE start_rate <> 0) USING (currency_symbol)
GROUP BY ALL
