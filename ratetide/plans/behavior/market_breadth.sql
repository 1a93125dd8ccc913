WITH rates AS (FROM exchange_rates),
$steps,
$streaks,
depths AS (
    SELECT currency_symbol, n,
           row_number() OVER (PARTITION BY currency_symbol, streak_group ORDER BY n) AS depth
    FROM rises
)
SELECT rate_date, count(*) FILTER (exchange_rate > prev_rate) AS rising,
       count(*) FILTER (exchange_rate < prev_rate) AS falling,
       count(*) FILTER (exchange_rate = prev_rate) AS flat, count(*) FILTER (n = 1) AS first_seen,
       count(*) FILTER (depth >= 3) AS in_long_streak, avg(abs(pct_change)) AS avg_abs_return
FROM steps LEFT JOIN depths USING (currency_symbol, n)
GROUP BY ALL
