WITH rates AS (FROM exchange_rates),
$steps,
$streaks,
-- On each rising row, its streak as far as it has got.
partial AS (
    SELECT currency_symbol, rate_date, rate_date = end_date AS is_whole,
           1 + row_number() OVER (PARTITION BY currency_symbol, streak_group ORDER BY n) AS days,
           (exchange_rate::DECIMAL(19, 6) - start_rate) / start_rate * 100 AS gain
    FROM rises JOIN streaks USING (currency_symbol, streak_group)
    WHERE start_rate <> 0
)
SELECT currency_symbol, rate_date,
       count(*) FILTER (is_whole) OVER earlier + (days IS NOT NULL)::INT AS streak_count,
       (coalesce(sum(days) FILTER (is_whole) OVER earlier, 0) + coalesce(days, 0))
           / nullif(streak_count, 0) AS avg_cons_pos_days,
       (coalesce(sum(gain) FILTER (is_whole) OVER earlier, 0) + coalesce(gain, 0))
           / nullif(streak_count, 0) AS avg_cons_perc_change,
       avg(abs(pct_change)) OVER so_far AS avg_daily_volatility,
       avg((pct_change > 0)::INT) OVER so_far AS net_trend_strength
FROM steps LEFT JOIN partial USING (currency_symbol, rate_date)
WINDOW so_far AS (PARTITION BY currency_symbol ORDER BY n),
       earlier AS (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
