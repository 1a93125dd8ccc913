-- From steps: successive rises keep the same distance between their two row numbers.
rises AS (
    SELECT *, n - row_number() OVER (PARTITION BY currency_symbol ORDER BY n) AS streak_group
    FROM steps
    WHERE exchange_rate > prev_rate
),
streaks AS (
    SELECT currency_symbol, streak_group, max(n) - min(n) + 2 AS streak_length,
           arg_min(rate_date, n) AS start_date, arg_max(rate_date, n) AS end_date,
           arg_min(prev_rate, n) AS base_rate, bool_or(is_last) AS is_open,
           arg_min(exchange_rate, n) AS start_rate, arg_max(exchange_rate, n) AS end_rate,
           (end_rate::DECIMAL(19, 6) - start_rate) / nullif(start_rate, 0) * 100 AS perc_change
    FROM rises
    GROUP BY currency_symbol, streak_group
),
momentum AS (
    SELECT currency_symbol, count(*) AS streak_count,
           round(avg(streak_length)::DECIMAL(38, 12), 4)::DOUBLE AS avg_cons_pos_days,
           round(avg(perc_change)::DECIMAL(38, 12), 4)::DOUBLE AS avg_cons_perc_change
    FROM streaks
    WHERE start_rate <> 0
    GROUP BY ALL
)
