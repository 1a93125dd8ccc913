WITH rates AS (FROM exchange_rates),
$steps,
$streaks,
lengths AS (SELECT unnest(generate_series(2, max(streak_length))) AS reached FROM streaks),
counts AS (
    SELECT reached,
           count(*) FILTER (streak_length = reached AND NOT is_open) AS ended,
           count(*) FILTER (streak_length = reached AND is_open) AS still_open,
           count(*) FILTER (streak_length > reached) AS continued
    FROM lengths JOIN streaks ON streak_length >= reached
    GROUP BY reached
)
SELECT reached AS streak_length, ended, still_open, continued,
       continued / nullif(continued + ended, 0) AS continuation_share
FROM counts
