WITH rates AS (FROM exchange_rates),
$steps,
$streaks,
placed AS (
    SELECT * EXCLUDE (streak_count),
           (SELECT 1 + count(*) FROM momentum other
            WHERE other.avg_cons_pos_days > own.avg_cons_pos_days) AS avg_cons_pos_days_rank,
           (SELECT 1 + count(*) FROM momentum other
            WHERE other.avg_cons_perc_change > own.avg_cons_perc_change)
               AS avg_cons_perc_change_rank
    FROM momentum own
)
SELECT * EXCLUDE (place)
FROM (SELECT *, unnest([avg_cons_pos_days_rank, avg_cons_perc_change_rank]) AS place FROM placed)
WHERE place <= 5
