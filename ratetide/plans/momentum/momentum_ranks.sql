WITH rates AS (FROM exchange_rates),
$steps,
$streaks
SELECT *, rank() OVER (ORDER BY avg_cons_pos_days DESC) AS avg_cons_pos_days_rank,
       rank() OVER (ORDER BY avg_cons_perc_change DESC) AS avg_cons_perc_change_rank
FROM momentum
