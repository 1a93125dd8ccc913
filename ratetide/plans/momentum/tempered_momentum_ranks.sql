WITH rates AS (FROM exchange_rates),
$steps,
$streaks,
tempered AS (
    SELECT currency_symbol,
           round(list_avg(list(perc_change) || repeat([0], 10))::DECIMAL(38, 12), 4)::DOUBLE
               AS tempered_change
    FROM streaks
    GROUP BY ALL
)
SELECT * EXCLUDE (avg_cons_pos_days),
       rank() OVER (ORDER BY avg_cons_perc_change DESC) AS avg_cons_perc_change_rank,
       rank() OVER (ORDER BY tempered_change DESC) AS tempered_change_rank
FROM momentum JOIN tempered USING (currency_symbol)
