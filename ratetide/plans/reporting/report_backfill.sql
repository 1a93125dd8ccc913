WITH rates AS (FROM exchange_rates),
days AS (SELECT DATE '2025-05-31' + range::INT AS day FROM range(31)),
$standings
SELECT today.day AS report_date, today.currency_symbol, today.mean_gain AS avg_cons_perc_change,
       today.place AS avg_cons_perc_change_rank, eve.place AS yesterday_avg_cons_perc_change_rank
FROM standings today
LEFT JOIN standings eve ON eve.currency_symbol = today.currency_symbol AND eve.day = today.day - 1
WHERE today.day >= DATE '2025-06-01' AND today.place <= 10
