WITH rates AS (FROM exchange_rates),
days AS (SELECT DATE '2025-06-30' - 1 AS day),
$standings
SELECT currency_symbol, place AS yesterday_avg_cons_perc_change_rank FROM standings
