-- From rates and report_day: the leaders on all rows, with their rank on the eve of that day.
days AS (SELECT report_date - 1 AS day FROM report_day UNION ALL SELECT DATE 'infinity'),
$standings,
report AS (
    SELECT (FROM report_day) AS report_date, currency_symbol,
           today.mean_gain AS avg_cons_perc_change, today.place AS avg_cons_perc_change_rank,
           eve.place AS yesterday_avg_cons_perc_change_rank
    FROM (FROM standings WHERE isinf(day) AND place <= 10) today
    LEFT JOIN (FROM standings WHERE isfinite(day)) eve USING (currency_symbol)
)
