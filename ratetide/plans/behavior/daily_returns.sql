WITH rates AS (FROM exchange_rates),
$steps
SELECT currency_symbol, rate_date, pct_change, rate_date - prev_date AS gap_days FROM returns
