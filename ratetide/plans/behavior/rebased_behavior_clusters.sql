-- Whole millionths keep the comparison of two cross rates exact.
WITH units AS (
    SELECT *, (exchange_rate::DECIMAL(38, 6) * 1000000)::HUGEINT AS amount FROM exchange_rates
),
fractions AS (
    SELECT own.currency_symbol, own.amount * lag(base.amount) OVER days AS later,
           lag(own.amount) OVER days * base.amount AS earlier
    FROM units own JOIN units base USING (rate_date)
    WHERE base.currency_symbol = 'QVD' AND base.amount <> 0 AND own.currency_symbol <> 'QVD'
    WINDOW days AS (PARTITION BY own.currency_symbol ORDER BY rate_date)
),
periods AS (
    SELECT currency_symbol, (later - earlier) / earlier * 100 AS pct_change, 'ever' AS period
    FROM fractions
    WHERE earlier <> 0
),
$behavior
SELECT * EXCLUDE (period) FROM behavior
