WITH rates AS (FROM exchange_rates),
$steps,
periods AS (SELECT *, year(rate_date) * 12 + month(rate_date) AS period FROM returns),
$behavior,
moves AS (
    SELECT a.volatility_cluster AS from_volatility, a.trend_cluster AS from_trend,
           b.volatility_cluster AS to_volatility, b.trend_cluster AS to_trend,
           count(*) AS transitions
    FROM behavior a
    JOIN behavior b ON a.currency_symbol = b.currency_symbol AND a.period + 1 = b.period
    GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_volatility, from_trend)
           AS transition_share
FROM moves
