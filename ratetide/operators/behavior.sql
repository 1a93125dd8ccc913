-- From periods, which are returns with a period column: the metrics and clusters of each period.
behavior AS (
    SELECT currency_symbol, period, count(*) AS return_count,
           round(avg(abs(pct_change))::DECIMAL(38, 12), 5)::DOUBLE AS avg_daily_volatility,
           round(avg((pct_change > 0)::INT)::DECIMAL(38, 12), 5)::DOUBLE AS net_trend_strength,
           if(avg_daily_volatility > 1, 'Volatile', 'Stable') AS volatility_cluster,
           if(net_trend_strength >= 0.6, 'Trending Up',
              if(net_trend_strength >= 0.5, 'Neutral', 'Reverting/Downward')) AS trend_cluster
    FROM periods
    GROUP BY currency_symbol, period
)
