SELECT currency_symbol, count(DISTINCT quote_id) AS quotes,
       count(DISTINCT quoted_at::DATE) AS rate_days, min(quote_id) AS first_quote_id,
       length(currency_symbol) > 3 AS too_long
FROM incoming_rates ANTI JOIN currency USING (currency_symbol)
WHERE currency_symbol IS NOT NULL
GROUP BY currency_symbol
