WITH records AS (FROM rate_feed),
$records
SELECT row_id, delivery_id, reason,
       if(reason IN ('no_currency', 'no_rate'), 'dropped', 'rejected') AS outcome,
       currency, currency_name, exchange_rate, date_text
FROM checked
WHERE reason IS NOT NULL
