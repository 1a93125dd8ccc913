WITH records AS (FROM rate_feed),
$records,
judged AS (
    SELECT row_id,
           currency_symbol IS NULL AS symbol_not_null,
           length(currency_symbol) > 3 AS symbol_length,
           length(name) > 255 AS name_length,
           rate_text IS NULL AS rate_not_null,
           rate_text IS NOT NULL AND rate IS NULL AS rate_type,
           day_text IS NULL AS date_not_null,
           day_text IS NOT NULL AND rate_date IS NULL AS date_type,
           reason IS NULL AND row_id > min(row_id) OVER same_key AS primary_key,
           reason IS NULL AND currency_symbol NOT IN (SELECT currency_symbol FROM currency)
               AS foreign_key
    FROM checked
    WINDOW same_key AS (PARTITION BY reason, currency_symbol, rate_date)
    -- One blank row, so that every check is listed for an empty feed too.
    UNION ALL BY NAME SELECT NULL AS row_id
)
SELECT check_name, count(*) FILTER (broken) AS violations,
       min(row_id) FILTER (broken) AS first_row_id
FROM judged UNPIVOT INCLUDE NULLS (broken FOR check_name IN (COLUMNS(* EXCLUDE (row_id))))
GROUP BY ALL
