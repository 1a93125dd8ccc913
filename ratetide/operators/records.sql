-- From records: their typed values, and the first problem of each.
present AS (
    SELECT *, ['', 'NA', 'N/A', 'NaN', 'NULL', 'null'] AS missing,
           if(currency IN missing, NULL, currency) AS currency_symbol,
           if(currency_name IN missing, NULL, currency_name) AS name,
           if(exchange_rate IN missing, NULL, exchange_rate) AS rate_text,
           if(date_text IN missing, NULL, date_text) AS day_text
    FROM records
),
typed AS (
    SELECT *, regexp_full_match(rate_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
           if(is_number, try_cast(rate_text AS DECIMAL(38, 24)), NULL) AS delivered,
           try_cast(round(delivered, 6) AS DECIMAL(18, 6)) AS rate,
           if(regexp_full_match(day_text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              AND day_text >= '0001', try_cast(day_text[:10] AS DATE), NULL) AS rate_date
    FROM present
),
checked AS (
    SELECT *, CASE WHEN currency_symbol IS NULL THEN 'no_currency'
                   WHEN length(currency_symbol) > 3 THEN 'long_symbol'
                   WHEN length(name) > 255 THEN 'long_name'
                   WHEN rate_text IS NULL THEN 'no_rate'
                   WHEN NOT is_number THEN 'bad_rate'
                   WHEN rate IS NULL THEN 'rate_overflow'
                   WHEN rate_date IS NULL THEN 'bad_date' END AS reason
    FROM typed
),
naming AS (FROM checked WHERE length(currency_symbol) <= 3 AND coalesce(length(name), 0) <= 255),
loadable AS (FROM checked WHERE reason IS NULL)
