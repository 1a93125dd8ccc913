-- From files: the lines of the rate files among them, and those that are records.
numbered AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT file_id,
               regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM files
        WHERE file_name LIKE '%.csv'
    )
),
split AS (
    SELECT file_id, line_no, (length(line) - length(replace(line, '"', ''))) % 2 = 1 AS open_quote,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM numbered
    WHERE line <> ''
),
headers AS (
    SELECT file_id, fields AS header
    FROM split
    WHERE line_no = 1 AND NOT open_quote
      AND list_has_all(fields, ['currency', 'currency_name', 'exchange_rate', 'date'])
),
file_lines AS (
    SELECT file_id, line_no, open_quote OR len(fields) <> len(header) AS malformed,
           [if(malformed OR field IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, field)
            FOR field IN fields] AS kept,
           kept[list_position(header, 'currency')] AS currency,
           kept[list_position(header, 'currency_name')] AS currency_name,
           kept[list_position(header, 'exchange_rate')] AS exchange_rate,
           kept[list_position(header, 'date')] AS date_text
    FROM split JOIN headers USING (file_id)
    WHERE line_no > 1
),
records AS (FROM file_lines WHERE NOT malformed)
