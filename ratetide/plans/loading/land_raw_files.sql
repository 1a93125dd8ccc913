SELECT DISTINCT ON (file_name) 'raw/' || file_name AS raw_key, file_id,
       count(*) OVER (PARTITION BY file_name) AS deliveries, strlen(content) AS byte_count,
       sha256(content) AS sha256
FROM raw_files
ORDER BY file_id DESC
