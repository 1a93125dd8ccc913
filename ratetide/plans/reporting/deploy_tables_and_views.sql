WITH objects(object_name, object_kind, names, row_count) AS (
    VALUES
        ('currency', 'table', ['currency_symbol', 'currency_name'],
         (SELECT count(*) FROM currency)),
        ('exchange_rates', 'table', ['currency_symbol', 'rate_date', 'exchange_rate'],
         (SELECT count(*) FROM exchange_rates)),
        ('yesterday_report_view', 'view',
         ['currency_symbol', 'yesterday_avg_cons_perc_change_rank'],
         NULL),
        ('report_view', 'view',
         ['report_date', 'currency_symbol', 'avg_cons_perc_change', 'avg_cons_perc_change_rank',
          'yesterday_avg_cons_perc_change_rank'], NULL)
)
SELECT object_name, unnest(names) AS column_name, object_kind,
       generate_subscripts(names, 1)::INT AS column_position, row_count
FROM objects
