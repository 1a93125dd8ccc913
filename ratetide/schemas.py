"""Column names, size limits and schemas for the stored tables and input feeds."""

SYMBOL_COL = "currency_symbol"
NAME_COL = "currency_name"
DATE_COL = "rate_date"
RATE_COL = "exchange_rate"
RATE_KEY = [SYMBOL_COL, DATE_COL]

# Metric and report columns, using the names that report consumers expect.
MEAN_LENGTH_COL = "avg_cons_pos_days"
MEAN_CHANGE_COL = "avg_cons_perc_change"
VOLATILITY_COL = "avg_daily_volatility"
TREND_COL = "net_trend_strength"
CLUSTER_COLUMNS = ["volatility_cluster", "trend_cluster"]
REPORT_DATE_COL = "report_date"
RANK_COL = "avg_cons_perc_change_rank"
PRIOR_RANK_COL = "yesterday_avg_cons_perc_change_rank"

# Length and precision limits of the stored tables.
MAX_SYMBOL_LENGTH = 3
MAX_NAME_LENGTH = 255
RATE_SCALE = 6
RATE_TYPE = f"decimal(18,{RATE_SCALE})"

CURRENCY_SCHEMA = "currency_symbol string, currency_name string"
EXCHANGE_RATES_SCHEMA = (
    f"currency_symbol string, rate_date date, exchange_rate {RATE_TYPE}"
)

RECORD_FIELDS_SCHEMA = (
    "currency string, currency_name string, exchange_rate string, date_text string"
)
RATE_FEED_SCHEMA = f"row_id bigint, delivery_id bigint, delivered_at timestamp_ntz, {RECORD_FIELDS_SCHEMA}"
RAW_FILES_SCHEMA = (
    "file_id bigint, file_name string, delivered_at timestamp_ntz, content string"
)
INCOMING_RATES_SCHEMA = (
    "quote_id bigint, currency_symbol string, quoted_at timestamp_ntz, "
    f"exchange_rate {RATE_TYPE}, received_at timestamp_ntz"
)

REPORT_SCHEMA = (
    "report_date date, currency_symbol string, avg_cons_perc_change double, "
    "avg_cons_perc_change_rank bigint, yesterday_avg_cons_perc_change_rank bigint"
)
