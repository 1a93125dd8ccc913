"""DataFrame transformations. They read no paths and write no tables.

They handle two kinds of series. A *daily* series has one row per key and date, so the date range
bounds the rows per key regardless of table size, and a window partitioned by key is safe.
*Raw* rows (records, quotes) have no such bound and may be heavily skewed toward one symbol or
symbol-day, so they are aggregated before the shuffle or split into chunks.
"""
