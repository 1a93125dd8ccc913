"""Alerts for quotes whose rate change exceeds a multiple of the currency's daily volatility."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from ratetide.functions.numeric import exceeds_with_tolerance, percent_change
from ratetide.operators.behavior import behavior_metrics
from ratetide.operators.chunks import with_lag
from ratetide.operators.quotes import filter_complete_quotes
from ratetide.operators.series import compute_returns
from ratetide.plans.loading.steps import OutOfOrderError
from ratetide.schemas import (
    DATE_COL,
    EXCHANGE_RATES_SCHEMA,
    RATE_COL,
    RATE_KEY,
    RATE_TYPE,
    SYMBOL_COL,
    VOLATILITY_COL,
)
from ratetide.session import materialize
from ratetide.sources.inputs import stream_quotes
from ratetide.sources.table import Table
from ratetide.sources.warehouse import Warehouse
from ratetide.streaming.batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_quotes,
    run_batches,
)


def jump_alerts(warehouse: Warehouse) -> Table:
    schema = (
        f"quote_id bigint, {SYMBOL_COL} string, {RATE_COL} {RATE_TYPE}, prev_rate {RATE_TYPE}, "
        f"pct_change double, {VOLATILITY_COL} double"
    )
    return warehouse.table("jump_alerts", schema, ["quote_id"], sparse=True)


def _load_baseline_volatility(warehouse: Warehouse) -> DataFrame:
    """Load volatility per symbol, persisted on first use so thresholds survive restarts."""
    table = warehouse.table(
        "usual_moves", f"{SYMBOL_COL} string, {VOLATILITY_COL} double", [SYMBOL_COL]
    )
    if table.is_new():
        table.append(
            behavior_metrics(compute_returns(warehouse.rates.read()), SYMBOL_COL)
        )
    return table.read()


def _get_latest_quotes_table(warehouse: Warehouse) -> Table:
    """Return the state table that carries the latest quote per symbol and date between batches."""
    schema = f"{EXCHANGE_RATES_SCHEMA}, quote_id bigint"
    return warehouse.table("last_quotes", schema, RATE_KEY, grows_along=DATE_COL)


def detect_jumps(
    quotes: DataFrame, baseline_volatility: DataFrame, factor: float
) -> DataFrame:
    """Return quotes whose percent change from ``prev_rate`` exceeds ``factor`` times volatility."""
    return (
        quotes.withColumn("pct_change", percent_change(col(RATE_COL), col("prev_rate")))
        .join(baseline_volatility, SYMBOL_COL)
        .where(
            exceeds_with_tolerance(F.abs("pct_change"), factor * col(VOLATILITY_COL))
        )
    )


def raise_alerts(
    warehouse: Warehouse, factor: float, quotes: DataFrame, tag: str
) -> None:
    """Compare each quote with the previous arrival for its symbol and date, and record jumps."""
    state_table = _get_latest_quotes_table(warehouse)
    if state_table.last_tag() == tag:
        return
    complete_quotes = filter_complete_quotes(quotes).select(
        *RATE_KEY, RATE_COL, "quote_id"
    )
    new_quotes = deduplicate_quotes(warehouse, "jump_alerts", complete_quotes, tag)
    prev_quotes = state_table.near(new_quotes)
    if not state_table.is_new():
        prev_quotes = materialize(prev_quotes)
        min_ids = new_quotes.groupBy(*RATE_KEY).agg(F.min("quote_id").alias("first_id"))
        if (
            out_of_order := min_ids.join(prev_quotes, RATE_KEY)
            .where("first_id < quote_id")
            .first()
        ):
            raise OutOfOrderError(f"quote {out_of_order.first_id}")
    flagged = new_quotes.withColumn("is_fresh", lit(True))
    combined = flagged.unionByName(prev_quotes, allowMissingColumns=True)
    lagged = with_lag(combined, RATE_KEY, ["quote_id"], RATE_COL, "prev_rate").where(
        "is_fresh"
    )
    jump_alerts(warehouse).append(
        detect_jumps(lagged, _load_baseline_volatility(warehouse), factor), tag
    )
    latest_quotes = lagged.groupBy(*RATE_KEY).agg(
        max_by(RATE_COL, "quote_id").alias(RATE_COL),
        F.max("quote_id").alias("quote_id"),
    )
    state_table.upsert(latest_quotes, tag)


def stream_jump_alerts(
    spark: SparkSession,
    data_dir: str,
    factor: float = 2.0,
    root: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Emit one alert per quote that moves by more than ``factor`` times the daily volatility.

    Each quote is compared with the previous arrival for the same symbol and date. Symbols without
    historical returns have no baseline volatility and never trigger alerts.
    """
    warehouse = Warehouse.over(spark, data_dir, root)
    stream_df = stream_quotes(spark, data_dir, pace.files_per_batch)
    run_batches(
        stream_df,
        warehouse,
        "jump_alerts",
        partial(raise_alerts, warehouse, factor),
        pace,
    )
    return jump_alerts(warehouse).read()
