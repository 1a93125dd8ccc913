"""Forecast each currency's volatility for the coming month.

The baseline is the currency's median volatility over its last twelve months, which is robust to a
single bad rate. A regression across all currencies learns how much of the recent deviation from
that baseline persists. All modeling is done on a log scale.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    percentile,
    rint,
    trunc,
    when,
    zeroifnull,
)

from ratetide import defaults
from ratetide.operators.series import compute_returns
from ratetide.schemas import DATE_COL, SYMBOL_COL
from ratetide.session import materialize
from ratetide.sources.inputs import read_rates
from ratetide.sources.models import ModelStore
from ratetide.sources.warehouse import Warehouse

FEATURES = ("last_month", "month_before")

_BASELINE_MONTHS = 12
# Added to the volatility (in percent) to avoid log(0) for a constant rate.
_VOLATILITY_FLOOR = 1e-4
# Deviations are quantized and clamped at a factor of e; larger ones are treated as data errors.
_STEPS_PER_UNIT = 20
_MAX_DEVIATION = 1.0


def get_volatility_model_store(
    warehouse: Warehouse,
) -> ModelStore[LinearRegressionModel]:
    folder = f"{warehouse.model_folder}/volatility"
    return ModelStore(warehouse.spark, folder, LinearRegressionModel)


def build_monthly_features(rates: DataFrame) -> DataFrame:
    """Build month-end features per symbol and month with returns, labeled by the next such month."""
    month_window = Window.partitionBy(SYMBOL_COL).orderBy("month")
    baseline_window = month_window.rowsBetween(1 - _BASELINE_MONTHS, Window.currentRow)

    def compute_deviation(log_volatility: Column) -> Column:
        deviation = zeroifnull(log_volatility - col("usual"))
        clamped = least(greatest(deviation, lit(-_MAX_DEVIATION)), lit(_MAX_DEVIATION))
        return rint(clamped * _STEPS_PER_UNIT) / _STEPS_PER_UNIT

    return (
        compute_returns(rates)
        .groupBy(SYMBOL_COL, trunc(DATE_COL, "month").alias("month"))
        .agg(avg(F.abs("pct_change")).alias("volatility"))
        .withColumn("level", log(col("volatility") + _VOLATILITY_FLOOR))
        .withColumn("usual", percentile("level", 0.5).over(baseline_window))
        .select(
            SYMBOL_COL,
            "month",
            "usual",
            compute_deviation(col("level")).alias("last_month"),
            compute_deviation(lag("level").over(month_window)).alias("month_before"),
            lead("month").over(month_window).alias("next_month"),
            lead("volatility").over(month_window).alias("next_volatility"),
            compute_deviation(lead("level").over(month_window)).alias("label"),
        )
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*FEATURES)))


def train(monthly_features: DataFrame, month: date) -> LinearRegressionModel:
    """Fit the model to the rows whose label was known before ``month``."""
    # Add one zero-deviation example so that an empty training set still forecasts the baseline.
    baseline_example = monthly_features.sparkSession.range(1).select(
        lit(1).alias("count")
    )
    examples = (
        monthly_features.where(col("next_month") < month)
        .groupBy(*FEATURES, "label")
        .count()
        .unionByName(baseline_example, allowMissingColumns=True)
        .fillna(0)
        # At most 41**3 rows; one sorted partition fixes the summation order for a deterministic fit.
        .repartition(1)
        .sortWithinPartitions(*FEATURES, "label")
    )
    regression = LinearRegression(weightCol="count", regParam=1e-3, solver="normal")
    return regression.fit(_with_feature_vector(materialize(examples)))


def forecast(
    model: LinearRegressionModel, monthly_features: DataFrame, month: date
) -> DataFrame:
    """Forecast ``month`` for each symbol with earlier returns; actuals are null until observed."""
    next_month = col("next_month")
    latest_features = monthly_features.where(
        (col("month") < month) & (next_month.isNull() | (next_month >= month))
    )
    predicted_volatility = greatest(
        exp(col("usual") + col("prediction")) - _VOLATILITY_FLOOR, lit(0.0)
    )
    return model.transform(_with_feature_vector(latest_features)).select(
        SYMBOL_COL,
        when(next_month == month, col("next_volatility")).alias("actual_volatility"),
        predicted_volatility.alias("predicted_volatility"),
    )


def forecast_volatility(
    spark: SparkSession,
    data_dir: str,
    month: date = defaults.MONTH_START,
    root: str | None = None,
    retrain: bool = True,
    only_observed: bool = True,
) -> DataFrame:
    """Return each currency's mean absolute return in ``month`` and its forecast from prior months.

    If ``retrain``, train and save a model; otherwise load the latest one. Disable ``only_observed``
    to include currencies with no returns in ``month``, such as when forecasting a future month.
    """
    model_store = get_volatility_model_store(Warehouse.at(spark, root))
    month = month.replace(day=1)
    monthly_features = build_monthly_features(read_rates(spark, data_dir))
    if retrain:
        monthly_features = materialize(monthly_features)
        model = train(monthly_features, month)
        model_store.save(model)
    else:
        model = model_store.latest()
    forecasts = forecast(model, monthly_features, month)
    return (
        forecasts.dropna(subset=["actual_volatility"]) if only_observed else forecasts
    )
