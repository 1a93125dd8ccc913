"""Predict the probability that a currency's next rate is a rise.

All features have low cardinality, so one pass aggregates a history of any size into a few thousand
weighted examples. The logistic regression then iterates over those instead of the full history.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lag,
    log,
    rint,
    signum,
    when,
    zeroifnull,
)

from ratetide import defaults
from ratetide.operators.series import RATES, with_returns
from ratetide.schemas import DATE_COL, RATE_COL, RATE_KEY
from ratetide.session import materialize
from ratetide.sources.inputs import read_rates
from ratetide.sources.models import ModelStore
from ratetide.sources.warehouse import Warehouse

FEATURES = (
    "just_rose",
    "just_flat",
    "rose_twice",
    "strong_move",
    "rise_odds",
    "flat_share",
)

_STEPS_PER_UNIT = 10
# Additive smoothing for short histories: a pseudocount for both rising and non-rising days.
_PRIOR_DAYS = 5


def get_rise_model_store(warehouse: Warehouse) -> ModelStore[LogisticRegressionModel]:
    folder = f"{warehouse.model_folder}/next_rise"
    return ModelStore(warehouse.spark, folder, LogisticRegressionModel)


def _quantize(value: Column) -> Column:
    return rint(value * _STEPS_PER_UNIT) / _STEPS_PER_UNIT


def build_rise_features(rates: DataFrame) -> DataFrame:
    """Build the ``rose`` label and lagged features for every row except a symbol's first."""
    preceding_window = RATES.in_order.rowsBetween(Window.unboundedPreceding, -1)
    direction = col("direction")
    abs_return = F.abs("pct_change")
    history = (
        with_returns(rates)
        .where(col("prev_rate").isNotNull())
        .withColumn("direction", signum(col(RATE_COL) - col("prev_rate")))
        .select(
            *RATE_KEY,
            (direction > 0).alias("rose"),
            lag(direction).over(RATES.in_order).alias("last"),
            lag(direction, 2).over(RATES.in_order).alias("second_last"),
            (
                lag(abs_return).over(RATES.in_order)
                > avg(abs_return).over(preceding_window)
            ).alias("was_strong"),
            count("*").over(preceding_window).alias("days"),
            count_if(direction > 0).over(preceding_window).alias("rises"),
            count_if(direction == 0).over(preceding_window).alias("flats"),
        )
    )
    prev_direction = col("last")
    day_count = col("days")
    rise_count = col("rises")
    features = {
        "just_rose": prev_direction > 0,
        "just_flat": prev_direction == 0,
        "rose_twice": (prev_direction > 0) & (col("second_last") > 0),
        "strong_move": when(col("was_strong"), prev_direction),
        "rise_odds": _quantize(
            log((rise_count + _PRIOR_DAYS) / (day_count - rise_count + _PRIOR_DAYS))
        ),
        "flat_share": _quantize(col("flats") / (day_count + 1)),
    }
    feature_columns = (
        zeroifnull(features[name].cast("double")).alias(name) for name in FEATURES
    )
    return history.select(*RATE_KEY, "rose", *feature_columns)


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*FEATURES)))


def train(example_counts: DataFrame) -> LogisticRegressionModel:
    """Fit the model to distinct feature and label combinations, weighted by ``count``."""
    # Add one example per class to keep the odds finite for an empty or single-class history.
    smoothing_examples = example_counts.sparkSession.range(2).selectExpr(
        "id = 1 AS rose", "1 AS count"
    )
    examples = (
        example_counts.select(*FEATURES, "rose", "count")
        .unionByName(smoothing_examples, allowMissingColumns=True)
        .fillna(0)
        # The data is small; one sorted partition fixes the summation order for a deterministic fit.
        .repartition(1)
        .sortWithinPartitions(*FEATURES, "rose")
        .withColumn("label", col("rose").cast("double"))
    )
    regression = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4)
    return regression.fit(_with_feature_vector(examples))


def score(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Return the key, actual outcome and predicted ``rise_probability`` for each row."""
    probability = vector_to_array(col("probability"))[1].alias("rise_probability")
    return model.transform(_with_feature_vector(features)).select(
        *RATE_KEY, "rose", probability
    )


def predict_next_rise(
    spark: SparkSession,
    data_dir: str,
    first_day: date = defaults.MONTH_START,
    root: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict the rise probability of each rate from ``first_day`` on, using only earlier rates.

    If ``retrain``, train on the preceding dates and save the model; otherwise load the latest one.
    """
    model_store = get_rise_model_store(Warehouse.at(spark, root))
    features = build_rise_features(read_rates(spark, data_dir))
    is_scoring_row = col(DATE_COL) >= first_day
    if not retrain:
        return score(model_store.latest(), features.where(is_scoring_row))
    # Build both sets in one pass: training rows aggregate under null keys; scoring rows keep theirs.
    key_columns = (when(is_scoring_row, col(name)).alias(name) for name in RATE_KEY)
    example_counts = materialize(
        features.groupBy(*key_columns, *FEATURES, "rose").count()
    )
    model = train(example_counts.where(col(DATE_COL).isNull()))
    model_store.save(model)
    return score(model, example_counts.where(is_scoring_row))
