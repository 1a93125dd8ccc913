"""A hidden Markov model over many series, trained by segmental k-means (Juang and Rabiner, 1990).

Emissions are Gaussian and state transitions are penalized, so a few outliers do not start a new
regime. All series share one model: each iteration decodes them in parallel and aggregates the
sufficient statistics per state.

A series is one row with a ``spells`` array of short segments of consecutive observations. Each
segment holds their count (``size``), sum (``total``) and sum of squares (``squares``).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, arrow_udf, col, count_if, inline, size

# Pickle this module by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMS = ("size", "total", "squares")
# Pseudo-observations per state, which keep a rare state close to its initial parameters.
_PRIOR_VALUES = 50
# Without a floor on the standard deviation, constant observations would have infinite likelihood.
_MIN_SPREAD = 0.2


class State(NamedTuple):
    """A Gaussian state with fixed standardized mean ``lean`` and learned standard deviation ``spread``."""

    lean: float
    spread: float


class Model(NamedTuple):
    """HMM parameters. ``switch_chance`` is the probability of a state change between segments."""

    states: Sequence[State]
    switch_chance: float


def viterbi_decode(
    log_likelihoods: np.ndarray, lengths: np.ndarray, transition_cost: float
) -> np.ndarray:
    """Run Viterbi decoding, vectorized across series at each time step.

    ``log_likelihoods`` has one row per segment and one column per state, with all series concatenated.
    """
    offsets = np.cumsum(lengths) - lengths
    rows_by_step = [
        offsets[lengths > step] + step for step in range(1, lengths.max(initial=0))
    ]
    scores = log_likelihoods.copy()
    for rows in rows_by_step:
        prev_scores = scores[rows - 1]
        scores[rows] += np.maximum(
            prev_scores, prev_scores.max(axis=1, keepdims=True) - transition_cost
        )
    states = scores.argmax(axis=1)
    transition_scores = scores.max(axis=1) - transition_cost
    for rows in reversed(rows_by_step):
        same_state_rows = rows[
            scores[rows - 1, states[rows]] >= transition_scores[rows - 1]
        ]
        states[same_state_rows - 1] = states[same_state_rows]
    return states


def with_states(series: DataFrame, model: Model) -> DataFrame:
    """Add ``states``, an array with the index of each segment's most likely state.

    A fold with ``aggregate`` would also work, but is interpreted and several times slower.
    """
    standardized_mean, stddev = np.array(model.states).T
    self_transition_odds = (1 / model.switch_chance - 1) * (len(model.states) - 1)
    transition_cost = max(math.log(self_transition_odds), 0.0)

    @arrow_udf("array<bigint>")
    def decode(*stats: pa.Array) -> pa.Array:
        count, total, sum_sq = (
            column.flatten().to_numpy()[:, None] for column in stats
        )
        sq_error = (
            sum_sq / stddev**2
            - 2 * standardized_mean * total / stddev
            + count * standardized_mean**2
        )
        lengths = stats[0].value_lengths().to_numpy()
        states = viterbi_decode(
            -count * np.log(stddev) - sq_error / 2, lengths, transition_cost
        )
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), states)

    return series.withColumn("states", decode(*(f"spells.{name}" for name in _SUMS)))


def _refit_state(prior: State, count: int, total: float, sum_sq: float) -> State:
    """Re-estimate a state's standard deviation by maximum likelihood, smoothed toward ``prior``."""
    standardized_mean, stddev = prior
    mean = (total + _PRIOR_VALUES * standardized_mean * stddev) / (
        count + _PRIOR_VALUES
    )
    mean_sq = (sum_sq + _PRIOR_VALUES * (1 + standardized_mean**2) * stddev**2) / (
        count + _PRIOR_VALUES
    )
    fitted_stddev = (
        math.sqrt((standardized_mean * mean) ** 2 + 4 * mean_sq)
        - standardized_mean * mean
    ) / 2
    return State(standardized_mean, max(fitted_stddev, _MIN_SPREAD))


def _sums_by_state(series: DataFrame, model: Model) -> DataFrame:
    """Aggregate the segment count, outgoing transition count and sufficient statistics per state."""
    stats = (col("spells")[name].alias(name) for name in _SUMS)
    next_states = F.slice("states", 2, size("states")).alias("following")
    return (
        with_states(series, model)
        .select(inline(arrays_zip(col("states").alias("state"), next_states, *stats)))
        .groupBy("state")
        .agg(
            F.count("*"), count_if(col("state") != col("following")), *map(F.sum, _SUMS)
        )
    )


def fit(series: DataFrame, initial_model: Model, iterations: int) -> Model:
    """Train from ``initial_model``. Each iteration reads ``series``, so materialize it first."""
    model = initial_model
    for _ in range(iterations):
        states = list(initial_model.states)
        n_segments = 1 / initial_model.switch_chance
        n_transitions = 1
        for state_id, state_segments, state_transitions, *stats in _sums_by_state(
            series, model
        ).collect():
            states[state_id] = _refit_state(initial_model.states[state_id], *stats)
            n_segments = n_segments + state_segments
            n_transitions = n_transitions + state_transitions
        model = Model(states, n_transitions / n_segments)
    return model
