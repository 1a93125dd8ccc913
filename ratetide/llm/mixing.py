"""Sampling rates that bring a corpus to target weights of its sources and its domains.

A document belongs wholly to its source, and to each domain by the posterior of a classifier. So no
rate can be worked out for one group alone. Instead, projected gradient descent fits a rate per
document that minimises the squared misses of all groups' expected tokens, each divided by the
group's size. A step is a join with the sources' misses, a projection and one aggregation. Only the
domains' totals are collected, so there may be as many sources as there are hosts on the web. All
of it runs in built-in functions.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from ratetide.llm.domains import DomainClassifier
from ratetide.llm.tables import Save, join_results, text_or_empty, workspace
from ratetide.session import BROADCAST_KEYS, materialize

_log = logging.getLogger(__name__)

# A document is in two groups at most, so a step of one half can never raise the loss.
_SAFE_STEP = 0.5
_BROADCASTS_PER_SAVE = 4


@dataclass(frozen=True)
class MixtureTargets:
    """The wanted mixture. Weights are relative, and a group that is not named gets none.

    Without weights, a group's weight is its tokens to the power ``flattening``. The weight of the
    source ``None`` is shared by all sources that are not named. ``tokens`` is by default the size
    of the corpus. No document's rate exceeds ``max_rate``.
    """

    domains: Mapping[str, float] | None = None
    sources: Mapping[str | None, float] | None = None
    flattening: float = 0.5
    tokens: float | None = None
    max_rate: float = 4.0

    def __post_init__(self) -> None:
        for weights in (
            own.values() for own in (self.domains, self.sources) if own is not None
        ):
            if not any(weights) or min(weights) < 0:
                raise ValueError("weights must not be negative, and not all 0")

    def source_key(self, source: Column) -> Column:
        """A number for the group in which documents of ``source`` are balanced."""
        source = source.cast("string")
        if self.sources is not None:
            source = when(source.isin(list(self.sources)), source)
        return xxhash64(source)

    def domain_shares(self, names: Sequence[str], sizes: np.ndarray) -> np.ndarray:
        """The share of all tokens wanted from each of the domains, which now hold ``sizes``."""
        if self.domains is None:
            weights = np.where(sizes > 0, sizes**self.flattening, 0)
        elif self.domains.keys() - set(names):
            raise ValueError(f"weights must be for {names}")
        else:
            weights = np.array([self.domains.get(name, 0.0) for name in names], float)
        return weights / (weights.sum() or 1)

    def source_share(self, sizes: DataFrame) -> Column:
        """The share of all tokens wanted from each row of ``sizes``: a ``source``, its ``size``."""
        if self.sources is None:
            weight = when(col("size") > 0, col("size") ** self.flattening).otherwise(
                0.0
            )
            return weight / (sizes.agg(F.sum(weight)).first()[0] or 1)
        keys = array(*(self.source_key(lit(name)) for name in self.sources))
        weights = map_from_arrays(
            keys, lit([float(own) for own in self.sources.values()])
        )
        return zeroifnull(try_element_at(weights, "source")) / sum(
            self.sources.values()
        )


def _tokens() -> Column:
    return col("n_tokens") * col("rows")


def _total(values: Column) -> Column:
    return zeroifnull(F.sum(values))


def _domain_totals(tokens: Column, n_domains: int) -> Column:
    return array(
        *(_total(tokens * col("posteriors")[index]) for index in range(n_domains))
    )


@dataclass(frozen=True)
class _SolverState:
    """Some rates, and by what share of its size each group misses its target under them.

    ``moved`` and ``change`` are the squared sizes of the last step, in the rates and the misses.
    """

    rated: DataFrame
    source_misses: DataFrame
    domain_misses: np.ndarray
    loss: float
    worst_miss: float
    moved: float
    change: float


class _LeastSquaresSolver:
    """The least-squares problem of one corpus, and the steps that solve it."""

    def __init__(
        self,
        members: DataFrame,
        domains: Sequence[str],
        targets: MixtureTargets,
        save: Save,
    ):
        self._save = save
        self._max_rate = targets.max_rate
        self._joins = 0
        self._sizes = np.array(
            members.agg(_domain_totals(_tokens(), len(domains))).first()[0]
        )
        self.corpus_tokens = float(self._sizes.sum())
        budget = self.corpus_tokens if targets.tokens is None else targets.tokens
        shares = targets.domain_shares(domains, self._sizes)
        self._wanted = budget * shares

        sources = save(members.groupBy("source").agg(F.sum(_tokens()).alias("size")))
        share = targets.source_share(sources)
        held = _total(when(col("size") > 0, share))
        self._n_sources, share_held = sources.agg(count("*"), held).first()
        self.tokens_of_empty_groups = budget * (
            1 - min(share_held, shares[self._sizes > 0].sum())
        )
        rated = self._with_sources(
            members, sources.withColumn("wanted", share * budget)
        )
        untouched = {"rate": lit(1.0), "last_rate": lit(1.0), "miss": lit(0.0)}
        self.start = self._measure(rated.withColumns(untouched), np.zeros(len(domains)))

    def step(self, standing: _SolverState, size: float) -> _SolverState:
        """Lower each rate by the misses of the document's groups, and project it onto its range."""
        # Numbers in an array stay out of the generated code, which all steps can then share.
        pulls = lit([*(size * standing.domain_misses).tolist(), size])
        n_domains = len(self._sizes)
        by_domain = sum(
            col("posteriors")[index] * pulls[index] for index in range(n_domains)
        )
        moved = col("rate") - by_domain - col("miss") * pulls[n_domains]
        projected = least(greatest(moved, lit(0.0)), lit(self._max_rate))
        rated = self._with_sources(standing.rated.drop("miss"), standing.source_misses)
        rated = rated.withColumns({"last_rate": col("rate"), "rate": projected})
        return self._measure(rated, standing.domain_misses)

    def _with_sources(self, rows: DataFrame, sources: DataFrame) -> DataFrame:
        """A join that is saved at once if it shuffles, so that a hot source can be split in it."""
        if self._n_sources > BROADCAST_KEYS:
            return self._save(rows.join(sources, "source"))
        self._joins += 1
        if self._joins % _BROADCASTS_PER_SAVE == 0:
            rows = self._save(rows)
        return rows.join(broadcast(sources), "source")

    def _measure(self, rated: DataFrame, last_misses: np.ndarray) -> _SolverState:
        rate = col("rate")
        size = col("size")
        miss = col("miss")
        sizes = self._sizes
        surplus = F.sum(_tokens() * rate) - first("wanted")
        by_source = rated.groupBy("source", "size").agg(
            _domain_totals(_tokens() * rate, len(sizes)).alias("expected"),
            F.sum(_tokens() * (rate - col("last_rate")) ** 2).alias("moved"),
            first(miss).alias("last_miss"),
            zeroifnull(try_divide(surplus, size)).alias("miss"),
        )
        by_source = self._save(by_source)
        expected, loss, worst_miss, moved, change = by_source.agg(
            array(*(_total(col("expected")[index]) for index in range(len(sizes)))),
            _total(size * miss**2),
            zeroifnull(F.max(F.abs(miss))),
            _total(col("moved")),
            _total(size * (miss - col("last_miss")) ** 2),
        ).first()
        misses = np.divide(
            expected - self._wanted, sizes, np.zeros(len(sizes)), where=sizes > 0
        )
        return _SolverState(
            rated,
            by_source.select("source", "miss"),
            misses,
            loss=loss + sizes @ misses**2,
            worst_miss=max(worst_miss, np.abs(misses).max()),
            moved=moved,
            change=change + float(sizes @ (misses - last_misses) ** 2),
        )


def fit_rates(
    members: DataFrame,
    domains: Sequence[str],
    targets: MixtureTargets,
    save: Save,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> DataFrame:
    """Add a ``rate`` to classified rows whose ``source`` is the targets' ``source_key``.

    Step sizes follow Barzilai and Borwein; one that raises the loss gives way to a safe one. The
    descent ends once each group is within ``tolerance`` of its size from its target, or the rates
    stand still. Targets out of reach give the closest mixture, and a warning.
    """
    descent = _LeastSquaresSolver(members, domains, targets, save)
    standing, size = descent.start, _SAFE_STEP
    for _ in range(max_steps):
        if standing.worst_miss <= tolerance:
            break
        trial = descent.step(standing, size)
        if size > _SAFE_STEP and trial.loss > standing.loss:
            size = max(_SAFE_STEP, size / 4)
            continue
        standing = trial
        _log.info(
            "the worst group misses its target by %.4f of its size", standing.worst_miss
        )
        if standing.change <= descent.corpus_tokens * (tolerance / 1000) ** 2:
            break
        size = max(_SAFE_STEP, standing.moved / standing.change)
    if standing.worst_miss > tolerance or descent.tokens_of_empty_groups >= 1:
        _log.warning(
            "the target mixture is out of reach; the rates give the closest one found"
        )
    return standing.rated.select(*members.columns, "rate")


def with_mixing_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: MixtureTargets = MixtureTargets(),
    seed: int = 0,
) -> DataFrame:
    """Add ``n_tokens``, the map ``posteriors``, the fitted ``rate`` and a drawn ``n_copies``.

    ``docs`` also needs a ``source``, of which there may be any number. Tokens are the words of the
    whole text. ``n_copies`` is the rate rounded up or down by a hash of the document and ``seed``,
    so its expected value is the rate and a retried task draws the same.

    A null source is one of its own, or with given weights among those not named. A null or empty
    text has no tokens and the priors as posteriors. Repeated rows all count towards the totals and
    get the same result.
    """
    key: list[Column] = [
        col("doc_id").alias("doc_id"),
        xxhash64(text_or_empty()).alias("version"),
        targets.source_key(col("source")).alias("source"),
    ]
    chance = pmod(xxhash64(lit(seed), "doc_id", "version"), lit(1 << 40)) / (1 << 40)
    with workspace(docs.sparkSession) as save:
        members = save(classifier.classify(docs.select(*key, "text")))
        rates = fit_rates(members, classifier.domains, targets, save).select(
            struct("doc_id", "version", "source").alias("key"),
            "n_tokens",
            map_from_arrays(lit(classifier.domains), "posteriors").alias("posteriors"),
            "rate",
            floor(col("rate") + chance).cast("int").alias("n_copies"),
        )
        return join_results(docs, struct(*key), materialize(rates))


def sample_mixture(rated: DataFrame) -> DataFrame:
    """Each row of ``with_mixing_rates`` as often as its ``n_copies`` says, perhaps not at all."""
    return rated.withColumn(
        "n_copies", explode(array_repeat("n_copies", col("n_copies")))
    )
