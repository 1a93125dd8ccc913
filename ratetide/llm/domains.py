"""A naive Bayes classifier of texts into domains, in built-in functions only."""

from __future__ import annotations

import functools
import math
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    log,
    pmod,
    posexplode,
    split,
    sqrt,
    when,
)

from ratetide.llm.tables import text_or_empty
from ratetide.session import materialize

# These two bound the model that goes to every executor: 16 MB at the very most.
N_FEATURES = 1 << 15
MAX_DOMAINS = 64

_SMOOTHING = 0.1


def _words() -> Column:
    return split(text_or_empty(), r"\s+")


def _feature_index(word: Column) -> Column:
    return pmod(F.hash(word), lit(N_FEATURES))


@dataclass(frozen=True)
class DomainClassifier:
    """``weights`` holds each hashed word's ``feature`` and its ``log_odds`` in every domain."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> DomainClassifier:
        """Learn from rows of ``text`` and ``domain``; those without a domain are left out.

        Without any example there is one domain, ``unknown``.
        """
        domain = col("domain")
        labelled = examples.select("text", domain.cast("string")).where(
            domain.isNotNull()
        )
        sizes = dict(labelled.groupBy("domain").count().take(MAX_DOMAINS + 1)) or {
            "unknown": 1
        }
        if len(sizes) > MAX_DOMAINS:
            raise ValueError(f"the examples hold more than {MAX_DOMAINS} domains")
        domains = sorted(sizes)
        counts = materialize(
            labelled.select("domain", explode(_words()).alias("word"))
            .where(col("word") != "")
            .groupBy(_feature_index(col("word")).alias("feature"))
            .agg(
                array(
                    *(count_if(domain == name) + _SMOOTHING for name in domains)
                ).alias("n")
            )
        )
        uses = [col("n")[index] for index in range(len(domains))]
        totals = counts.agg(*map(F.sum, uses)).first()
        log_odds = array(*(log(own / (total or 1)) for own, total in zip(uses, totals)))
        log_priors = [math.log(sizes[name] / sum(sizes.values())) for name in domains]
        return cls(
            domains, log_priors, counts.select("feature", log_odds.alias("log_odds"))
        )

    def classify(self, texts: DataFrame) -> DataFrame:
        """One row per value of the columns other than ``text``, which must determine the text.

        It has the number of such ``rows``, the text's ``n_tokens``, which are its words, and the
        ``posteriors`` in the order of ``domains``. Words are not independent, so their evidence
        is divided by the root of their number. A text without known words gets the priors.
        """
        keys = texts.drop("text").columns
        word = col("word")
        indexes = range(len(self.domains))
        summed = (
            texts.select(*keys, posexplode(_words()).alias("place", "word"))
            .withColumn("feature", when(word != "", _feature_index(word)))
            .join(broadcast(self.weights), "feature", "left")
            .groupBy(*keys)
            .agg(
                count_if(col("place") == 0).alias("rows"),
                count("feature").alias("words"),
                *(
                    F.sum(col("log_odds")[index]).alias(f"sum_{index}")
                    for index in indexes
                ),
            )
        )
        n_tokens = call_function("div", col("words"), col("rows"))
        damping = col("rows") * sqrt(greatest(n_tokens, lit(1)))
        scores = [
            coalesce(f"sum_{index}", lit(0.0)) / damping + self.log_priors[index]
            for index in indexes
        ]
        scored = summed.withColumn("scores", array(*scores))
        odds = [exp(col("scores")[index] - array_max("scores")) for index in indexes]
        posteriors = array(*(own / col("all_odds") for own in odds))
        return scored.withColumn(
            "all_odds", functools.reduce(operator.add, odds)
        ).select(
            *keys, "rows", n_tokens.alias("n_tokens"), posteriors.alias("posteriors")
        )
