"""Synthetic test documents and brute-force reference implementations."""

from __future__ import annotations

import itertools
import random
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ra ten vu sho bel dan ix po ül zé gri nor fa".split()

# Column names that the operators use internally.
INTERNAL_COLUMNS = (
    "node digest key place size payload component document first block rows a.b".split()
)


def generate_text(
    seed: object, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: object, n_edits: int = 1) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal and output columns."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*INTERNAL_COLUMNS, *output_columns))
    )


def check_and_drop_conflicting_columns(result: DataFrame) -> list[dict]:
    """Assert that the ``INTERNAL_COLUMNS`` values are unchanged and return rows without them."""
    assert len(set(result.columns)) == len(result.columns)
    rows = result.toArrow().to_pylist()
    assert all(row.pop(name) == "mine" for row in rows for name in INTERNAL_COLUMNS)
    return rows


def brute_force_components(
    n_items: int, is_linked: Callable[[int, int], bool]
) -> list[int]:
    """Label each item with the smallest index in its connected component by checking all pairs."""
    labels = list(range(n_items))
    for left, right in itertools.combinations(range(n_items), 2):
        if labels[left] != labels[right] and is_linked(left, right):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return labels
