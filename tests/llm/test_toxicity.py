import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from ratetide.llm.queries import toxicity_scores
from ratetide.llm.tables import read_documents, read_labels
from ratetide.llm.toxicity import train_toxicity, with_toxicity
from tests.llm.corpus import (
    documents,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

# Synthetic insults.
INSULTS = ["snarfwit", "grubbleduck", "quixbleat", "wretchmump"]
LABELS_SCHEMA = "doc_id long, toxic int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def generate_toxic_text(seed: int, insults: list[str] = INSULTS) -> str:
    return " ".join(
        [generate_text(seed, 80), *random.Random(seed).choices(insults, k=3)]
    )


ROWS = [
    (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 80))
    for n in range(600)
]
TRUE_LABELS = [(n, int(n % 4 == 0)) for n in range(600)]


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity(
        documents(spark, ROWS), spark.createDataFrame(TRUE_LABELS, LABELS_SCHEMA)
    )


def test_classifies_holdout_documents_correctly(spark, model):
    scored_df = with_toxicity(
        documents(spark, [row for row in ROWS if is_held_out(row[0])]), model
    )
    expected = [row for row in TRUE_LABELS if is_held_out(row[0])]
    assert sorted(scored_df.select("doc_id", "predicted").collect()) == expected


def test_detects_unseen_misspellings(model):
    misspellings = ["snarfwitt", "GRUBLEDUCK", "qu1xbleat", "wretchmumps!"]
    assert (
        model.scorer()(
            pa.array(
                [generate_toxic_text(seed, misspellings) for seed in range(900, 920)]
            )
        ).min()
        > 0.5
    )


def test_training_ignores_holdout_null_and_duplicate_labels(spark, model):
    flipped_labels = [
        (doc_id, 1 - toxic if is_held_out(doc_id) else toxic)
        for doc_id, toxic in TRUE_LABELS
    ]
    labels_df = spark.createDataFrame(
        [*flipped_labels, *flipped_labels[:50], (1, None), (None, 1)], LABELS_SCHEMA
    )
    retrained_model = train_toxicity(
        documents(spark, [*ROWS[::-1], *ROWS[:50], (None, "no id")]), labels_df
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_scoring_handles_edge_case_rows(spark, model):
    text_with_toxic_suffix = generate_text(0, 100_000) + " snarfwit" * 5000
    rows = [
        (1, None),
        (2, ""),
        (3, "..."),
        (3, "..."),
        (None, generate_text(1, 200_000)),
        (4, text_with_toxic_suffix),
    ]
    scored_rows = check_and_drop_conflicting_columns(
        with_toxicity(add_conflicting_columns(documents(spark, rows), "score"), model)
    )
    assert len(scored_rows) == len(rows)
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    assert all(row["predicted"] == (row["doc_id"] == 4) for row in scored_rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_predicts_non_toxic_without_training_data(spark, rows):
    docs_df = documents(spark, rows)
    for labels in ([], [(1, 0)]):
        untrained_model = train_toxicity(
            docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
        )
        assert with_toxicity(docs_df, untrained_model).select(
            "predicted"
        ).collect() == [(0,)] * len(rows)


def test_holdout_accuracy_on_sample_data(spark, sample_dir):
    scored_df = toxicity_scores(spark, sample_dir).join(
        read_labels(spark, sample_dir), "doc_id"
    )
    rows = scored_df.collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert np.mean([row.predicted == row.toxic for row in rows if row.held_out]) > 0.92


def test_model_trained_on_small_sample_generalizes_to_larger_corpus(spark, sample_dir):
    model = train_toxicity(
        read_documents(spark, sample_dir), read_labels(spark, sample_dir)
    )
    larger_corpus_dir = str(Path(sample_dir).with_name("sf0.1"))
    labeled_df = read_documents(spark, larger_corpus_dir).join(
        read_labels(spark, larger_corpus_dir), "doc_id"
    )
    positive_rate_by_label = dict(
        with_toxicity(labeled_df, model).groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9
    assert positive_rate_by_label[0] < 0.01
