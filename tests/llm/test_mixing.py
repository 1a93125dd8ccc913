from collections import Counter

import pytest
from pyspark.sql.functions import col

from ratetide.llm import mixing
from ratetide.llm.domains import DomainClassifier
from ratetide.llm.mixing import MixtureTargets, sample_mixture, with_mixing_rates
from tests.llm.corpus import (
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"
SYLLABLES = {"law": "lex jus ad re".split(), "sea": "mar nav ad re".split()}


def generate_domain_text(seed: int) -> str:
    """Generate text from the law domain, the sea domain or both, skewed toward law."""
    return f"{generate_text(seed, seed % 5 * 6, SYLLABLES['law'])} {generate_text(-seed, seed % 7 * 2, SYLLABLES['sea'])}"


ROWS = [(n, generate_domain_text(n), "web" if n % 3 else "books") for n in range(1500)]


@pytest.fixture(scope="module")
def classifier(spark):
    examples = [
        (generate_text(n, 30, syllables), domain)
        for domain, syllables in SYLLABLES.items()
        for n in range(40)
    ]
    examples += [("unlabelled", None), (None, "law"), (None, "sea")]
    return DomainClassifier.fit(
        spark.createDataFrame(examples, "text string, domain string")
    )


def expected_tokens(rows, weight_col: str = "rate") -> Counter:
    totals = Counter()
    for row in rows:
        for group, share in [(row["source"], 1), *dict(row["posteriors"]).items()]:
            totals[group] += share * row["n_tokens"] * row[weight_col]
    return totals


def test_classifies_unseen_texts_and_splits_posteriors_for_mixed_text(
    spark, classifier
):
    texts = [
        generate_text("new", 30, SYLLABLES["law"]),
        generate_text("new", 30, SYLLABLES["sea"]),
        "lex mar",
    ]
    docs = spark.createDataFrame(enumerate(texts), "id long, text string")
    law, sea, mixed = (
        row.posteriors for row in sorted(classifier.classify(docs).collect())
    )
    assert law[0] > 0.99 and sea[1] > 0.99 and 0.2 < mixed[0] < 0.8


def test_expected_tokens_match_domain_and_source_weights(spark, classifier):
    targets = MixtureTargets(
        {"law": 1, "sea": 1}, {"web": 2, "books": 3}, tokens=20_000
    )
    rates_df = with_mixing_rates(
        spark.createDataFrame(ROWS, SCHEMA), classifier, targets
    )
    rows = rates_df.collect()
    expected = {"law": 10_000, "sea": 10_000, "web": 8000, "books": 12_000}
    assert expected_tokens(rows) == pytest.approx(expected, rel=0.003)
    assert expected_tokens(rows, "n_copies") == pytest.approx(expected, rel=0.1)
    assert all(0 <= row.rate <= 4 and abs(row.n_copies - row.rate) < 1 for row in rows)
    assert all(row.n_tokens == len(row.text.split()) for row in rows)
    sampled_counts = Counter(row.doc_id for row in sample_mixture(rates_df).collect())
    assert sampled_counts == Counter({row.doc_id: row.n_copies for row in rows})


@pytest.mark.parametrize("broadcast_keys", [0, 10_000])
def test_meets_per_source_targets_with_many_sources(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(mixing, "BROADCAST_KEYS", broadcast_keys)
    rows = [(n, text, f"host{n % 601}") for n, text, _ in ROWS]
    source_tokens = Counter()
    for _, text, source in rows:
        source_tokens[source] += len(text.split())
    untrained = DomainClassifier.fit(
        spark.createDataFrame([], "text string, domain string")
    )
    actual = with_mixing_rates(spark.createDataFrame(rows, SCHEMA), untrained).collect()
    scale = source_tokens.total() / sum(
        n_tokens**0.5 for n_tokens in source_tokens.values()
    )
    expected = {
        source: scale * n_tokens**0.5 for source, n_tokens in source_tokens.items()
    }
    assert expected_tokens(actual) == pytest.approx(
        expected | {"unknown": source_tokens.total()}, rel=0.003
    )


def test_unlisted_sources_share_one_weight(spark, classifier, caplog):
    rows = [(n, text, [None, "web", "news", "books"][n % 4]) for n, text, _ in ROWS]
    targets = MixtureTargets(sources={"books": 1, None: 1}, tokens=20_000)
    rates_df = with_mixing_rates(
        spark.createDataFrame(rows, SCHEMA), classifier, targets
    )
    totals = expected_tokens(rates_df.collect())
    unlisted_tokens = totals[None] + totals["web"] + totals["news"]
    assert (totals["books"], unlisted_tokens) == pytest.approx(
        (10_000, 10_000), rel=0.003
    )
    assert "out of reach" not in caplog.text


@pytest.mark.parametrize("weights", [{}, {"web": 0}, {"web": 2, "books": -1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights must not"):
        MixtureTargets(sources=weights)


def test_infeasible_target_clamps_rates_and_warns(spark, classifier, caplog):
    targets = MixtureTargets(sources={"books": 1}, tokens=10**6, max_rate=2)
    rates_df = with_mixing_rates(
        spark.createDataFrame(ROWS, SCHEMA), classifier, targets
    )
    assert rates_df.where((col("rate") < 0) | (col("rate") > 2)).isEmpty()
    assert rates_df.where("source = 'books' AND rate < 2").isEmpty()
    assert "out of reach" in caplog.text


def test_rejects_weight_for_unknown_domain(spark, classifier):
    with pytest.raises(ValueError, match="weights must be for"):
        with_mixing_rates(
            spark.createDataFrame(ROWS, SCHEMA), classifier, MixtureTargets({"air": 1})
        )


def test_edge_case_rows(spark, classifier):
    edge_cases = [
        (-1, None, "web"),
        (-2, "", None),
        (None, generate_domain_text(9), None),
    ]
    edge_cases += [(-3, generate_domain_text(8), None)] * 99
    docs = spark.createDataFrame([*ROWS, *edge_cases], SCHEMA)
    actual = check_and_drop_conflicting_columns(
        with_mixing_rates(add_conflicting_columns(docs, "rate"), classifier)
    )
    assert len(actual) == len(ROWS) + len(edge_cases)
    source_tokens = Counter()
    for row in actual:
        assert row["n_tokens"] == len((row["text"] or "").split())
        source_tokens[row["source"]] += row["n_tokens"]
    scale = source_tokens.total() / sum(n**0.5 for n in source_tokens.values())
    totals = expected_tokens(actual)
    for source, n_tokens in source_tokens.items():
        assert totals[source] == pytest.approx(scale * n_tokens**0.5, rel=0.003)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None)], [(1, "long " * 300_000, "web")]]
)
def test_trivial_corpus_with_untrained_classifier_uses_rate_one(spark, rows):
    untrained = DomainClassifier.fit(
        spark.createDataFrame([], "text string, domain string")
    )
    actual = with_mixing_rates(spark.createDataFrame(rows, SCHEMA), untrained).collect()
    assert [(row.posteriors, row.rate) for row in actual] == [
        ({"unknown": 1}, 1)
    ] * len(rows)
