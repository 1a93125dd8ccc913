from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ratetide.llm.tables import read_documents, workspace
from tests.llm.corpus import generate_text

DOCUMENTS_SCHEMA = pa.schema(
    zip(corpus_pipeline.COLUMNS, ["int64", *["string"] * 3, "int64"])
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})


def write_corpus(data_dir, docs: list[tuple], labels: list[tuple]) -> str:
    for name, schema, rows in (
        ("documents", DOCUMENTS_SCHEMA, docs),
        ("labels", LABELS_SCHEMA, labels),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        with_conflicting_column = table.append_column(
            "kept", pa.array(["mine"] * len(rows), pa.string())
        )
        pq.write_table(with_conflicting_column, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict[str, list]:
    """Output rows by stage name for a corpus that exercises every pipeline stage."""
    # "snarfwit" is a synthetic toxic term.
    texts = {n: generate_text(n, 60) + " snarfwit" * 3 * (n < 40) for n in range(200)}
    texts[200] = f"{texts[100]}!\n{generate_text('own', 30)}"
    texts[201] = texts[101]
    words = texts[102].split()
    texts[202] = "\n".join(" ".join(words[start : start + 20]) for start in (0, 20, 40))
    docs = [
        (n, text, "en", "web" if n % 4 else "books", len(text))
        for n, text in texts.items()
    ]
    docs += [docs[150], (203, None, None, None, None)]
    docs += [(None, generate_text("long", 20_000), "en", "web", 0)]
    labels = [(n, 1, int(n < 40)) for n in range(200)]
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), docs, labels)
    results, df = {}, read_documents(spark, data_dir)
    with workspace(spark) as save:
        for name, stage in corpus_pipeline.STAGES:
            df = save(stage(spark, df, data_dir))
            results[name] = df.collect()
    return results


def ids(rows: list) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_each_filter_drops_only_expected_documents(outputs):
    assert ids(outputs["toxicity"]) == Counter([*range(40, 204), 150, None])
    assert ids(outputs["toxicity"]) - ids(outputs["line_dedup"]) == Counter([201])
    assert ids(outputs["line_dedup"]) - ids(outputs["near_dedup"]) == Counter(
        [150, 202]
    )
    (trimmed,) = (row for row in outputs["near_dedup"] if row.doc_id == 200)
    assert (trimmed.text, trimmed.n_chars) == (
        generate_text("own", 30),
        len(generate_text("own", 30)),
    )


def test_mixing_rebalances_sources_and_packing_preserves_token_counts(outputs, encode):
    before, after = (
        Counter(r.source for r in outputs[name]) for name in ("near_dedup", "mixing")
    )
    assert after["books"] > before["books"] and after["web"] < before["web"]
    token_counts = Counter()
    for row in outputs["mixing"]:
        assert list(row.asDict()) == corpus_pipeline.COLUMNS
        token_counts[row.doc_id] += len(encode(row.text)) + 1
    for row in outputs["packing"]:
        token_counts[row.doc_id] -= row.n_tokens
    assert set(token_counts.values()) == {0}


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
