"""Store a corpus as one token id stream in Huffman-coded files with block-level random access.

Each file is named after the stream offset of its first id, contains whole documents, and can be
read independently. All numbers are little-endian::

    magic         8 bytes
    header        5 x int64: start offset, document count, id count, ids per block, vocabulary size
    code lengths  uint8 per vocabulary id
    documents     per document: int64 doc_id, uint8 doc_id null flag, int64 id count
    checkpoints   int64 per block: its starting bit offset in the payload
    payload       the codes, most significant bit first, padded with at least four zero bytes
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from ratetide.llm.arrays import (
    Batches,
    Ragged,
    split_by_size,
    lengths_to_offsets,
    run_offsets,
    iter_slices,
)
from ratetide.llm.huffman import CanonicalCode, code_lengths
from ratetide.llm.tables import text_or_empty, workspace
from ratetide.llm.tokenizing import SLICE_BYTES, Vocabulary, encode_texts
from ratetide.session import get_shuffle_partitions
from ratetide.sources.files import HadoopFileSystem

_MAGIC = b"TOKHUFF1"
_HEADER = struct.Struct("<8s5q")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])
_IDS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class TokenFile:
    """An in-memory token file whose payload is still Huffman-coded."""

    start: int
    documents: np.ndarray
    code: CanonicalCode
    block_size: int
    checkpoints: np.ndarray
    payload: np.ndarray

    @classmethod
    def parse(cls, content: bytes | np.ndarray) -> TokenFile:
        magic, start, n_documents, n_ids, block_size, n_codes = _HEADER.unpack_from(
            content
        )
        if magic != _MAGIC:
            raise ValueError("not a token file")
        sizes = [_HEADER.size, n_codes, n_documents * _DOCUMENT_DTYPE.itemsize]
        sizes.append(-(-n_ids // block_size) * 8)
        sections = np.split(np.frombuffer(content, np.uint8), np.cumsum(sizes))
        _, lengths, documents, checkpoints, payload = sections
        code = CanonicalCode(lengths)
        return cls(
            start,
            documents.view(_DOCUMENT_DTYPE),
            code,
            block_size,
            checkpoints.view("<i8"),
            payload,
        )

    def to_bytes(self) -> bytes:
        lengths = self.code.lengths
        n_ids = self.documents["n_tokens"].sum()
        header = _HEADER.pack(
            _MAGIC,
            self.start,
            len(self.documents),
            n_ids,
            self.block_size,
            len(lengths),
        )
        sections = lengths, self.documents, self.checkpoints.astype("<i8"), self.payload
        return header + b"".join(section.tobytes() for section in sections)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in the file-relative range ``[start, stop)``, decoding only its blocks."""
        size = self.block_size
        bit_offsets = self.checkpoints[start // size : -(-stop // size)]
        return self.code.decode(self.payload, bit_offsets, size)[start % size :][
            : stop - start
        ]


def _tokenize_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int
) -> DataFrame:
    """Tokenize each document and record its ``offset`` in ``part``, its id range partition."""

    def tokenize(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in batches:
            for chunk in iter_slices(batch["text"], SLICE_BYTES):
                text_ids = encode_texts(batch["text"][chunk], vocabulary)
                terminated_ids = np.insert(
                    text_ids.values, text_ids.offsets[1:], end_id
                )
                ids = Ragged(terminated_ids, lengths_to_offsets(text_ids.lengths + 1))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "part": np.full(len(ids), partition_id),
                        "offset": offset + ids.offsets[:-1],
                        "n_tokens": ids.lengths,
                        "ids": ids.to_arrow(),
                    }
                )
                offset += len(terminated_ids)

    sort_keys = ["doc_id", xxhash64("text")]
    return (
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .repartitionByRange(get_shuffle_partitions(docs.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            tokenize, "doc_id long, part long, offset long, n_tokens long, ids binary"
        )
    )


def _count_token_ids(tokenized: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    vocab_size = vocabulary.size
    id_type = vocabulary.id_type

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in iter_slices(batch["ids"], SLICE_BYTES):
                ids = Ragged.from_arrow(batch["ids"][chunk], id_type)
                counts += np.bincount(ids.values, minlength=vocab_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id long, uses long"
    )
    totals = np.zeros(vocab_size, np.int64)
    for token_id, count in partial_counts.groupBy("id").sum("uses").collect():
        totals[token_id] = count
    return totals


def _iter_contiguous_chunks(
    batches: Batches, partition_starts: np.ndarray, size: int
) -> Iterator[pa.Table]:
    """Yield runs of documents that are contiguous and start in the same ``size``-id interval."""
    buffered, expected = [], None
    for batch in batches:
        starts = partition_starts[batch["part"].to_numpy()] + batch["offset"].to_numpy()
        offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())
        batch = batch.append_column("start", pa.array(starts))
        runs = run_offsets(starts - offsets[:-1], starts // size)
        for first, stop in zip(runs, runs[1:]):
            if buffered and (starts[first], starts[first] // size) != expected:
                yield pa.Table.from_batches(buffered)
                buffered = []
            buffered.append(batch[first:stop])
            expected = (
                starts[first] + offsets[stop] - offsets[first],
                starts[first] // size,
            )
    if buffered:
        yield pa.Table.from_batches(buffered)


def _encode(
    rows: pa.Table, id_type: np.dtype, code: CanonicalCode, block_size: int
) -> TokenFile:
    documents = np.empty(rows.num_rows, _DOCUMENT_DTYPE)
    documents["doc_id"] = rows["doc_id"].fill_null(0).to_numpy()
    documents["is_null"] = rows["doc_id"].is_null().to_numpy()
    documents["n_tokens"] = rows["n_tokens"].to_numpy()
    payload, checkpoints = code.encode(
        Ragged.from_arrow(rows["ids"], id_type).values, block_size
    )
    start = rows["start"][0].as_py()
    payload_array = np.frombuffer(payload, np.uint8)
    return TokenFile(start, documents, code, block_size, checkpoints, payload_array)


def _write_atomically(file: TokenFile, folder_uri: str) -> None:
    """Write to a hidden temp file and rename it, so a retried task replaces the whole file."""
    fs, folder = pyarrow.fs.FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(file.to_bytes())
    fs.move(temp_path, f"{folder}/tokens-{file.start:016d}.huff")


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    max_bits: int = 20,
    block_size: int = 1024,
    file_size: int = 1 << 24,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to a new ``folder``.

    A single Huffman code of at most ``max_bits`` per id is built from corpus-wide token counts.
    A block holds ``block_size`` ids, and a file holds up to about ``file_size`` ids or one longer
    document. The folder is published only once complete, and executors must be able to access it
    through PyArrow.

    Documents are sorted by ascending ``doc_id``, nulls first, with ties broken by a text hash.
    Duplicate rows are all written. A null or empty text produces only ``end_id``. Empty input
    produces an empty folder.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(spark, tokenizer_path)
    fs = HadoopFileSystem(spark, folder)
    folder = fs.qualified(folder)
    id_type = vocabulary.id_type
    if not 0 <= end_id < vocabulary.size:
        raise ValueError(f"the vocabulary has no id {end_id}")
    if fs.exists(folder):
        raise FileExistsError(folder)

    with workspace(spark) as save, fs.staging(folder.rpartition("/")[0]) as staging_dir:
        tokenized = save(_tokenize_documents(docs, vocabulary, end_id))
        lengths = code_lengths(_count_token_ids(tokenized, vocabulary), max_bits)
        sizes = dict(tokenized.groupBy("part").sum("n_tokens").collect())
        partition_starts = lengths_to_offsets(
            [sizes.get(part, 0) for part in range(max(sizes, default=0) + 1)]
        )
        fs.make_folder(staging_dir)
        staging_uri = fs.uri(staging_dir)

        def write_partition(batches: Batches) -> Batches:
            code = CanonicalCode(lengths)
            for rows in _iter_contiguous_chunks(batches, partition_starts, file_size):
                _write_atomically(_encode(rows, id_type, code, block_size), staging_uri)
                yield pa.record_batch({"documents": [rows.num_rows]})

        tokenized.mapInArrow(write_partition, "documents long").write.format(
            "noop"
        ).mode("append").save()
        fs.publish(staging_dir, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is binary; decode it with ``numpy.frombuffer(ids, "<u4")``.
    """

    def iter_document_batches(file: TokenFile) -> Batches:
        offsets = lengths_to_offsets(file.documents["n_tokens"])
        for start, stop in split_by_size(offsets, _IDS_PER_BATCH):
            bounds = offsets[start : stop + 1]
            documents = file.documents[start:stop]
            ids = Ragged(
                file.read(bounds[0], bounds[-1]).astype("<u4", copy=False),
                bounds - bounds[0],
            )
            doc_ids = np.ma.array(
                documents["doc_id"].copy(), mask=documents["is_null"].copy()
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids),
                    "start": file.start + bounds[:-1],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_arrow(),
                }
            )

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            contents = Ragged.from_arrow(batch["content"])
            for row in range(len(contents)):
                yield from iter_document_batches(TokenFile.parse(contents[row]))

    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.huff").load(folder)
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return files.select("content").mapInArrow(decode, schema)
