"""A Parquet table with atomic writes that are safe to retry.

Spark's built-in ``append`` exposes partial output when a write fails. Here, each write goes to a
hidden staging directory, where it can be validated, and is published by a single rename to
``<table>/commit=<n>``. That path can be created only once, so one of two concurrent writers fails.
Each commit lists the directories, or *segments* (``pieces``), that make up that table version.
Published files are immutable, so queries read a consistent snapshot.
"""

from __future__ import annotations

import json
import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from ratetide.session import BROADCAST_KEYS, materialize, get_shuffle_partitions
from ratetide.sources.files import HadoopFileSystem

Validator = Callable[[DataFrame], None]

_ADOPT = "adopt"
_APPEND = "append"
_UPSERT = "upsert"
_REWRITE = "rewrite"
# The single data directory in each commit to an unpartitioned table.
_DEFAULT_PARTITION = "rows=all"
_WRITES_BETWEEN_SIZE_CHECKS = 16
# Compaction budget, in bytes rewritten per segment eliminated.
_REWRITE_BYTES_PER_PIECE = 64 * 2**20
_SMALL_FILE_BYTES = 16 * 2**20
_ROWS_PER_FILE = 20_000_000

logger = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """The write was aborted because another job committed to the table first."""


class Partitioning(NamedTuple):
    """A partition column; ``of`` derives its integer value from the ``grows_along`` column."""

    name: str
    of: Callable[[Column], Column]


class _Segment(NamedTuple):
    """The data one commit wrote to one partition. For adopted data, ``source`` is its path."""

    commit: int
    kind: str
    partition: int | None = None
    source: str | None = None


class _Commit(NamedTuple):
    number: int
    kind: str
    tag: str
    pieces: list[_Segment]

    def written(self) -> list[_Segment]:
        return [seg for seg in self.pieces if seg.commit == self.number]


class Table:
    """A versioned table with the given ``schema`` and one row per ``key``.

    ``grows_along`` names a key column that tends to increase across writes. Lookups use it for
    partition pruning and for data skipping based on Parquet statistics. Set ``sparse`` when each
    task writes only a few rows, so the output is rebalanced to avoid small files.

    Writes with a ``tag`` of the form ``<writer>.<batch>`` are idempotent: retrying a writer's
    latest write returns the rows already committed. ``on_change`` is called after every write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        grows_along: str | None = None,
        partitioning: Partitioning | None = None,
        sparse: bool = False,
        on_change: Callable[[Table], None] = lambda table: None,
    ):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.grows_along = grows_along
        self.partitioning = partitioning
        self.sparse = sparse
        self._on_change = on_change
        self._files = HadoopFileSystem(spark, path)
        self._commits = {0: _Commit(0, _APPEND, "", [])}
        self._made_here: set[_Segment] = set()

    def version(self) -> int:
        """Return the latest commit number, or 0 for a new table."""
        names = self._files.names(self.path, "commit=")
        return int(names[-1].removeprefix("commit=")) if names else 0

    def is_new(self) -> bool:
        return self.version() == 0

    def last_tag(self) -> str:
        """Return the latest write's tag; empty if it was untagged or the table is new."""
        return next((commit.tag for commit in self._history()), "")

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot; later writes do not affect the result.

        If ``partitions`` is given, other partitions are pruned before file listing. Adopted data
        is unpartitioned and always included.
        """
        segments = self._latest().pieces
        if partitions is not None:
            segments = [
                s for s in segments if s.partition is None or s.partition in partitions
            ]
        return self._newest_rows(segments)

    def read_since(self, version: int) -> DataFrame:
        """Read the rows inserted or updated after ``version``.

        If their files were since compacted and deleted, read the rewritten partitions in full.
        """
        commits = takewhile(lambda commit: commit.number > version, self._history())
        written, live = [
            seg for c in commits for seg in c.written()
        ], self._latest().pieces
        replaced = (seg for seg in set(written).difference(live) if not seg.source)
        if not all(self._files.exists(self._folder(seg)) for seg in replaced):
            written = [seg for seg in live if seg.commit > version]
        return self._newest_rows(written)

    def near(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the stored rows matching ``keys``, which is evaluated twice.

        The scan is limited to the keys' dates or, for other types, their range in each partition.
        Small key sets are also broadcast, so a small batch never shuffles the historical data.
        """
        if self.is_new() or not self.grows_along:
            return self.read()
        name = self.grows_along
        dtype = self.schema[self.grows_along].dataType.simpleString()
        # Dates have bounded cardinality, so collecting the distinct values is safe.
        values = (
            collect_set(name) if dtype == "date" else array(F.min(name), F.max(name))
        )
        # Collect as strings to avoid time zone conversion when timestamps pass through Python.
        aggs = count("*").alias("rows"), values.cast("array<string>").alias("texts")
        stats = keys.groupBy(self._partition().alias("partition")).agg(*aggs).collect()
        if dtype == "date":
            predicate = _build_date_predicate(
                name, [day for row in stats for day in row.texts]
            )
        else:
            range_template = (
                f"{name} BETWEEN CAST('{{}}' AS {dtype}) AND CAST('{{}}' AS {dtype})"
            )
            predicate = " OR ".join(
                [range_template.format(*row.texts) for row in stats] or ["false"]
            )
        existing = self.read({row.partition for row in stats}).where(predicate)
        if sum(row.rows for row in stats) > BROADCAST_KEYS:
            return existing
        return existing.join(broadcast(keys.select(self.key)), self.key, "left_semi")

    def absent(self, df: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table.

        To avoid a checkpoint, pass ``keys``: a cheap-to-read DataFrame with every key in ``df``.
        """
        if self.is_new():
            return df
        if not self.grows_along:
            return df.join(self.read(), self.key, "left_anti")
        if keys is None:
            df = keys = materialize(df)
        return df.join(self.near(keys), self.key, "left_anti")

    def adopt(self, parquet_path: str) -> None:
        """Initialize a new table from existing Parquet data without copying or modifying it."""
        seg = _Segment(
            1,
            _ADOPT,
            source=HadoopFileSystem(self.spark, parquet_path).qualified(parquet_path),
        )
        with self._files.staging(self.path) as staging_dir:
            self._publish(f"{staging_dir}/rows", _Commit(1, _ADOPT, "", [seg]))
        self._on_change(self)

    def append(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Append rows whose keys are known to be new, and return them as stored."""
        return self.append_once(lambda: df, tag)

    def append_once(
        self, build_df: Callable[[], DataFrame], tag: str = ""
    ) -> DataFrame:
        """Like ``append``, but skip ``build_df`` if the tagged write is already committed."""
        return self._commit(_APPEND, build_df, tag)

    def insert_absent(
        self,
        df: DataFrame,
        tag: str = "",
        keys: DataFrame | None = None,
        check: Validator | None = None,
    ) -> DataFrame:
        """Insert and return the rows with new keys. Existing rows are never updated.

        ``check`` validates the staged rows before they are published and may raise to abort.
        """
        return self._commit(_APPEND, lambda: self.absent(df, keys), tag, check)

    def upsert(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Upsert rows by key and return them, without rewriting other rows."""
        return self._commit(_APPEND if self.is_new() else _UPSERT, lambda: df, tag)

    def compact(self) -> None:
        """Rewrite each partition that has multiple segments or small files."""

        def is_fragmented(pieces: list[_Segment]) -> bool:
            if len(pieces) > 1 or pieces[0].kind != _APPEND:
                return len(pieces) > 1 or pieces[0].kind != _REWRITE
            size = self._files.size(self._folder(pieces[0]))
            return size < (self._count_files(pieces[0]) - 1) * _SMALL_FILE_BYTES

        self._rewrite(is_fragmented)
        self._on_change(self)

    def remove_replaced(self) -> list[str]:
        """Delete obsolete segments written by this instance and return the paths of the rest.

        This invalidates queries created before the compaction.
        """
        latest = self._latest()
        commits = (self._numbered(version) for version in range(1, latest.number + 1))
        replaced = {seg for commit in commits for seg in commit.written()}.difference(
            latest.pieces
        )
        for seg in replaced & self._made_here:
            self._files.remove_own(self._folder(seg))
        remaining = (
            self._folder(seg) for seg in replaced - self._made_here if not seg.source
        )
        return sorted(filter(self._files.exists, remaining))

    def file_counts(self) -> Counter[int | None]:
        """Count the data files in each partition, excluding adopted data."""
        counts = Counter()
        for seg in self._latest().pieces:
            if not seg.source:
                counts[seg.partition] += self._count_files(seg)
        return counts

    def plain_folders(self) -> list[str]:
        """Return directories on the table's file system that hold exactly its current rows.

        Only partitions that may contain superseded rows or reference another file system are
        rewritten first.
        """

        def is_directly_readable(seg: _Segment) -> bool:
            return (
                self._files.reaches(seg.source) if seg.source else seg.kind != _UPSERT
            )

        self._rewrite(lambda pieces: not all(map(is_directly_readable, pieces)))
        base_path = self._files.qualified(self.path)
        return [self._folder(seg, base_path) for seg in self._latest().pieces]

    def _commit(
        self,
        kind: str,
        build_df: Callable[[], DataFrame],
        tag: str,
        check: Validator | None = None,
    ) -> DataFrame:
        commit = self._done_before(tag) if tag else None
        if commit is None:
            if self.version() % _WRITES_BETWEEN_SIZE_CHECKS == 0:
                self._rewrite(self._has_piled_up)
            base, df = self._latest(), self._typed(build_df())
            if self.partitioning:
                df = df.hint("rebalance", self.partitioning.name)
            elif self.sparse:
                df = df.hint("rebalance")
            commit = self._write(
                df, _Commit(base.number + 1, kind, tag, base.pieces), check
            )
        self._on_change(self)
        return self._scan(commit.written()).drop("commit")

    def _rewrite(self, predicate: Callable[[list[_Segment]], bool]) -> None:
        """Compact each partition matching ``predicate`` into one segment.

        Adopted data spans all partitions, so a table containing it is treated as a single group.
        """
        base, groups = self._latest(), defaultdict(list)
        has_adopted_data = any(seg.source for seg in base.pieces)
        for seg in base.pieces:
            groups[None if has_adopted_data else seg.partition].append(seg)
        if not (
            selected := {
                seg for group in filter(predicate, groups.values()) for seg in group
            }
        ):
            return
        df = self._typed(
            self._newest_rows([seg for seg in base.pieces if seg in selected])
        )
        if self.partitioning:
            name = self.partitioning.name
            file_counts = df.groupBy(name).agg(
                ceil(count("*") / _ROWS_PER_FILE).alias("files")
            )
            bucket = pmod(xxhash64(*self.key), col("files"))
            df = df.join(broadcast(file_counts), name)
            df = df.repartition(get_shuffle_partitions(self.spark), name, bucket).drop(
                "files"
            )
        elif self.grows_along:
            sort_cols = [self.grows_along, *self.key]
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        else:
            df = df.hint("rebalance")
        unchanged = [seg for seg in base.pieces if seg not in selected]
        self._write(df, _Commit(base.number + 1, _REWRITE, "", unchanged))

    def _has_piled_up(self, pieces: list[_Segment]) -> bool:
        """Return whether clearing these segments and superseded rows justifies a compaction."""
        if len(pieces) < 2:
            return False
        budget = cost = 0
        for seg in pieces:
            folder = self._folder(seg)
            size = (
                HadoopFileSystem(self.spark, folder) if seg.source else self._files
            ).size(folder)
            budget += _REWRITE_BYTES_PER_PIECE + (
                2 * size if seg.kind == _UPSERT else 0
            )
            cost += size
        return cost < budget

    def _count_files(self, seg: _Segment) -> int:
        return len(self._files.names(self._folder(seg), "part-"))

    def _done_before(self, tag: str) -> _Commit | None:
        writer_prefix = tag[: tag.rindex(".") + 1]
        latest = next(
            (c for c in self._history() if c.tag.startswith(writer_prefix)), None
        )
        return latest if latest and latest.tag == tag else None

    def _partition(self) -> Column:
        return (
            self.partitioning.of(col(self.grows_along))
            if self.partitioning
            else lit(None)
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema and add the partition column, if any."""
        casts = (
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        )
        typed_df = df.selectExpr(*casts)
        if not self.partitioning:
            return typed_df
        return typed_df.withColumn(self.partitioning.name, self._partition())

    def _write(
        self, df: DataFrame, commit: _Commit, check: Validator | None = None
    ) -> _Commit:
        """Write ``df`` as new segments, add them to ``commit`` and publish it."""
        with self._files.staging(self.path) as staging_dir:
            output_dir, partitions = f"{staging_dir}/rows", [None]
            if self.partitioning:
                name = self.partitioning.name
                sorted_df = df.sortWithinPartitions(name, self.grows_along, *self.key)
                sorted_df.write.partitionBy(name).parquet(output_dir)
                folders = self._files.names(output_dir, f"{name}=")
                partitions = [int(folder.rpartition("=")[2]) for folder in folders]
            else:
                df.write.parquet(f"{output_dir}/{_DEFAULT_PARTITION}")
            if check:
                check(self.spark.read.schema(self.schema).parquet(output_dir))
            segments = [
                _Segment(commit.number, commit.kind, partition)
                for partition in partitions
            ]
            commit = commit._replace(pieces=commit.pieces + segments)
            self._publish(output_dir, commit)
        self._made_here.update(segments)
        return commit

    def _publish(self, staging_dir: str, commit: _Commit) -> None:
        self._files.write_text(
            f"{staging_dir}/_commit.json", json.dumps(commit._asdict())
        )
        try:
            self._files.publish(staging_dir, _get_commit_dir(self.path, commit.number))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} has a version {commit.number}"
            ) from error
        logger.info("committed version %d of %s", commit.number, self.path)

    def _numbered(self, version: int) -> _Commit:
        if version not in self._commits:
            text = self._files.read_text(
                f"{_get_commit_dir(self.path, version)}/_commit.json"
            )
            commit = _Commit(**json.loads(text))
            self._commits[version] = commit._replace(
                pieces=[_Segment(*s) for s in commit.pieces]
            )
        return self._commits[version]

    def _latest(self) -> _Commit:
        return self._numbered(self.version())

    def _history(self) -> Iterator[_Commit]:
        """Iterate over commits from newest to oldest, skipping compactions."""
        commits = (self._numbered(version) for version in range(self.version(), 0, -1))
        return (commit for commit in commits if commit.kind != _REWRITE)

    def _folder(self, seg: _Segment, base_path: str | None = None) -> str:
        name = (
            _DEFAULT_PARTITION
            if seg.partition is None
            else f"{self.partitioning.name}={seg.partition}"
        )
        return (
            seg.source
            or f"{_get_commit_dir(base_path or self.path, seg.commit)}/{name}"
        )

    def _newest_rows(self, pieces: Sequence[_Segment]) -> DataFrame:
        """Merge the segments on read, dropping rows superseded by a later upsert among them."""
        df = self._scan([seg for seg in pieces if not seg.source])
        for source_path in (seg.source for seg in pieces if seg.source):
            adopted_df = self.spark.read.schema(self.schema).parquet(source_path)
            df = df.unionByName(adopted_df.withColumn("commit", lit(0)))
        if upserts := [seg for seg in pieces if seg.kind == _UPSERT]:
            upserted_keys = (
                self._scan(upserts).select(*self.key, "commit").alias("newer")
            )
            keys_match = " AND ".join(f"own.{name} = newer.{name}" for name in self.key)
            is_superseded = expr(f"{keys_match} AND own.commit < newer.commit")
            df = df.alias("own").join(upserted_keys, is_superseded, "left_anti")
        return df.drop("commit")

    def _scan(self, pieces: Sequence[_Segment]) -> DataFrame:
        """Read all rows in the segments, including the commit number as a column."""
        schema = StructType([*self.schema, StructField("commit", IntegerType())])
        reader = self.spark.read.schema(schema)
        if pieces:
            reader = reader.option("basePath", self.path)
        df = reader.parquet(*map(self._folder, pieces)).selectExpr(*schema.names)
        # limit(0) marks the relation as empty, so the optimizer can eliminate joins and unions.
        return df if pieces else df.limit(0)


def _build_date_predicate(column: str, days: Sequence[str]) -> str:
    """Build a predicate covering ``days`` that Spark can push down to Parquet.

    Pushdown would shift the dates skipped by the 1582 Gregorian calendar reform, so all dates
    before 1583 are covered by a single range condition.
    """
    literals = [f"DATE '{day}'" for day in days if day >= "1583"]
    predicate = f"{column} IN ({', '.join(literals or ['NULL'])})"
    return (
        predicate
        if len(literals) == len(days)
        else f"{predicate} OR {column} < DATE '1583-01-01'"
    )


def _get_commit_dir(table_path: str, version: int) -> str:
    return f"{table_path}/commit={version:08d}"
