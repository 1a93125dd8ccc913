"""Multi-batch and interrupted streams must produce the same results as a single batch run."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratetide.sources.files import HadoopFileSystem
from ratetide.streaming.alerts import stream_jump_alerts
from ratetide.streaming.bars import daily_bars, late_quotes, stream_daily_bars
from ratetide.streaming.batches import TriggerConfig
from ratetide.streaming.health import stream_feed_health
from ratetide.streaming.loads import stream_file_ingest, stream_load_rates
from ratetide.streaming.metrics import (
    stream_behavior_clusters,
    stream_daily_report,
    stream_momentum,
)
from tests.samples import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
STREAMED_TABLES = ("incoming_rates", "raw_files")


class StagedInput:
    """A data directory that receives quotes and raw files in three parts, split by ID."""

    def __init__(self, folder: Path):
        self.folder, self.data_dir = folder, str(folder)
        self.tables = generate_edge_case_tables()
        self.clock = time.time() - 60
        for name, rows in self.tables.items():
            if name in STREAMED_TABLES:
                (folder / f"{name}.parquet").mkdir()
                rows.sort(key=lambda row: row[0])
            else:
                pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")

    def deliver(self, *parts: int) -> None:
        for part in parts:
            self.clock += 1
            for name in STREAMED_TABLES:
                rows = self.tables[name]
                start, end = (
                    len(rows) * boundary // 3 for boundary in (part, part + 1)
                )
                duplicates = rows[:start:7] if name == "incoming_rates" else []
                staging_path = self.folder / f"{name}.parquet" / "_upload"
                pq.write_table(
                    make_arrow_table(name, rows[start:end] + duplicates), staging_path
                )
                os.utime(staging_path, (self.clock, self.clock))
                staging_path.rename(staging_path.with_name(f"part-{part}.parquet"))


@pytest.fixture
def arrivals(tmp_path):
    return StagedInput(tmp_path)


def fail_after_each_commit(monkeypatch):
    original_publish = HadoopFileSystem.publish

    def publish_then_fail(fs, staging_path, target_path):
        original_publish(fs, staging_path, target_path)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(HadoopFileSystem, "publish", publish_then_fail)


@pytest.mark.parametrize(
    "job",
    [
        stream_file_ingest,
        stream_daily_report,
        stream_daily_bars,
        stream_feed_health,
        stream_jump_alerts,
    ],
)
def test_stream_resumes_after_any_commit(spark, arrivals, warehouse, monkeypatch, job):
    def run_job():
        return job(spark, arrivals.data_dir, root=warehouse.root)

    arrivals.deliver(0)
    run_job()
    arrivals.deliver(1)
    failure_count = 0
    with monkeypatch.context() as patch:
        fail_after_each_commit(patch)
        while failure_count < 10:
            try:
                run_job()
                break
            except StreamingQueryException as error:
                assert "stopped by the test" in str(error)
                failure_count += 1
    assert 2 <= failure_count < 10
    arrivals.deliver(2)
    assert_matches_sql(run_job(), job, arrivals.data_dir)


@pytest.mark.parametrize(
    "job", [stream_load_rates, stream_momentum, stream_behavior_clusters]
)
def test_batch_boundaries_and_restart_do_not_affect_results(
    spark, arrivals, warehouse, job
):
    arrivals.deliver(0, 1, 2)
    job(spark, arrivals.data_dir, warehouse.root, ONE_FILE_PER_BATCH)
    assert warehouse.rates.version() == 4
    assert_matches_sql(
        job(spark, arrivals.data_dir, warehouse.root), job, arrivals.data_dir
    )
    invalid_quotes_sql = """
        WITH $quotes
        SELECT quote_id FROM incoming_rates
        EXCEPT SELECT quote_id FROM quotes JOIN currency USING (currency_symbol)"""
    quarantined_df = warehouse.quote_quarantine.read().select("quote_id")
    assert_rows_equal(
        quarantined_df, run_sql(invalid_quotes_sql, arrivals.data_dir).fetchall()
    )


@pytest.mark.parametrize("job", [stream_daily_bars, stream_feed_health])
def test_arrival_order_does_not_affect_bars_or_counts(spark, arrivals, job):
    arrivals.deliver(2, 0, 1)
    assert_matches_sql(
        job(spark, arrivals.data_dir, pace=ONE_FILE_PER_BATCH), job, arrivals.data_dir
    )


@pytest.mark.parametrize(
    "job", [stream_load_rates, stream_jump_alerts, stream_file_ingest]
)
def test_out_of_order_files_are_rejected_unless_in_same_batch(spark, arrivals, job):
    arrivals.deliver(1, 0)
    with pytest.raises(StreamingQueryException, match="came in a later batch"):
        job(spark, arrivals.data_dir, pace=ONE_FILE_PER_BATCH)
    assert_matches_sql(job(spark, arrivals.data_dir), job, arrivals.data_dir)


def test_seen_quotes_table_stores_only_ids(spark, arrivals, warehouse):
    arrivals.deliver(0)
    stream_feed_health(spark, arrivals.data_dir, warehouse.root)
    files = Path(warehouse.root, "tables", "feed_health_seen_quotes").rglob("*.parquet")
    assert {tuple(pq.read_schema(file).names) for file in files} == {("quote_id",)}


def test_late_quotes_are_stored_exactly_once(spark, arrivals, warehouse):
    arrivals.deliver(0, 1)
    stream_daily_bars(spark, arrivals.data_dir, warehouse.root, ONE_FILE_PER_BATCH)
    late_sql = """
        WITH $quotes
        SELECT * EXCLUDE (rate_date) FROM quotes WHERE received_at > quoted_at + INTERVAL 48 HOUR"""
    assert_rows_equal(
        late_quotes(warehouse).read(), run_sql(late_sql, arrivals.data_dir).fetchall()
    )


def test_metrics_initialize_from_history_before_quotes_arrive(spark, arrivals):
    momentum_df = stream_momentum(spark, arrivals.data_dir)
    assert (
        momentum_df.where("currency_symbol = 'GGG'").first().avg_cons_perc_change
        == 0.9901
    )


def test_running_stream_processes_new_files(spark, arrivals, warehouse):
    trigger = TriggerConfig(every="200 milliseconds")
    deadline = time.monotonic() + 300
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_daily_bars, spark, arrivals.data_dir, warehouse.root, trigger
        )
        try:
            for part in (0, 1):
                arrivals.deliver(part)
                while daily_bars(warehouse).version() <= part:
                    assert not future.done(), future.exception()
                    assert time.monotonic() < deadline
                    time.sleep(0.2)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_sql(future.result(), stream_daily_bars, arrivals.data_dir)


@pytest.mark.parametrize("job", [stream_load_rates, stream_daily_bars])
def test_missing_data_directory_raises_file_not_found(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        job(spark, str(tmp_path / "mistyped"))
