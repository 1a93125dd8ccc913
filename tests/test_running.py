"""Tests for the CLI and the Spark session's shared directory."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from ratetide import cli
from ratetide.jobs import all_jobs
from ratetide.session import (
    CHECKPOINT_SETTING,
    materialize,
    get_shared_dir,
    new_work_dir,
)
from ratetide.sources.warehouse import Warehouse
from ratetide.streaming.health import stream_feed_health
from tests.samples import EDGE_RATES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    quote,
    settings,
    write_tables,
)


def test_every_job_has_cli_subcommand():
    parser = cli.build_parser()
    for name, job in all_jobs().items():
        assert parser.parse_args([name, "some/folder"]).job is job


def test_cli_passes_options_to_job_and_does_not_overwrite_output(
    spark, edge_dir, tmp_path
):
    output_path = str(tmp_path / "clusters")
    argv = [
        "behavior_clusters",
        edge_dir,
        "--volatile-above",
        "50",
        "--output",
        output_path,
    ]
    cli.main(argv)
    volatile_df = spark.read.parquet(output_path).where(
        "volatility_cluster = 'Volatile'"
    )
    assert_rows_equal(volatile_df.select("currency_symbol"), [("EEE",)])
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(argv)


def test_cli_prints_result_when_output_is_omitted(spark, edge_dir, capsys):
    cli.main(["momentum_leaderboard", edge_dir, "--top", "1"])
    stdout = capsys.readouterr().out
    assert "GGG" in stdout and "FFF" not in stdout


def test_cli_compacts_deploys_and_rolls_back_warehouse(spark, edge_dir):
    root = Warehouse.over(spark, edge_dir).root
    cli.main(["compact", root])
    cli.main(["deploy", root, "from_command_line"])
    assert_rows_equal(spark.table("from_command_line.exchange_rates"), EDGE_RATES)
    cli.main(["rollback", root, "from_command_line"])
    assert not spark.catalog.tableExists("from_command_line.exchange_rates")


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert new_work_dir(spark, "trial").startswith(checkpoint_dir)


def test_shared_dir_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_session_time_zone_does_not_shift_timestamps(spark, tmp_path):
    dst_timestamps = ["2025-03-30 02:30", "2025-03-30 03:30", "2025-10-26 02:30"]
    quotes = [
        quote(quote_id, "AAA", quoted_at, 1)
        for quote_id, quoted_at in enumerate(dst_timestamps)
    ]
    data_dir = write_tables(tmp_path, incoming_rates=quotes)
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert_matches_sql(
            stream_feed_health(spark, data_dir), stream_feed_health, data_dir
        )
