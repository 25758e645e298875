"""Tests for shared storage, session handling, query plans and the CLI."""

import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from clubflow import cli, storage
from clubflow.operators.enrichment import ResponseCache
from clubflow.plans import (
    fan_reports,
    game_reports,
    page_reports,
    run_reports,
    ticket_feeds,
)
from clubflow.session import run_concurrently, session_settings
from clubflow.sinks.outbox import Destination
from clubflow.sinks.receivers import BulkJobReceiver
from clubflow.sources.api.landing import Fetcher
from clubflow.transport import HttpTransport
from tests.helpers import get_query_plan, values


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [file] = storage.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cleanup_removes_only_intermediate_results_created_in_context(spark):
    [outer_file] = storage.materialize(spark.range(1, numPartitions=1)).inputFiles()
    with storage.removing_intermediate_results():
        [inner_file] = storage.materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert storage.exists(inner_file)
    assert storage.exists(outer_file) and not storage.exists(inner_file)


def test_remove_owned_dir_rejects_dir_not_created_by_this_run(tmp_path):
    with pytest.raises(ValueError, match="not made by this run"):
        storage.remove_owned_dir(str(tmp_path))


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_write_once_ignores_output_of_interrupted_write(spark, tmp_path):
    no_marker_writer = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(str(tmp_path / "attempt_0"))
    for n_rows in (1, 2):
        assert values(
            storage.write_once(spark, str(tmp_path), lambda n=n_rows: spark.range(n)),
            "id",
        ) == [0]


def test_session_settings_are_restored_and_concurrent_errors_propagate(spark):
    with pytest.raises(ZeroDivisionError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "own.key": "1"}
    ):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("own.key", None),
    ) == ("8", None)


def test_executor_code_unpickles_without_package_installed(tmp_path):
    transport = HttpTransport("https://service.example")
    pickled = cloudpickle.dumps(
        [
            Fetcher({"shop": transport}),
            Destination(BulkJobReceiver(transport)),
            ResponseCache(str, ""),
        ]
    )
    script = "import pickle, sys; sys.modules['clubflow'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )


@pytest.mark.parametrize(
    "job",
    [
        ticket_feeds.ticket_payment_reconciliation,
        page_reports.order_fetch_backlog,
        page_reports.backfill_window_plan,
        game_reports.game_day_spend,
        fan_reports.fan_email_union,
        fan_reports.daily_traffic_report,
        run_reports.load_health_report,
        run_reports.delivery_reject_summary,
    ],
)
def test_report_plans_avoid_python_udfs_single_partitions_and_cross_joins(
    spark, small_data_dir, capsys, job
):
    plan = get_query_plan(job(spark, small_data_dir), capsys)
    assert not [
        keyword
        for keyword in (
            "Python",
            "MapInArrow",
            "SinglePartition",
            "Cartesian",
            "NestedLoop",
        )
        if keyword in plan
    ]


def test_filters_are_pushed_down_and_limits_apply_before_shuffle(
    spark, small_data_dir, capsys
):
    assert "EqualTo(endpoint,payments)" in get_query_plan(
        ticket_feeds.ticket_payment_reconciliation(spark, small_data_dir), capsys
    )
    assert "row_number(), 5, Partial" in get_query_plan(
        run_reports.delivery_reject_summary(spark, small_data_dir), capsys
    )


def test_cli_lists_and_runs_jobs(spark, small_data_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "ticket_sales_sync" in capsys.readouterr().out
    cli.main(
        [
            "run",
            "contacts_csv_export",
            small_data_dir,
            "--folder",
            str(tmp_path),
            "--run-time",
            "2026-01-02",
        ],
        spark,
    )
    assert (tmp_path / "20260102-contacts-csv").is_dir()
    cli.main(
        ["run", "game_timeline", small_data_dir, "--output", str(tmp_path / "games")],
        spark,
    )
    assert "puck_drop" in spark.read.parquet(str(tmp_path / "games")).columns
    cli.main(
        [
            "run",
            "member_app_delivery",
            small_data_dir,
            "--outbox",
            str(tmp_path / "outbox"),
        ],
        spark,
    )
    assert sorted(path.name for path in (tmp_path / "outbox").iterdir()) == [
        "payloads",
        "receipts",
    ]
    with pytest.raises(SystemExit):
        cli.main(["run", "game_timeline", small_data_dir, "--folder", "unused"], spark)
