"""End-to-end tests for the CLI, from loading data to reporting."""

from __future__ import annotations

import json

import pytest

from cartlake import cli
from cartlake.contracts import PAYMENTS, SOURCE_NAMES
from cartlake.lake.layout import Lake
from cartlake.sources.snapshots import SnapshotTable


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_every_query_is_listed_with_a_description(run):
    lines = run("list").splitlines()
    assert [line.split()[0] for line in lines] == list(cli.discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_lake_commands_run_end_to_end_and_load_is_idempotent(
    spark, run, awkward_dir, tmp_path
):
    load_args = ("load", "--sources", awkward_dir, "--lake", tmp_path)
    assert "dead_letter" in run(*load_args)
    initial_count = Lake(spark, str(tmp_path)).gold.read(PAYMENTS).count()
    assert "gold/payment_kpis: " in run("compact", "--lake", tmp_path)
    run(*load_args)
    assert Lake(spark, str(tmp_path)).gold.read(PAYMENTS).count() == initial_count > 0
    assert "Credit Card" in run(
        "kpis", "--lake", tmp_path, "--start", "2018-06-01", "--state", "SP"
    )
    assert "gold_avg_score" in run("check", "--lake", tmp_path)
    assert "shop_sellers" in run("live", "topic_health", "--lake", tmp_path, "--once")
    assert "2018-" in run("live", "daily_delivery_kpis", "--lake", tmp_path, "--once")

    assert "removed_rows" in run(
        "erase", "--lake", tmp_path, "--inactive-since", "2030-01-01"
    )
    assert Lake(spark, str(tmp_path)).gold.read(PAYMENTS).count() < initial_count
    assert "gold/payment_kpis/appended_at=" in run("superseded", "--lake", tmp_path)


def test_quality_jobs_skip_missing_tables(run, tmp_path):
    (tmp_path / "shop_sellers.csv").write_text("seller_id,seller_state\ns1,SP\ns1,RJ\n")
    common_args = ("--sources", tmp_path, "--output")
    assert "lack the columns seller_zip_code_prefix" in run(
        "validate", *common_args, tmp_path / "log"
    )
    assert "green" in run("profile", *common_args, tmp_path / "reports")
    assert "primary_key_uniqueness" in run(
        "quarantine", *common_args, tmp_path / "quarantine"
    )


def test_query_result_can_be_saved(spark, run, awkward_dir, tmp_path):
    run(
        "query",
        "complaint_signals",
        "--sources",
        awkward_dir,
        "--save",
        tmp_path / "signals",
    )
    assert spark.read.parquet(str(tmp_path / "signals")).count() == 5


def test_query_rerun_overwrites_stored_output(
    spark, run, awkward_dir, empty_dir, tmp_path
):
    row_counts = []
    for source_dir in (awkward_dir, empty_dir):
        run("query", "delivery_rollup", "--sources", source_dir, "--output", tmp_path)
        row_counts.append(SnapshotTable(spark, str(tmp_path)).read().count())
    assert row_counts[0] > row_counts[1] == 0
    with pytest.raises(SystemExit, match="stores nothing"):
        run("query", "top_states", "--sources", awkward_dir, "--output", tmp_path)


def test_contracts_are_printed_as_json(run):
    assert (
        tuple(contract["name"] for contract in json.loads(run("contracts")))
        == SOURCE_NAMES
    )
