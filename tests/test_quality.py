"""Tests for validation, the validation log, reports and quarantine, using data with known quality issues."""

from __future__ import annotations

import json

import pytest

from cartlake.contracts import ITEMS, Contract, Field
from cartlake.quality import log, queries, report, sql, validation
from cartlake.quality.quarantine import Quarantine
from cartlake.sources.tables import SourceFolder
from tests.support import assert_matches_sql, assert_same_rows

SAMPLE_CONTRACT = Contract(
    name="things",
    description="A table for the tests.",
    key=("id",),
    fields=(
        Field("id", "int", nullable=False),
        Field("v", "double", nullable=False, minimum=0, maximum=10),
        Field("note", allowed=("fine",)),
    ),
)


@pytest.fixture
def things(spark):
    rows = [
        (1, 10.0, None),
        (1, 10.0, None),
        (2, float("nan"), None),
        (3, -2.0, ""),
        (4, 0.0, None),
    ]
    return spark.createDataFrame(rows, SAMPLE_CONTRACT.schema)


def findings(df) -> dict:
    return {
        row.check_name: row
        for row in validation.validate(df, SAMPLE_CONTRACT).collect()
    }


def test_validation_counts_violations_and_does_not_warn_at_exactly_80_percent_null(
    things,
):
    results = findings(things)
    assert {
        name: (row.severity, row.affected_rows) for name, row in results.items()
    } == {
        "required_columns": ("PASSED", 0),
        "null_check_id": ("PASSED", 0),
        "null_check_v": ("ERROR", 1),
        "min_value_v": ("ERROR", 1),
        "max_value_v": ("PASSED", 0),
        "allowed_values_note": ("ERROR", 1),
        "primary_key_uniqueness": ("ERROR", 1),
        "duplicate_rows": ("WARNING", 1),
    }
    assert (
        results["allowed_values_note"].details
        == '1 rows have an unlisted note, such as [""]'
    )


def test_missing_column_affects_all_rows_and_skips_dependent_checks(things):
    results = findings(things.drop("id"))
    assert results["required_columns"][2:4] == ("ERROR", 5)
    assert not {"null_check_id", "primary_key_uniqueness"} & results.keys()


def test_validation_summary_is_read_from_log(spark, data_dir):
    summary_df = queries.validation_summary(spark, data_dir).filter(
        "logged_at IS NOT NULL"
    )
    assert_matches_sql(summary_df.drop("logged_at"), sql.VALIDATION_VERDICTS, data_dir)


def test_log_preserves_history_and_skips_malformed_lines(spark, things, tmp_path):
    # Simulate a truncated log line.
    (tmp_path / "run=1").mkdir()
    (tmp_path / "run=1" / "part.txt").write_text('{"table_name": "thi\n')
    validation_log = log.ValidationLog(spark, str(tmp_path))
    validation_log.append(validation.validate(things, SAMPLE_CONTRACT))
    latest_df = validation_log.append(
        validation.validate(things.filter("id = 4"), SAMPLE_CONTRACT)
    )

    entry = json.loads(latest_df.first().line_text)
    assert (entry["total_rows"], entry["is_valid"], entry["violations"]) == (
        1,
        True,
        [],
    )
    assert [warning["check"] for warning in entry["warnings"]] == ["high_null_note"]
    assert (
        latest_df.count(),
        validation_log.lines().count(),
        log.entries(validation_log.lines()).count(),
    ) == (1, 3, 2)
    assert log.recent_violations(validation_log.lines()).count() == 4
    assert log.recent_violations(validation_log.lines(), last_lines=1).count() == 0


def test_rerun_overwrites_reports_only_for_reprocessed_tables(spark, things, tmp_path):
    store = report.ReportStore(spark, str(tmp_path))
    store.save(
        report.build_reports(spark, {"first": things.drop("note"), "second": things})
    )
    store.save(
        report.build_reports(
            spark, {"second": things.select("note").filter("note = ''")}
        )
    )

    scores = report.scores(store.read()).select(
        "table_name", "overall_score", "worst_columns"
    )
    assert_same_rows(
        scores.collect(), [("first", 70.0, ["v", "id"]), ("second", 100.0, ["note"])]
    )
    statistics = store.read().filter("table_name = 'first'").first().numeric_stats["v"]
    assert statistics == (4.5, 5.0, 6.4, -2.0, 10.0, 1, 1)


def test_quarantine_rerun_produces_valid_rows_without_data_loss(
    spark, awkward_dir, tmp_path
):
    items = SourceFolder(spark, awkward_dir).read(ITEMS)
    quarantine = Quarantine(spark, str(tmp_path))
    for _ in range(2):
        quarantine.gate(items, ITEMS)
    valid_df = quarantine.clean(ITEMS)
    rejected_df = quarantine.rejected(ITEMS).select(*ITEMS.columns)
    assert valid_df.count() > 0
    assert validation.validate(valid_df, ITEMS).filter("severity = 'ERROR'").isEmpty()
    expected_df = items.replace(float("nan"), None).distinct()
    assert_same_rows(valid_df.union(rejected_df).collect(), expected_df.collect())
