"""Tests for the CSV export jobs, using Python's csv module as the reference parser."""

from __future__ import annotations

import csv
import io
import json
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from cartlake.contracts import SOURCE_FIELDS, SOURCES
from cartlake.exports import queries, uploads
from cartlake.sources.tables import CSV_EXPORTS_SCHEMA
from tests.support import assert_same_rows, fetch_rows

CONTRACTS = {contract.name: contract for contract in SOURCES}


@pytest.fixture(autouse=True)
def small_chunks(monkeypatch):
    """Reduce the chunk size so small test files are split into multiple chunks like large files."""
    monkeypatch.setattr(uploads, "RECORDS_PER_CHUNK", 3)


def parse_csv_exports(data_dir: str):
    for file_id, table, text in fetch_rows(
        data_dir, "SELECT * EXCLUDE received_at FROM csv_exports"
    ):
        reader = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        header, *records = [record for record in reader if record] or [[]]
        yield file_id, table, header, records


def cast_field(field: str, data_type: str):
    if data_type in ("text", "time"):
        return field or None
    if not re.fullmatch(r"-?\d+(\.\d+)?", field):
        return None
    number = float(field)
    if data_type == "double":
        return number
    return int(number) if number.is_integer() and abs(number) < 2**31 else None


def kind_of(field: str) -> str:
    if numeric_match := re.fullmatch(r"-?\d+(\.\d+)?", field):
        return "double" if numeric_match[1] else "integer"
    try:
        datetime.fromisoformat(field)
    except ValueError:
        return "string"
    return "timestamp"


def test_load(spark, data_dir):
    expected = []
    for file_id, table, header, records in parse_csv_exports(data_dir):
        for row_number, record in enumerate(records if table in CONTRACTS else [], 1):
            first_by_name = dict(reversed(list(zip(header, record))))
            contract_values = {
                name: first_by_name.get(name, "") for name in CONTRACTS[table].columns
            }
            values = [
                cast_field(contract_values.get(field.name, ""), field.kind)
                for field in SOURCE_FIELDS
            ]
            expected.append((file_id, row_number, table, *values))
    assert_same_rows(queries.csv_export_load(spark, data_dir).collect(), expected)


def test_publishes_every_record_with_its_header_columns(spark, data_dir):
    expected = {}
    for file_id, table, header, records in parse_csv_exports(data_dir):
        for row_number, record in enumerate(records if table in CONTRACTS else [], 1):
            first_by_name = dict(reversed(list(zip(header, record))))
            types = {field.name: field.kind for field in CONTRACTS[table].fields}
            payload = {
                name: cast_field(first_by_name.get(name, ""), types.get(name, "text"))
                for name in header
                if name
            }
            if is_invalid := None in map(
                payload.get, CONTRACTS[table].required_columns
            ):
                payload |= {
                    "_dead_reason": "missing_required_fields",
                    "_source_topic": table,
                }
            expected[
                file_id, row_number, table, "dead_letter" if is_invalid else table
            ] = repr(sorted(payload.items()))
    messages = queries.publish_csv_exports(spark, data_dir).collect()
    assert {
        row[:4]: repr(sorted(json.loads(row.payload).items())) for row in messages
    } == expected
    assert len(messages) == len(expected)


def test_folder_and_table_inputs_produce_same_messages(spark, awkward_dir, tmp_path):
    for file_id, table, text in fetch_rows(
        awkward_dir, "SELECT * EXCLUDE received_at FROM csv_exports"
    ):
        (tmp_path / table).mkdir(exist_ok=True)
        (tmp_path / table / f"{file_id}.csv").write_bytes(text.encode())
    messages_df = uploads.to_messages(uploads.read_folder(spark, str(tmp_path)))
    assert_same_rows(
        messages_df.collect(), queries.publish_csv_exports(spark, awkward_dir).collect()
    )


def test_header_validation(spark, data_dir):
    expected = []
    for file_id, table, header, records in parse_csv_exports(data_dir):
        if table in CONTRACTS:
            missing = sorted(set(CONTRACTS[table].not_null_columns) - set(header))
            unknown = sorted(set(header) - {"", *CONTRACTS[table].columns})
            validation_result = ("ERROR", len(records)) if missing else ("PASSED", 0)
            expected.append(
                (file_id, table, len(records), missing, unknown, *validation_result)
            )
    assert_same_rows(queries.csv_required_columns(spark, data_dir).collect(), expected)


def test_type_inference(spark, data_dir):
    type_counts = defaultdict(Counter)
    for _, table, header, records in parse_csv_exports(data_dir):
        for index, name in enumerate(header):
            fields = [
                field
                for record in records
                for field in record[index : index + 1]
                if field
            ]
            type_counts[table, name].update(map(kind_of, fields))
    expected = []
    for (table, name), counts in type_counts.items():
        candidate_types = set(counts) - ({"integer"} if "double" in counts else set())
        inferred_type = candidate_types.pop() if len(candidate_types) == 1 else "string"
        ordered_counts = [
            counts[data_type]
            for data_type in ("integer", "double", "timestamp", "string")
        ]
        expected += [(table, name, *ordered_counts, inferred_type)] if name else []
    assert_same_rows(queries.csv_type_inference(spark, data_dir).collect(), expected)


def test_load_handles_large_field_and_unescaped_quote(spark):
    # Both edge cases are synthetic.
    city = 'a ""b"",\n' * 100_000
    text = f'seller_id,seller_city\ns1,5" tall\ns2,"{city}"\ns3,santos'
    exports_df = spark.createDataFrame(
        [(1, "shop_sellers", None, text)], CSV_EXPORTS_SCHEMA
    )
    cities = dict(uploads.load(exports_df).select("seller_id", "seller_city").collect())
    assert cities == {"s1": '5" tall', "s2": city.replace('""', '"'), "s3": "santos"}
