"""Tests that CSV sources are read without data loss. All files, including malformed ones, are synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cartlake.contracts import PAYMENTS, SELLERS, SOURCES
from cartlake.lake import queries
from cartlake.sources import csv_files
from cartlake.sources.tables import SourceFolder
from cartlake.streaming import runner
from tests import awkward_tables
from tests.support import assert_same_rows, settings


def write_files(folder, table, *contents: str) -> None:
    (folder / f"{table.name}.csv").mkdir(exist_ok=True)
    for content in contents:
        file_index = len(list((folder / f"{table.name}.csv").iterdir()))
        (folder / f"{table.name}.csv" / f"part {file_index}.csv").write_bytes(
            content.encode()
        )


def test_publishes_all_records_with_mixed_line_endings_and_headers(spark, tmp_path):
    for table in set(SOURCES) - {PAYMENTS}:
        awkward_tables.write_table(tmp_path / f"{table.name}.parquet", table.name, [])
    write_files(
        tmp_path,
        PAYMENTS,
        "order_id,payment_type,payment_value\r\na,boleto,1\r\nb,boleto,2\nc,boleto,3\n\r\nd,,4\n",
        'order_id,payment_type,payment_value\ne,boleto,5\r\nf,"two\r\n\nlines\r","6"\r\n',
        "\n payment_value,payment_value,shop.name,payment_type,order_id\nx,7,007,voucher,g",
        "",
    )
    messages = queries.publish_source_tables(spark, str(tmp_path)).collect()
    payloads = {row.record_id: json.loads(row.payload) for row in messages}
    assert len(messages) == 7
    assert [row.record_id for row in messages if row.topic == "dead_letter"] == ["d"]
    assert [payloads[order_id]["payment_value"] for order_id in "abcdefg"] == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]
    assert payloads["f"]["payment_type"] == "two\r\n\nlines\r"
    assert (payloads["g"]["shop.name"], payloads["a"]["shop.name"]) == ("007", None)


def test_preserves_quoted_newlines_across_split_boundaries(spark, tmp_path):
    write_files(
        tmp_path,
        SELLERS,
        "seller_id,seller_city\n"
        + "".join(f'{n},"a\n{n},b\n"\r\n' for n in range(300)),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        sellers = (
            SourceFolder(spark, str(tmp_path))
            .read(SELLERS)
            .select("seller_id", "seller_city")
            .collect()
        )
    assert_same_rows(sellers, [(str(n), f"a\n{n},b\n") for n in range(300)])


@pytest.mark.parametrize(
    "records", ['s1,"open\ns2,santos\n', 's1,"open\ns2,"santos"\n']
)
def test_unclosed_quote_raises_instead_of_merging_records(spark, tmp_path, records):
    write_files(tmp_path, SELLERS, f"seller_id,seller_city\n{records}")
    with pytest.raises(Exception, match="is not valid CSV"):
        SourceFolder(spark, str(tmp_path)).read(SELLERS).collect()


def test_stream_parses_new_file_with_its_own_header(spark, tmp_path):
    write_files(tmp_path, SELLERS, "seller_id,seller_state\ns1,SP\r\n")
    stream_df = SourceFolder(spark, str(tmp_path)).stream(SELLERS)
    sink_path = str(tmp_path / "copy")
    write_files(tmp_path, SELLERS, "seller_state,seller_id\r\nRJ,s2\n")
    runner.await_streams(
        runner.start_parquet_append(
            stream_df, sink_path, f"{tmp_path}/progress", every=None
        )
    )
    assert sorted(spark.read.parquet(sink_path).collect()) == [
        ("s1", None, None, "SP"),
        ("s2", None, None, "RJ"),
    ]


def stream_sellers(spark, folder, split_bytes: int, *contents: str) -> list:
    """Stream files written after the query is defined and return each seller's ID, city and partition ID."""
    write_files(folder, SELLERS, "seller_id\n")
    stream_df = SourceFolder(spark, str(folder)).stream(SELLERS)
    write_files(folder, SELLERS, *contents)
    df = stream_df.select(
        "seller_id", "seller_city", F.spark_partition_id().alias("task")
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        runner.await_streams(
            runner.start_parquet_append(
                df, f"{folder}/copy", f"{folder}/progress", every=None
            )
        )
    return spark.read.parquet(f"{folder}/copy").collect()


def test_stream_splits_large_file_across_tasks_when_another_file_is_multiline(
    spark, tmp_path
):
    expected = {str(n): f"{n:0500}" for n in range(40_000)}
    large_csv = "seller_city,seller_id\n" + "".join(
        f"{city},{n}\n" for n, city in expected.items()
    )
    sellers = stream_sellers(
        spark, tmp_path, 3_000_000, large_csv, 'seller_id,seller_city\nx,"a\nb"\n'
    )
    assert sorted(row[:2] for row in sellers) == sorted(
        [*expected.items(), ("x", "a\nb")]
    )
    assert len({row.task for row in sellers if row.seller_id != "x"}) > 1


@pytest.mark.parametrize("block_bytes", [150, 1200])
def test_stream_preserves_records_across_split_and_block_boundaries(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(csv_files, "BLOCK_BYTES", block_bytes)
    prefixes_and_cities = [
        ("\ufeff\r\n", ["são, paulo"] * 200),
        ("\n" * 1500, ["santos"] * 100),
        ("", [f"a\r\n\n{n},b\n" for n in range(200)]),
        ("", [*["rio"] * 100, "x,y\n" * 900, *["rio"] * 100]),
    ]
    expected, contents = [], [""]
    for file_index, (prefix, cities) in enumerate(prefixes_and_cities):
        rows = [(f"{file_index}-{n}", city) for n, city in enumerate(cities)]
        contents.append(
            f"{prefix}seller_city,seller_id\n"
            + "\r\n".join(f'"{city}",{n}' for n, city in rows)
        )
        expected += rows
    assert sorted(
        row[:2] for row in stream_sellers(spark, tmp_path, 500, *contents)
    ) == sorted(expected)


@pytest.mark.parametrize("city", ["santos", "two\nlines"])
def test_stream_static_join_with_csv_table(spark, tmp_path, city):
    write_files(tmp_path, SELLERS, f'seller_id,seller_city\ns1,"{city}"\n')
    sources = SourceFolder(spark, str(tmp_path))
    sink_path = str(tmp_path / "copy")
    joined_df = (
        sources.stream(SELLERS)
        .select("seller_id")
        .join(sources.read(SELLERS), "seller_id")
    )
    runner.await_streams(
        runner.start_parquet_append(
            joined_df, sink_path, f"{tmp_path}/progress", every=None
        )
    )
    assert spark.read.parquet(sink_path).collect() == [("s1", None, city, None)]
