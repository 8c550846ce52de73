"""Generate small input tables with a high proportion of edge cases.

All data is synthetic, including the deliberately malformed JSON and CSV text.
IDs are sampled from small pools to produce duplicate keys, conflicting records and orphaned foreign keys.
"""

from __future__ import annotations

import csv
import io
import json
import math
import random
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cartlake.contracts import SOURCES, TRANSLATIONS, Contract

MESSAGES_TABLE = "topic_messages"

_TIMESTAMP = pa.timestamp("us", "UTC")
_ARROW_TYPES = {
    "text": pa.string(),
    "time": pa.string(),
    "int": pa.int32(),
    "double": pa.float64(),
}
SCHEMAS = {
    **{
        table.name: pa.schema(
            {field.name: _ARROW_TYPES[field.kind] for field in table.fields}
        )
        for table in (*SOURCES, TRANSLATIONS)
    },
    MESSAGES_TABLE: pa.schema(
        {
            "topic": pa.string(),
            "partition_no": pa.int32(),
            "msg_offset": pa.int64(),
            "sent_at": _TIMESTAMP,
            "payload": pa.string(),
        }
    ),
    "csv_exports": pa.schema(
        {
            "file_id": pa.int64(),
            "source_table": pa.string(),
            "received_at": _TIMESTAMP,
            "csv_text": pa.string(),
        }
    ),
    "validation_log": pa.schema({"line_no": pa.int64(), "line_text": pa.string()}),
}

START_TIME = datetime(2018, 7, 1, tzinfo=timezone.utc)
ROW_COUNTS = dict(zip(SOURCES, (160, 320, 140, 160, 90, 40, 14)))
AMOUNTS = (
    0.0,
    -0.0,
    -4.5,
    0.005,
    1.005,
    2.675,
    12.25,
    12.35,
    49.9,
    100.0,
    10000.01,
    math.nan,
)
STATES = (
    "SP",
    "SP",
    "SP",
    "RJ",
    "MG",
    "AM",
    "sp",
    " SP",
    "",
    "XX",
    "É",
    "😀",
    "Ａ",
    "zz",
)
MALFORMED_TIMESTAMPS = (
    "",
    "2018",
    "2018-02-30",
    "2018-1-5",
    "05/03/2018",
    "2018-03-01 24:00:00",
    "hoje",
)
BOUNDARY_TIMESTAMPS = (
    "2017-01-01",
    "2016-12-31 23:59:59.9",
    "2018-12-31 00:00:00",
    "2018-12-31 00:00:00.1",
)
PHRASES = (
    "Péssimo!",
    "entrega muito rapida",
    "NÃO CHEGOU",
    "nao, recebi",
    "nao",
    "recebi",
    "otimo, perfeito, sem problema",
    "ruim ruim bom",
    "demorou e veio quebrado",
    "o\N{COMBINING ACUTE ACCENT}timo 👍🏽 año",
    '\N{NO-BREAK SPACE}prazo\N{EM SPACE}"ok"\r\n30\\40\x1f',
    "",
    " ",
)


def _make_skewed_id_pool(prefix: str, count: int) -> tuple[str, ...]:
    """Build an ID pool in which one hot key accounts for about 20% of samples."""
    return ("", *[f"{prefix}{i}" for i in range(count)], *[f"{prefix}0"] * (count // 4))


VALUE_POOLS = {
    "order_id": _make_skewed_id_pool("o", 110),
    "customer_id": _make_skewed_id_pool("c", 60),
    "customer_unique_id": _make_skewed_id_pool("u", 25),
    "product_id": _make_skewed_id_pool("p", 30),
    "seller_id": _make_skewed_id_pool("s", 9),
    "review_id": _make_skewed_id_pool("r", 140),
    "order_status": (
        *["delivered"] * 9,
        "created",
        "created",
        "canceled",
        "Delivered",
        "",
    ),
    "order_item_id": (1, 1, 1, 2, 2, 3, 0, -1),
    "payment_sequential": (1, 1, 2, 0),
    "payment_type": (
        "credit_card",
        "boleto",
        "voucher",
        "",
        "PIX_2x-já",
        "Credit_Card",
    ),
    "payment_installments": (0, 1, 1, 2, 24, 25),
    "review_score": (1, 2, 3, 4, 5, 5, 0, 7),
    "customer_state": STATES,
    "seller_state": STATES,
    "customer_city": ("são paulo", "1.5", "true", "[x]", 'a "b", c'),
    "seller_city": ("santos", "{y}"),
    "customer_zip_code_prefix": ("01000", "1000"),
    "seller_zip_code_prefix": ("00420",),
    "product_category_name": (
        "casa",
        "casa",
        "jogos",
        "livros",
        "Casa",
        "sem_nome",
        "outra",
    ),
}

TRANSLATION_ROWS = [
    ("casa", "home_2go"),
    ("jogos", "games"),
    ("jogos", "games"),
    ("livros", "games"),
    ("livros", "e-books"),
    ("sem_nome", None),
    (None, "nothing"),
    ("nunca", "never"),
]


def _format_timestamp_randomly(rng: random.Random, timestamp: datetime) -> str:
    if rng.random() < 0.1:
        return rng.choice(MALFORMED_TIMESTAMPS + BOUNDARY_TIMESTAMPS)
    formats = (
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%dT%H:%M:%S",
        "%Y-%m-%d %H:%M:%S.75",
        "%Y-%m-%d",
    )
    return timestamp.strftime(rng.choice(formats))


def _generate_record(rng: random.Random, table: Contract) -> dict:
    timestamp = START_TIME + timedelta(days=rng.randrange(-120, 150))
    record = {}
    for field in table.fields:
        if field.kind == "time":
            # Steps of 432 seconds (0.005 days) create ties when durations in days are rounded to two decimals.
            timestamp += timedelta(seconds=432 * rng.randrange(-500, 900))
            value = _format_timestamp_randomly(rng, timestamp)
        elif field.kind == "double":
            value = rng.choice(AMOUNTS)
        elif field.name in VALUE_POOLS:
            value = rng.choice(VALUE_POOLS[field.name])
        else:
            value = " ".join(rng.choices(PHRASES, k=rng.choice((1, 1, 3))))
        null_rate = 0.85 if field.name == "review_comment_title" else 0.06
        record[field.name] = None if rng.random() < null_rate else value
    return record


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_payload(
    rng: random.Random, table: Contract, **extra_fields: str | None
) -> str | None:
    record = {
        name: None if value != value else value
        for name, value in _generate_record(rng, table).items()
    }
    if rng.random() < 0.3:
        record[rng.choice(table.columns)] = rng.choice(
            (5.0, 7, "12,50", True, [1], {"a": 1})
        )
    if rng.random() < 0.1:
        del record[rng.choice(table.columns)]
    text = json.dumps({**record, "trace": {"order_id": "x"}, **extra_fields})
    return rng.choice(
        (
            None,
            "",
            "null",
            "{}",
            "ping",
            text[:-9],
            f"[{text}]",
            text + "x",
            *[text] * 50,
        )
    )


def _generate_messages(rng: random.Random) -> list[tuple]:
    messages = [
        (t.name, _generate_payload(rng, t))
        for t, n in ROW_COUNTS.items()
        for _ in range(max(n, 100))
    ]
    messages.append(("shop.orders", "{}"))
    for table in SOURCES * 6:
        source_topic = rng.choice(
            (table.name, table.name, table.name, "elsewhere", None)
        )
        messages.append(
            (
                "dead_letter",
                _generate_payload(
                    rng, table, _source_topic=source_topic, _dead_reason="why"
                ),
            )
        )
    malformed_payloads = (
        '{"order_id":"o1"},{"order_id":"o2"}]',
        '{"order_id":"o1"},null] junk',
        '{"order_id":1e999}',
    )
    messages += [("shop_orders", payload) for payload in malformed_payloads]
    return [
        (
            topic,
            rng.randrange(3),
            2 * offset,
            START_TIME + timedelta(hours=12 * rng.randrange(24)),
            payload,
        )
        for offset, (topic, payload) in enumerate(_add_duplicates(rng, messages))
    ]


def _generate_csv_text(rng: random.Random, table: Contract) -> str:
    header = rng.sample(table.columns, len(table.columns) - rng.randrange(2))
    header += rng.sample(["note", "", header[0]], rng.randrange(3))
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(("\n", "\r\n")))
    writer.writerow(header)
    for _ in range(rng.randrange(6)):
        record = _generate_record(rng, table)
        record[rng.choice(table.columns)] = rng.choice(
            ("5.0", "5.5", "R$ 1,5", "9999999999", "-07")
        )
        fields = [*map(record.get, header), "surplus"]
        writer.writerow(fields[: rng.choice((0, 2, -1, -1, -1, None))])
    return rng.choice(("", "\ufeff", "\n")) + buffer.getvalue()


def _generate_log_line(rng: random.Random) -> str:
    checks = rng.choices(("a", "a", "b", "c", None), k=rng.randrange(4))
    entry = {
        "table_name": rng.choice(
            ("shop_orders", "shop_orders", "order_items", "Ação", None)
        ),
        "is_valid": rng.choice((False, False, False, True, None)),
        "violations": [
            {"check": c, "affected_rows": rng.choice((1, 5, None))} for c in checks
        ],
    }
    text = json.dumps(entry)
    return rng.choice(
        (
            "",
            "[]",
            text[:-3],
            f"{text},{text}]",
            '{"table_name": "shop_orders"}',
            *[text] * 16,
        )
    )


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        table.name: _add_duplicates(
            rng, [tuple(_generate_record(rng, table).values()) for _ in range(count)]
        )
        for table, count in ROW_COUNTS.items()
    }
    csv_files = [(table.name, _generate_csv_text(rng, table)) for table in SOURCES * 5]
    csv_files += [
        ("shop_orders", ""),
        ("shop_sellers", "\ufeff"),
        ("unknown", "a,b\n1,2.5"),
    ]
    return {
        **tables,
        "category_translation": TRANSLATION_ROWS,
        MESSAGES_TABLE: _generate_messages(rng),
        "csv_exports": [
            (file_id, name, START_TIME, text)
            for file_id, (name, text) in enumerate(csv_files)
        ],
        "validation_log": [
            (3 * i, _generate_log_line(rng)) for i in rng.sample(range(120), 120)
        ],
    }


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows as one Parquet file with the schema of the named input table."""
    schema = SCHEMAS[name]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    """Write all input tables. Any table missing from ``tables`` is written empty."""
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))


def write_batches_incrementally(
    landing_dir: Path, name: str, batches: list[list[tuple]] | None = None
) -> Iterator[int]:
    """Write one file per batch and yield its index. Defaults to the table's edge-case rows in three random batches."""
    rows = generate_tables()[name]
    for batch_index, batch in enumerate(
        batches or [rows[start::3] for start in range(3)]
    ):
        write_table(
            landing_dir / f"{name}.parquet" / f"{batch_index}.parquet", name, batch
        )
        yield batch_index


def make_message(topic: str, hour: int, **members) -> tuple:
    """Build a message log row sent ``hour`` hours after ``START_TIME``."""
    return topic, 0, hour, START_TIME + timedelta(hours=hour), json.dumps(members)
