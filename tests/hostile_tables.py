"""Small tables full of the worst that their schemas allow. All of it is made up for the tests."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from rowproof.orders import ORDER_FIELDS, STANDARD_POLICY
from rowproof.queries.tables import SCHEMAS
from tests.helpers import HEADER, make_arrow_table, order_id

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "N/A",
    "nan",
    'a,"b"\\\n',
    "x\r\ny",
    "\r",
    "#",
    " é😀",
    "",
    "y" * 41,
]
EDGE_CASE_VALUES = {
    "order_id": [
        "ORD000000000",
        "ord000000003",
        " ORD000000004\t",
        "ORD000000005\n",
        "ORD00000000٣",
        "12345",
        "ORD999999999",
    ],
    "customer_id": ["cust00000001", "CUST00000001 ", "guest"],
    "order_date": [
        "2026-3-1",
        "2026-09-01",
        "2026-09-02",
        "2026-02-30",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "01/03/2026",
        "2026/03/01",
        "31/02/2026",
        "2026-03-01 ",
        "2026-03-01\n",
        "26-03-01",
    ],
    "amount": [
        "0",
        "-0",
        "0.0",
        "-5",
        "5.",
        ".5",
        "+5",
        " 5 ",
        "\t5",
        "1e3",
        "1e-400",
        "1e999",
        "1e21",
        "0.005",
        "0.0000005",
        "1,5",
        "1,000",
        "12abc",
        "1d",
        "0x1p3",
        "inf",
        "1_0",
    ],
    "status": ["shipped", "PENDING ", "Returnd", "ſhipped", "Shıpped"],
}
FEEDS = ["web", "web", "web", "store", "store", "Web", "", None]
EDGE_CASE_FILE_NAMES = [
    "_hidden",
    ".dot",
    "a b",
    "50%25",
    "a+b",
    "é😀",
    "x:y",
    "[*]{a,b}?",
    "..",
    "Z",
    "line\nbreak",
]
INVALID_RAW_KEYS = [
    "raw/orders/date=2026-02-30/a.csv",
    "raw/orders/date=2026-12-01/.csv",
    "raw/orders/date=2026-12-02/a.csv/b.csv",
    "raw/orders/date=2026-12-03/a.CSV",
    "raw/orders/date=2026-12-04/",
    "raw/orders/date=2026-12-5/a.csv",
    "raw/orders//date=2026-12-06/a.csv",
    "/raw/orders/date=2026-12-07/a.csv",
    "raw/orders/date=2026-12-08/a.csv\n",
    "../outside.csv",
    "_SUCCESS",
    "notes/a.csv.gz",
]
LINE_SCHEMAS = {
    "lineitem": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_quantity DOUBLE, "
        "l_discount DOUBLE, l_returnflag STRING, l_shipdate TIMESTAMP_NTZ"
    ),
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_orderdate TIMESTAMP_NTZ",
    "customer": "c_custkey BIGINT, c_nationkey INT",
    "part": "p_partkey BIGINT",
    "supplier": "s_suppkey BIGINT",
    "nation": "n_nationkey INT",
}
RULE_CATALOG = [
    ("A1", "NO_FEED", "Completeness", "feed", "not_null", None, None, "standard"),
    (
        "A2",
        "SAME_CUSTOMER",
        "Uniqueness",
        "customer_id",
        "unique",
        "[a-z]+|y+",
        None,
        "standard",
    ),
    ("A3", "BAD_DATE", "Validity", "order_date", "valid_date", None, None, "retired"),
    (
        "B.1",
        "odd name",
        "Uniqueness",
        "order_id",
        "unique",
        "ORD[0-9]{9}",
        None,
        "trial",
    ),
    ("B2", "SHAPE", "Validity", "status", "pattern", "Ship|Shipped|P.*", None, "trial"),
    ("B3", "LATE", "Validity", "order_date", "not_after", "2026-3-4", None, "trial"),
    (
        "B4",
        "EARLY",
        "Validity",
        "order_date",
        "not_before",
        "1582-10-11",
        None,
        "trial",
    ),
    ("B5", "TEXT", "Consistency", "amount", "numeric", None, None, "trial"),
    ("B6", "LOW", "Accuracy", "amount", "above", " 5. ", None, "trial"),
    ("B7", "HIGH", "Accuracy", "amount", "at_most", "1e30", None, "trial"),
    ("B8", "FEED", "Validity", "feed", "one_of", None, ["web", ""], "trial"),
]


def write_tables(folder: Path, *, empty: bool = False, seed: int = 1) -> str:
    """Write every table that the queries read. If ``empty``, only the rule catalog has rows."""
    rng = random.Random(seed)
    tables = {
        **_generate_batch(rng),
        **_generate_warehouse_tables(rng),
        **_generate_line_item_tables(rng),
    }
    tables |= {
        "order_snapshots": _generate_snapshots(rng),
        "order_uploads": _generate_uploads(rng),
    }
    for name, schema in (SCHEMAS | LINE_SCHEMAS).items():
        records = (
            RULE_CATALOG if name == "rule_catalog" else [] if empty else tables[name]
        )
        shuffled = rng.sample(records, len(records))
        pq.write_table(make_arrow_table(schema, shuffled), folder / f"{name}.parquet")
    return str(folder)


def generate_csv_text(rng: random.Random) -> str:
    """Generate raw CSV text with random structural defects."""
    columns = list(ORDER_FIELDS) + rng.choice([[], [], ["remark"], ["amount"], [""]])
    if rng.random() < 0.3:
        columns = rng.sample(columns, len(columns) - (rng.random() < 0.3))
    records = [columns]
    for _ in range(rng.randrange(8)):
        order = _generate_order(rng)
        num_fields = len(columns) + rng.choices([0, -2, 1], [30, 3, 1])[0]
        records.append(
            [order.get(name) or "" for name in [*columns, "status"][:num_fields]]
        )

    def format_field(text):
        must_quote = any(char in text for char in ',"\r\n')
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.1
            else text
        )

    line_sep = rng.choice(["\n", "\r\n", "\n\n"])
    text = line_sep.join(",".join(map(format_field, record)) for record in records)
    suffix = rng.choice(
        ["", line_sep, line_sep, '\nx"y,"a"b"c', '\n""', "\n ", '\n"cut off']
    )
    return rng.choice(["", "", "\ufeff", "\n"]) + text + suffix


def _generate_order(rng: random.Random, dirt: float = 0.1) -> dict:
    order = {
        "order_id": order_id(
            7 if rng.random() < 0.15 else rng.choice([0, 9980]) + rng.randrange(120)
        ),
        "customer_id": f"CUST{rng.choice([1, 1, 2, rng.randrange(300)]):08}",
        "order_date": f"2026-03-{rng.randrange(1, 10):02}",
        "amount": rng.choice(
            ["5.0", "5.00", "99.99", str(rng.randrange(1, 50000) / 100)]
        ),
        "status": rng.choice(STANDARD_POLICY.statuses),
    }
    return {
        field: (
            rng.choice(EDGE_CASE_STRINGS + EDGE_CASE_VALUES[field] + [None] * 3)
            if rng.random() < dirt
            else value
        )
        for field, value in order.items()
    }


def _generate_batch(rng: random.Random) -> dict:
    source_rows = []
    for index in range(700):
        # The timestamps span a daylight saving time transition, and many fall exactly on the hour.
        sent_at = datetime(2026, 2, 25) + timedelta(
            hours=rng.randrange(400), microseconds=rng.choice([0, 0, -1])
        )
        feed = rng.choice(FEEDS)
        order = _generate_order(rng, dirt=0.5 if 300 < index < 330 else 0.08)
        if rng.random() < 0.6:
            order["order_id"] = rng.choice(
                [order_id(20_000 + 2 * index), order_id(20_001 + 2 * index), None]
            )
        if feed == "store" and sent_at.month == 2:
            order["customer_id"] = None
        row_num = 2 + index * 3 + (index > 500) * 2**40
        source_rows.append(
            {
                **order,
                "row_num": row_num,
                "feed": feed,
                "sent_at": rng.choice([sent_at] * 9 + [None]),
            }
        )
    types = (
        [rule.name for rule in STANDARD_POLICY.rules]
        + ["DUPLICATE_ORDER_ID"] * 3
        + ["STALE_DATE", "null_amount"]
    )
    defects = [
        (rng.choice(source_rows)["row_num"] + (rng.random() < 0.1), rng.choice(types))
        for _ in range(400)
    ]
    duplicates = [{**row, "row_num": row["row_num"] + 2} for row in source_rows[::40]]
    return {
        "orders_source": source_rows + duplicates,
        "planted_defects": defects + defects[:20],
    }


def _generate_snapshots(rng: random.Random) -> list[dict]:
    row_counts_by_day = {
        1: 150,
        2: 150,
        5: 74,
        6: 37,
        7: 150,
        8: 150,
        9: 1,
        10: 150,
        11: 150,
        20: 150,
    }
    baseline_orders = {}
    records = []
    for day, num_rows in row_counts_by_day.items():
        for index in range(num_rows):
            order = _generate_order(rng)
            if rng.random() < 0.5:
                order = baseline_orders.setdefault(order["order_id"], order)
            overrides = {"status": None} if num_rows == 1 else {}
            records.append(
                {
                    **order,
                    **overrides,
                    "snapshot_date": date(2026, 8, day),
                    "row_num": 2 + index * 2,
                }
            )
    return records


def _generate_uploads(rng: random.Random) -> list[tuple]:
    file_names = [*EDGE_CASE_FILE_NAMES, *(f"part-{index}" for index in range(12))]
    keys = [
        f"raw/orders/date=2026-08-{day}/{name}.csv"
        for day in (27, 31)
        for name in file_names
    ] + INVALID_RAW_KEYS
    contents = [generate_csv_text(rng) for _ in range(60)] + [
        "",
        "",
        "",
        HEADER,
        "\ufeff",
    ]
    return [
        (upload_id, key, datetime(2026, 9, rng.randrange(1, 4)), rng.choice(contents))
        for upload_id, key in enumerate(keys + rng.choices(keys, k=25))
    ]


def _generate_warehouse_tables(rng: random.Random) -> dict:
    tables = {
        name: []
        for name in (
            "loaded_raw",
            "loaded_clean",
            "loaded_failures",
            "loaded_summary",
            "load_runs",
        )
    }
    for load_id in [-3, *range(12), 5000, 2**40]:
        error_rate = rng.choice([0, 0, 0.15])

        def drop_or_duplicate(record, error_rate=error_rate):
            return [record] * (rng.choice([0, 2]) if rng.random() < error_rate else 1)

        total, failed = rng.choice([0, 1, 20, 60]), 0
        for row_num in range(2, 2 + total):
            row = {
                **_generate_order(rng, dirt=error_rate),
                "load_id": load_id,
                "row_num": row_num,
            }
            tables["loaded_raw"] += drop_or_duplicate(row)[:1]
            failed_rules = rng.sample(
                STANDARD_POLICY.rules, rng.choice([0, 0, 0, 1, 2])
            )
            failed += bool(failed_rules)
            for rule in failed_rules:
                overrides = (
                    _generate_order(rng, dirt=0.5) if rng.random() < error_rate else {}
                )
                rule_fields = {
                    "rule_id": rule.rule_id,
                    "rule_name": rule.name,
                    "dimension": rule.dimension,
                }
                tables["loaded_failures"] += drop_or_duplicate(
                    {**row, **overrides, **rule_fields}
                )
            if not failed_rules:
                edge_amount = rng.choice(
                    [None, 0.0, -0.0, 5.0, 0.005, -0.005, math.nan, math.inf, -math.inf]
                )
                tables["loaded_clean"] += drop_or_duplicate(
                    {
                        **row,
                        "amount": edge_amount if error_rate else float(row["amount"]),
                    }
                )
        for rule in rng.sample(STANDARD_POLICY.rules, 8):
            tables["loaded_summary"].append(
                (load_id, rule.rule_id, rule.name, rule.dimension, rng.randrange(-1, 3))
            )
        run_time = datetime(2026, 3, 1, 2, 30) + timedelta(
            hours=84 * rng.randrange(5), seconds=rng.randrange(2)
        )
        for _ in range(rng.randrange(3)):
            tables["load_runs"] += drop_or_duplicate(
                (
                    load_id,
                    run_time,
                    total,
                    total - failed,
                    failed,
                    50.0 if total else None,
                )
            )
    return tables


def _generate_line_item_tables(rng: random.Random) -> dict:
    timestamps = [
        None,
        datetime(1999, 1, 1),
        datetime(2001, 9, 1),
        datetime(2001, 9, 1, 23),
        datetime(2001, 9, 2),
    ]
    numbers = [None, math.nan, -0.0, -1.0, 0.5, 0.5, 0.5, 1.0, 1.0, 2.0]

    def random_key(upper_bound):
        return rng.choice([None, *range(upper_bound)])

    line_items = [
        (
            rng.choice([1, rng.randrange(60)]),
            random_key(12),
            random_key(5),
            random_key(7),
            *rng.choices(numbers, k=2),
            rng.choice([None, "a", *"ANRANR"]),
            rng.choice(timestamps),
        )
        for _ in range(200)
    ]
    return {
        "lineitem": line_items + line_items[:10],
        "orders": [(key, random_key(12), rng.choice(timestamps)) for key in range(50)],
        "customer": [(key, random_key(4)) for key in range(10)],
        "part": [(key,) for key in range(5, 20)],
        "supplier": [(key,) for key in range(5)],
        "nation": [(0,), (1,), (1,), (9,), (None,)],
    }
