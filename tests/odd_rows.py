"""Synthetic rows for the shop's tables, sampled from small pools of edge-case values so that keys often collide."""

from __future__ import annotations

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

INT_MAX = 2**31 - 1
ORDERS = [*"AAAaBCDEFGH", "", "x" * 21, None]
CUSTOMERS = [
    "ann",
    "ann",
    "ann",
    "Ann ",
    "o'neil",
    'q"uote, \\',
    "two\nlines",
    "สมชาย",
    "",
    None,
]
SKUS = [
    "CB-00000001",
    "CH-00000002",
    "cb-00000001",
    "s1",
    "s2",
    "s3",
    "new",
    "new ",
    "",
    "NA",
    "😀" * 20,
    "x" * 21,
]
DAYS = list(
    map(
        date.fromisoformat,
        "2024-02-29 2024-03-01 2024-03-08 2024-09-08 2023-12-31 2042-03-05".split(),
    )
)
TIMES = [
    datetime(2024, 7, 1),
    datetime(2024, 12, 1),
    datetime(2024, 9, 8, 0, 30),
    datetime(2024, 3, 1, 23, 59, 59, 1),
    datetime(2024, 6, 30, 23, 59, 59, 999_999),
    datetime(2024, 7, 15),
    datetime(2024, 3, 16, 0, 0, 0, 1),
]
NUMBER_CELLS = [
    *["7"] * 30,
    *[
        "12.5",
        "-12.5",
        " 3 ",
        "007",
        "0.4" + "9" * 50,
        "32767.5",
        "-32768.4",
        "2147483647.5",
        "9" * 50,
    ],
    *["+1", "1.", ".5", "1e3", "1,000", "5\n", "\t5", "๕", "-", " ", "nan", "", None],
]
DATE_CELLS = [
    *["2024-02-29", "2024-01-05 23:59:59"] * 6,
    *[
        "2023-02-29",
        "2024-01-05 24:00:00",
        "2024-1-5",
        "0000-01-01",
        "2567-01-05",
        "1500-03-01",
    ],
    *["2024-01-05\n", "2024-01-05T10:00:00", "NULL", None],
]
CAPTIONS = [
    *[
        "velQUO s1 #Tag #tag #ฟ้า_1 ##x @bo",
        "velQUO s1",
        "velQUO s1… See more",
        "vel… ดูเพิ่มเติม",
        "… See more",
    ],
    *[
        "vélquo (s2),s1-x CB-00000001",
        "… See more\n",
        "a" * 70,
        "a" * 64 + "… See more",
        "",
        None,
    ],
]
LABELS = [
    *["2024-03-01", "2024-02-29", "2024-12-31", "2025-01-01"] * 3,
    *["2023-02-29", "2024-03-01 ", "5 March 2024", "05 march 2024", "31 April 2024"],
    *[
        "29 กุมภาพันธ์ 2567",
        "1 มกราคม 0543",
        "9999d",
        "10000m",
        "31m",
        "5 ชม.",
        "5 ชมx",
        "",
        None,
    ],
]
VALUE_POOLS = {
    "order_lines": {
        "order_id": ORDERS,
        "sku_id": [*SKUS, None],
        "customer_id": CUSTOMERS,
        "order_date": [*DAYS, None],
        "loaded_at": TIMES,
        "sales": [100, 101, 55, 0, -7, None] * 5 + [INT_MAX, -INT_MAX],
        "net_sales": [90, 91, INT_MAX, None],
        "quantity": [1, 2, 12, 0, -3, None] * 3 + [30000],
        "return_q": [0, 0, 1, 5, None],
        "shipping_fee": [0, 10, 11, None],
        "total": [90, 91, 200, 1, 0, -5, None] * 4 + [INT_MAX],
    },
    "transaction_sheet": {
        "order_id": ORDERS,
        "sku_id": [*SKUS, None],
        "customer": [*CUSTOMERS, "y" * 256],
        "order_date": DATE_CELLS,
        "uploaded_at": TIMES,
        **dict.fromkeys(
            [
                "sales",
                "quantity",
                "returned_quantity",
                "net_sales",
                "shipping_fee",
                "total",
            ],
            NUMBER_CELLS,
        ),
    },
    "product_sheet": {
        "sku_id": [*SKUS, *map(str, range(40)), None],
        "brand": ["Velquo", "VELQUO", "vel", "ฟ้า", "", "N/A", "eleven long", None],
        "uploaded_at": TIMES,
        "sku_name": ["cable", "cable", "Cable ", None],
        "category": ["cables"] * 5 + ["nan"],
        "item_id": ["i1", "s1", "#N/A", None, *map(str, range(200))],
    },
    "scraped_posts": {
        "caption": CAPTIONS,
        "influencer": ["al", "Al", "bo", "", None],
        "created": LABELS,
        "captured_at": TIMES,
    },
}
DIMENSION_ROWS = {
    "stored_skus": [
        {"sku_id": sku, "sku_name": "cable", "sku_brand": brand, "item_id": item}
        for sku, brand, item in [
            ("s1", "VELQUO", "i1"),
            ("s2", None, None),
            ("s3", "", "i1"),
            ("", "vel", None),
        ]
    ],
    "stored_dates": [{"date_id": date(2042, 3, 5)}],
}


def add_edge_case_rows(source_dir: str, target_dir: Path, seed: int) -> None:
    """Copy the tables from ``source_dir`` to ``target_dir``, appending edge-case rows.

    Dimension tables get fixed rows and the other tables get 400 random rows each.
    Some order lines and scraped posts are duplicated to simulate redelivery.
    """
    choice = random.Random(seed).choice
    for table_name in [*VALUE_POOLS, *DIMENSION_ROWS]:
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        rows = DIMENSION_ROWS.get(table_name) or [
            {table.column_names[0]: 10**9 + index}
            | {column: choice(pool) for column, pool in VALUE_POOLS[table_name].items()}
            for index in range(400)
        ]
        if table_name in ("order_lines", "scraped_posts"):
            rows += rows[:40]
        edge_case_table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_case_table]),
            target_dir / f"{table_name}.parquet",
        )
