"""Small shop datasets for tests. All rows, review comments and data quality issues are synthetic."""

import csv
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillworks.schema import ORDER_UPDATES, REVIEW_FILES, REVIEWS, SOURCE_TABLES, SPECS

REVIEW_HEADER = ",".join(REVIEWS.columns)

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(10,7)": pa.decimal128(10, 7),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(20,2)": pa.decimal128(20, 2),
}


def _pad_rows(table_name, rows):
    num_columns = len(SPECS[table_name].fields)
    return [
        [None if value is None else str(value) for value in row]
        + [None] * (num_columns - len(row))
        for row in rows
    ]


def make_arrow_table(table_name, rows):
    """Build a raw Arrow table from rows. Values may be strings, and trailing nulls may be omitted."""
    rows = _pad_rows(table_name, rows)
    columns = {}
    for index, field in enumerate(SPECS[table_name].fields):
        strings = pa.array([row[index] for row in rows], pa.string())
        columns[field.name] = (
            strings if field.loose_count else strings.cast(_ARROW_TYPES[field.type])
        )
    return pa.table(columns)


def write_parquet(folder, tables):
    """Write all eleven tables as Parquet and return the folder. Tables missing from ``tables`` are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    empty_tables = {
        spec.name: [] for spec in (*SOURCE_TABLES, ORDER_UPDATES, REVIEW_FILES)
    }
    for table_name, rows in (empty_tables | tables).items():
        pq.write_table(
            make_arrow_table(table_name, rows), f"{folder}/{table_name}.parquet"
        )
    return str(folder)


def write_exports(folder, tables):
    """Write each of the nine source tables as a single CSV file and return the folder."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for spec in SOURCE_TABLES:
        with open(
            f"{folder}/{spec.name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows(
                [spec.columns, *_pad_rows(spec.name, tables.get(spec.name, []))]
            )
    return str(folder)


def _make_2018_timestamps(*times):
    return [time and f"2018-{time}:00" for time in times]


# Small enough to compute expected results by hand, with no constraint violations.
FIVE_ORDERS = {
    "customers": [
        ("c1", "u1", "01037", "lume", "XA"),
        ("c2", "u1"),
        ("c3", "u2"),
        ("c4", "u3"),
    ],
    "products": [("p1", "livros", "2.5", "many", "3.0"), ("p2", "jogos"), ("p3",)],
    "sellers": [("s1",), ("s2",)],
    "categories": [("livros", "books")],
    "shop_orders": [
        (
            "o1",
            "c1",
            "delivered",
            *_make_2018_timestamps(
                "01-10 10:00",
                "01-10 11:00",
                "01-11 10:00",
                "01-15 10:00",
                "01-20 00:00",
            ),
        ),
        (
            "o2",
            "c2",
            "delivered",
            *_make_2018_timestamps(
                "02-01 12:00",
                "02-01 13:00",
                "02-01 06:00",
                "02-10 12:00",
                "02-10 00:00",
            ),
        ),
        (
            "o3",
            "c3",
            "canceled",
            *_make_2018_timestamps("02-05 09:00", None, None, None, "02-25 00:00"),
        ),
        (
            "o4",
            "c4",
            "unavailable",
            *_make_2018_timestamps("03-01 08:00", None, None, None, "03-20 00:00"),
        ),
        (
            "o5",
            "c3",
            "shipped",
            *_make_2018_timestamps(
                "03-03 00:00", "03-02 23:00", "03-02 00:00", None, "03-25 00:00"
            ),
        ),
    ],
    "order_items": [
        ("o1", 1, "p1", "s1", None, 100, 10),
        ("o1", 2, "p2", "s1", None, 50, 5),
        ("o2", 1, "p3", "s1", None, 30, 5),
        ("o3", 1, "p1", "s1", None, 100, 10),
        ("o5", 1, "p2", "s1", None, 40, 0),
    ],
    "payments": [
        ("o1", 1, "card", 1, 165),
        ("o2", 1, "card", 1, 30),
        ("o4", 1, "card", 1, 9),
    ],
    "reviews": [
        (
            "r1",
            "o1",
            5,
            "NA",
            ' said "yes", twice\nand \\ more ',
            None,
            "2018-01-16 08:00:00.250000",
        ),
        ("r1", "o2", 2),
    ],
    "geolocation": [("01037", "-10.5", "-40.25"), ("01037", "-10.5", "-40.25")],
}


def generate_messy_shop(seed=1):
    """Generate a shop dataset with frequent nulls, duplicates, orphan keys, ties and skewed keys."""
    rng = random.Random(seed)

    def maybe_corrupt(value, *bad_values):
        return value if rng.random() < 0.85 else rng.choice((None, *bad_values))

    def sample_skewed_index(count):
        return rng.choice([0, rng.randrange(count), rng.randrange(count)])

    def sample_key(prefix, count):
        return maybe_corrupt(
            f"{prefix}{sample_skewed_index(count)}", "ghost", "", "x" * 33
        )

    def sample_amount(max_amount):
        return maybe_corrupt(
            Decimal(int(rng.random() ** 3 * max_amount * 100)) / 100, 0, "-7.05"
        )

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 3)

    def make_address():
        zip_prefix = maybe_corrupt(f"0{rng.randrange(6)}", "123456", "NA")
        return (
            zip_prefix,
            maybe_corrupt("vila\nnova", ""),
            maybe_corrupt(rng.choice("AB"), "Unknown"),
        )

    def make_order(index):
        # The earliest purchases fall in the daylight saving time gap of the test session's time zone.
        purchased_at = datetime(2022, 3, 13, 2, 30) + timedelta(
            days=rng.randrange(800) * (index > 5)
        )
        fulfilment_times = (
            maybe_corrupt(
                purchased_at + timedelta(hours=rng.randrange(-30, 300)), purchased_at
            )
            for _ in range(4)
        )
        status = maybe_corrupt(
            "delivered", "canceled", "CANCELED", "unavailable", "delivered ", "null"
        )
        return (
            f"o{index}",
            sample_key("c", 400),
            status,
            maybe_corrupt(purchased_at),
            *fulfilment_times,
        )

    def make_order_update(index):
        order_id, customer_id, status, *times = make_order(rng.randrange(560, 640))
        raw_times = (
            maybe_corrupt(
                time,
                "NA",
                "2023-02-30",
                "2023-05-06",
                " 2023-05-06",
                "2023-05-06 24:00:00",
            )
            for time in times
        )
        return (
            index,
            datetime(2024, 9, rng.randint(1, 3)),
            datetime(2024, 9, 4),
            order_id,
            customer_id,
            status,
            *raw_times,
        )

    def make_product(index):
        counts = (maybe_corrupt(index / 2, " 7e0", "1,5", "9" * 11) for _ in range(3))
        return (
            f"p{index}",
            maybe_corrupt(f"kind{index % 14}", "KIND1", "Unknown"),
            *counts,
        )

    def make_review():
        keys_and_score = (
            sample_key("r", 300),
            sample_key("o", 640),
            maybe_corrupt(rng.randint(1, 5), 0, 9),
        )
        comment = maybe_corrupt("ok", "n/a"), maybe_corrupt('a,"b"\r\n', "\\")
        return (
            *keys_and_score,
            *comment,
            None,
            maybe_corrupt(datetime(2023, 1, rng.randint(1, 9))),
        )

    def make_composite_keys(count):
        return [
            (f"o{sample_skewed_index(640)}", sequence_number)
            for sequence_number in range(count)
        ]

    def sample_coordinate():
        return maybe_corrupt(Decimal(rng.randrange(-9, 9)) / 4)

    return {
        "customers": [
            (f"c{n}", f"u{rng.choice([0, n, n, n, n // 2])}", *make_address())
            for n in range(400)
        ],
        "products": [make_product(index) for index in range(60)],
        "sellers": [(f"s{n}", *make_address()) for n in range(14)],
        "categories": [
            ("kind1", "toys"),
            ("kind2", "toys"),
            ("kind3", None),
            ("kind4", "Unknown"),
            ("other", "kind5"),
        ],
        "shop_orders": add_duplicates([make_order(index) for index in range(600)]),
        "order_items": add_duplicates(
            [
                (
                    *key,
                    sample_key("p", 60),
                    sample_key("s", 12),
                    None,
                    sample_amount(500),
                    sample_amount(9),
                )
                for key in make_composite_keys(1800)
            ]
        ),
        "payments": add_duplicates(
            [
                (
                    *key,
                    maybe_corrupt("card", "None"),
                    maybe_corrupt(1, -1),
                    sample_amount(900),
                )
                for key in make_composite_keys(900)
            ]
        ),
        "reviews": add_duplicates([make_review() for _ in range(400)]),
        "geolocation": add_duplicates(
            [
                (
                    make_address()[0],
                    sample_coordinate(),
                    sample_coordinate(),
                    *make_address()[1:],
                )
                for _ in range(200)
            ]
        ),
        "order_updates": add_duplicates(
            [make_order_update(index) for index in range(150)]
        ),
    }
