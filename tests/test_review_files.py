"""Tests for review file ingestion, using Python's CSV reader as the reference. Malformed files are synthetic."""

import csv
import io
import random
import re
from datetime import datetime
from itertools import product

import pytest

from tests.comparing import assert_rows_equal, run_sql
from tests.shops import FIVE_ORDERS, REVIEW_HEADER, write_parquet
from tillworks.functions.text import NULL_MARKERS
from tillworks.plans import review_files
from tillworks.plans.loading import review_surrogate_keys
from tillworks.schema import REVIEWS
from tillworks.sources.embedded_csv import inspect_file_layouts
from tillworks.sources.local import create_local_dataframe
from tillworks.sources.store import Store
from tillworks.streaming.reviews import REJECTED_REVIEWS, stream_review_ingest

VALID_ROW = "r9,o1,4,,,2018-01-17,"

FILES_BY_STATUS = {
    "appended": [
        f"{REVIEW_HEADER}\r\n{VALID_ROW}\r\n{VALID_ROW}",
        f"note,{REVIEW_HEADER}\nx,{VALID_ROW}\n",
        REVIEW_HEADER,
    ],
    "malformed": [
        "",
        f"{REVIEW_HEADER}\n{VALID_ROW},extra\n",
        f"{REVIEW_HEADER}\n{VALID_ROW}\n\n",
        f'{REVIEW_HEADER}\n{VALID_ROW}\nr9,o1,4,"never closed,,,\n',
        f'{REVIEW_HEADER}\nr9,o1,4,5" disk,,,\n',
        f'{REVIEW_HEADER}\nr9,o1,4,"a"b,,,\n',
        f"{REVIEW_HEADER}\nr9,o1,4,a\rb,,,\n",
        f"{REVIEW_HEADER},order_id\n{VALID_ROW},o1\n",
    ],
    "lacking_column": [
        "review_id,order_id,review_score\nr9,o1,five\n",
        REVIEW_HEADER.upper(),
        "\n",
    ],
    "bad_value": [
        f"{REVIEW_HEADER}\nr9,ghost,4,,,,\nr9,o1,4.0,,,,\n",
        f"{REVIEW_HEADER}\n{VALID_ROW}2018-02-30\n",
    ],
    "broken_rule": [
        f"{REVIEW_HEADER}\n{VALID_ROW}\n{invalid_fields},,,,\n"
        for invalid_fields in ("r9,o1,6", "NA,o1,4", "r9,ghost,4")
    ],
}


def make_feed_rows(contents):
    return [(name, "2018-04-01", content) for name, content in contents.items()]


def generate_random_files():
    """Generate well-formed CSV files with random columns, quoting, line endings and edge-case text."""
    rng = random.Random(5)
    contents = {"long": f'{REVIEW_HEADER}\nr,o,1,,"' + 'a""\n' * 100_000 + '",,'}
    for file_index in range(60):
        header = rng.sample([*REVIEWS.columns, 'odd,"name"'], rng.randint(2, 8))
        tokens = [
            '"',
            ",",
            "\n",
            "\r\n",
            "\r",
            "\\",
            " ",
            "NA",
            "🙂",
            "3",
            "2024-01-31",
        ]
        records = [
            ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in header]
            for _ in range(file_index % 7)
        ]
        buffer = io.StringIO()
        line_ending = rng.choice(["\n", "\r\n"])
        quoting = (
            csv.QUOTE_ALL
            if line_ending == "\n"
            else rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        )
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
            [header, *records]
        )
        contents[f"file{file_index}"] = buffer.getvalue().removesuffix(
            rng.choice(["", line_ending])
        )
    return contents


@pytest.fixture(scope="module", params=["sample", "shuffled"])
def source(request, sample_data, tmp_path_factory):
    if request.param == "sample":
        return sample_data
    return write_parquet(
        tmp_path_factory.mktemp("feed"),
        {"review_files": make_feed_rows(generate_random_files())},
    )


@pytest.fixture(scope="module")
def parsed(source):
    """Map each file name to its header and records, with each record a dict of the seven review columns."""
    csv.field_size_limit(10**6)
    files = {}
    for name, content in run_sql(source, "SELECT file_name, content FROM review_files")[
        1
    ]:
        header, *records = csv.reader(io.StringIO(content, newline=""), strict=True)
        record_dicts = (
            {
                key: value
                for key, value in zip(header, record)
                if value not in NULL_MARKERS
            }
            for record in records
        )
        files[name] = header, [
            {column: record.get(column) for column in REVIEWS.columns}
            for record in record_dicts
        ]
    return files


def typed(column, text):
    """Cast ``text`` to the column's type, raising ValueError if the cast fails."""
    if text is None or column not in (
        "review_score",
        "review_creation_date",
        "review_answer_timestamp",
    ):
        return text
    if (
        column == "review_score"
        and re.fullmatch(r"[+-]?[0-9]+", text)
        and -32768 <= int(text) <= 32767
    ):
        return int(text)
    if column != "review_score" and re.fullmatch(
        r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text
    ):
        return datetime.fromisoformat(text)
    raise ValueError(text)


def find_type_errors(record):
    for column, text in record.items():
        try:
            typed(column, text)
        except ValueError:
            yield column, text


def is_valid_record(record):
    has_valid_ids = all(
        record[key] and len(record[key]) <= 32 for key in ("review_id", "order_id")
    )
    return (
        has_valid_ids
        and not any(find_type_errors(record))
        and 1 <= int(record["review_score"] or 1) <= 5
    )


def test_csv_scan_matches_python_csv_reader(spark, source, parsed):
    expected = [
        (name, *record.values())
        for name, (_, records) in parsed.items()
        for record in records
    ]
    assert_rows_equal(review_files.csv_scan_reviews(spark, source), expected)


def test_inventory_describes_each_header(spark, source, parsed):
    def format_column_diff(columns, excluded):
        return ",".join(name for name in columns if name not in excluded)

    assert_rows_equal(
        review_files.review_file_inventory(spark, source),
        [
            (name, len(records), len(header), ",".join(header))
            + (
                format_column_diff(REVIEWS.columns, header),
                format_column_diff(header, REVIEWS.columns),
            )
            for name, (header, records) in parsed.items()
        ],
    )


def test_type_errors_include_file_and_record_number(spark, source, parsed):
    expected = [
        (name, record_number, *type_error)
        for name, (_, records) in parsed.items()
        for record_number, record in enumerate(records, start=1)
        for type_error in find_type_errors(record)
    ]
    assert expected
    assert_rows_equal(review_files.review_file_type_errors(spark, source), expected)


def test_stream_stores_valid_records_and_quarantines_invalid_records(
    spark, source, parsed, tmp_path
):
    records = [
        (name, record) for name, (_, records) in parsed.items() for record in records
    ]
    valid_rows = [
        (name, *map(typed, record, record.values()))
        for name, record in records
        if is_valid_record(record)
    ]
    assert_rows_equal(stream_review_ingest(spark, source, str(tmp_path)), valid_rows)
    assert Store(spark, str(tmp_path)).read(REJECTED_REVIEWS).count() == len(
        records
    ) - len(valid_rows)


def test_only_valid_files_are_appended(spark, source, parsed):
    order_ids = {
        order_id
        for (order_id,) in run_sql(source, "SELECT order_id FROM shop_orders")[1]
    }

    def get_expected_outcome(header, records):
        if set(REVIEWS.columns) - set(header):
            return "lacking_column", 0
        if any(any(find_type_errors(record)) for record in records):
            return "bad_value", 0
        if not all(
            is_valid_record(record) and record["order_id"] in order_ids
            for record in records
        ):
            return "broken_rule", 0
        return "appended", len(records)

    expected = [
        (name, *get_expected_outcome(*parsed_file))
        for name, parsed_file in parsed.items()
    ]
    assert_rows_equal(review_files.append_review_files(spark, source), expected)


def test_append_reports_first_error_per_file_and_is_idempotent(spark, tmp_path):
    contents = {
        f"{status} {n}": text
        for status, texts in FILES_BY_STATUS.items()
        for n, text in enumerate(texts)
    }
    source = write_parquet(
        tmp_path / "first", FIVE_ORDERS | {"review_files": make_feed_rows(contents)}
    )
    store = Store(spark, f"{tmp_path}/store")
    outcomes = review_files.append_review_files(spark, source, store.path).collect()
    assert {row.file_name: row.status for row in outcomes} == {
        name: name.split()[0] for name in contents
    }
    stored_rows = store.read("reviews").collect()
    assert sorted(row[:2] for row in stored_rows) == [
        (1, "r1"),
        (2, "r1"),
        (3, "r9"),
        (4, "r9"),
        (5, "r9"),
    ]

    contents["later"] = f"{REVIEW_HEADER}\nr10,o2,,,,,"
    source = write_parquet(
        tmp_path / "second", FIVE_ORDERS | {"review_files": make_feed_rows(contents)}
    )
    assert_rows_equal(
        review_files.append_review_files(spark, source, store.path),
        [*outcomes, ("later", "appended", 1)],
    )
    assert_rows_equal(
        store.read("reviews"), [*stored_rows, (6, "r10", "o2", *[None] * 5)]
    )


def is_well_formed(content):
    """Check whether ``content`` is well-formed CSV using a character-level state machine."""
    records, state = [[""]], "field start"
    for char, next_char in zip(content, content[1:] + "$"):
        if state == "quoted" and char == '"':
            state = "after quote"
        elif state == "quoted" or (state == "after quote" and char == '"'):
            records[-1][-1], state = records[-1][-1] + char, "quoted"
        elif state == "field start" and char == '"':
            state = "quoted"
        elif char == ",":
            records[-1], state = [*records[-1], ""], "field start"
        elif char == "\n":
            records, state = records + [[""]] * (next_char != "$"), "field start"
        elif char + next_char != "\r\n":
            if char in '"\r' or state == "after quote":
                return False
            records[-1][-1], state = records[-1][-1] + char, "plain"
    return (
        bool(content)
        and state != "quoted"
        and {len(record) for record in records} == {len(set(records[0]))}
    )


def test_well_formed_check_matches_reference_on_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\r\n', repeat=length)
    ]
    feed_df = create_local_dataframe(
        spark, zip(texts, texts), "file_name string, content string"
    )
    accepted = {
        row.file_name
        for row in inspect_file_layouts(feed_df, ["a"]).filter("well_formed").collect()
    }
    assert accepted == set(filter(is_well_formed, texts))


def test_malformed_records_are_quarantined_verbatim_without_affecting_other_files(
    spark, tmp_path
):
    contents = {
        "empty": "",
        "torn": f'{REVIEW_HEADER}\n{VALID_ROW}\nr9,"torn',
        "no header": '"review_id\nr9',
    }
    source = write_parquet(
        tmp_path / "in",
        {
            "review_files": make_feed_rows(
                contents | {"fine": f"{REVIEW_HEADER}\n{VALID_ROW}"}
            )
        },
    )
    assert ("empty", 0, 0, "", REVIEW_HEADER, "") in review_files.review_file_inventory(
        spark, source
    ).collect()

    store = Store(spark, f"{tmp_path}/store")
    assert_rows_equal(
        stream_review_ingest(spark, source, store.path).select("file_name"),
        [("fine",), ("torn",)],
    )
    rejected_df = store.read(REJECTED_REVIEWS).select(
        "file_name", "reason", "raw_record"
    )
    assert_rows_equal(
        rejected_df,
        [
            ("torn", "unreadable", 'r9,"torn'),
            ("no header", "unreadable", contents["no header"]),
        ],
    )


def test_review_surrogate_keys_are_consecutive_from_one(spark, sample_data):
    keyed_rows = review_surrogate_keys(spark, sample_data).collect()
    assert sorted(row.review_record_id for row in keyed_rows) == list(
        range(1, len(keyed_rows) + 1)
    )
    assert_rows_equal(
        (row[1:] for row in keyed_rows), run_sql(sample_data, "FROM reviews")[1]
    )
