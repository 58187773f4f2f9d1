"""Test parsing of order lines, fields and timestamps. The malformed lines are synthetic."""

import json
import random
from datetime import UTC, date, datetime

from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from orderlake.functions.json_fields import parse_fields, parse_map, parse_record
from orderlake.functions.times import parse_iso_timestamp, utc_date
from orderlake.operators import parsing
from orderlake.plans.bronze import load_order_files, validate_feed
from orderlake.schemas import ORDER_MESSAGE, RAW_ORDER
from orderlake.sources import landing
from orderlake.streaming.ingest import start_file_ingest
from tests.rows import (
    NOON,
    noon_plus,
    messages,
    make_order_json,
    collect_records,
    table,
    values,
)


def decode_bodies(spark, *bodies):
    decoded_df = parsing.decode_orders(
        messages(spark, *bodies), col("received_at"), keep=["message_id"]
    )
    return collect_records(decoded_df, "message_id")


def test_line_that_is_not_a_single_json_object_yields_nulls(spark):
    valid = make_order_json()
    lines = [
        None,
        "",
        "ok",
        valid[:-1],
        valid + "x",
        valid + valid,
        f"[{valid}]",
        f"{valid},{valid}",
    ]
    lines += [
        valid + "]",
        valid + "}",
        "null",
        "7",
        valid.replace('"', "'"),
        '{"order_id":"A","x":NaN}',
    ]
    rows = decode_bodies(spark, *lines)
    assert len(rows) == len(lines)
    assert {row[name] for row in rows for name in (*RAW_ORDER.names, "event_date")} == {
        None
    }
    assert {row["ingestion_timestamp"] for row in rows} == {NOON}


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = [
        ("quantity", "2", None),
        ("quantity", 1.5, None),
        ("quantity", True, None),
        ("quantity", 2**63, None),
        ("quantity", -3, -3),
        ("unit_price", "NaN", None),
        ("unit_price", [1], None),
        ("unit_price", 12, 12.0),
        ("unit_price", 0.30000000000000004, 0.30000000000000004),
        ("unit_price", 1e-7, 1e-7),
        ("product_id", 956, "956"),
        ("product_id", 10**25, str(10**25)),
        ("product_id", 1.0, None),
        ("product_id", {"id": 1}, None),
        ("product_name", " Größe 📦 ", " Größe 📦 "),
        ("product_name", False, None),
        ("product_name", "false", "false"),
        ("product_name", "1.5", "1.5"),
        ("product_name", "", ""),
        ("product_name", None, None),
    ]
    rows = decode_bodies(
        spark, *(make_order_json(**{field: value}) for field, value, _ in cases)
    )
    assert [row[case[0]] for row, case in zip(rows, cases, strict=True)] == [
        c[2] for c in cases
    ]
    assert {(row["order_id"], row["region"]) for row in rows} == {("A", "Europe")}


def test_malformed_line_detection_matches_strict_json_parser(spark):
    rng = random.Random(1)
    valid = make_order_json(note='say "hi" \\ é', shipping={"days": [1, None]})

    def make_mutated_line():
        index = rng.randrange(len(valid))
        replacement = rng.choice(['"', "\\", "{", "}", "]", ",", "\t", "", "0"])
        return valid[:index] + replacement + valid[index + 1 :]

    def is_json_object(line):
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    lines = [make_mutated_line() for _ in range(1500)] + [
        valid[:n] for n in range(len(valid))
    ]
    suffixes = [
        '],"x":[1',
        '],"closed":true} junk',
        '],"values":[{}',
        ']},"x":{"y":[{}',
        "]}} junk",
    ]
    lines += [valid + suffix for suffix in suffixes]
    body = col("body")
    for parsed in (
        parse_record(body, RAW_ORDER),
        parse_fields(body, ["id"]),
        parse_map(body, StringType()),
    ):
        rows = collect_records(
            messages(spark, *lines).withColumn("read", parsed.isNotNull()), "message_id"
        )
        assert [row["read"] for row in rows] == [is_json_object(line) for line in lines]


def test_parses_iso_timestamps(spark):
    cases = {
        "2024-03-01": datetime(2024, 3, 1, tzinfo=UTC),
        "2024-03-01T12:00": NOON,
        "2024-03-01 12:00:00": NOON,
        "2024-03-01T12:00:00.25Z": noon_plus(milliseconds=250),
        "2024-03-01T12:00:00,123456789": noon_plus(microseconds=123456),
        "2024-03-01T21:00:00+09:00": NOON,
        "2024-03-01T17:30+0530": NOON,
        "2024-03-01T04:00:00-08": NOON,
    }
    invalid = [
        "",
        "2024",
        "2024-03",
        "12:00:00",
        "2024-02-30",
        "2024-03-01T25:00:00",
        "now",
    ]
    invalid += [
        "01/03/2024 12:00",
        " 2024-03-01",
        "2024-03-01\n",
        "2024-03-01T12:00:00 PST",
    ]
    texts = table(spark, "text string", [(text,) for text in [*cases, *invalid]])
    parsed = texts.withColumn("time", parse_iso_timestamp(col("text")))
    assert dict(values(parsed, "text", "time")) == {**cases, **dict.fromkeys(invalid)}


def test_date_is_extracted_in_utc(spark):
    timestamps = [
        (datetime(2024, 3, 1, 0, 10, tzinfo=UTC),),
        (datetime(1969, 12, 31, 23, tzinfo=UTC),),
    ]
    dates = table(spark, "at timestamp", timestamps).select(utc_date("at").alias("day"))
    assert values(dates, "day") == [date(1969, 12, 31), date(2024, 3, 1)]


def test_loads_only_files_matching_name_pattern(spark, lake, tmp_path):
    (tmp_path / "orders_batch_1.jsonl").write_text(
        f"{make_order_json('A')}\n \n{make_order_json('A')}\nnoise\n"
    )
    (tmp_path / "orders_batch_[2].jsonl").write_text(make_order_json("B"))
    (tmp_path / "orders_batch_3.jsonl.part").write_text(make_order_json("unfinished"))
    archived = [
        (0, "orders_batch_4 *.jsonl", NOON, make_order_json("C")),
        (1, "x.jsonl", NOON, make_order_json("D")),
    ]
    landing.restore_files(table(spark, ORDER_MESSAGE, archived), str(tmp_path))
    for _ in range(2):
        load_order_files(lake, str(tmp_path), NOON)
        assert values(lake.bronze.read(), "order_id") == ["A", "A", "B", "C", None]


def test_files_with_special_names_are_restored_loaded_and_streamed(
    spark, lake, tmp_path
):
    batch_labels = ["", "é📦", "a:b", "50%", "%2F", "x=y", "{1,2}", "a\\b", "#?'"]
    names = [f"orders_batch_{label}.jsonl" for label in batch_labels]
    names += [
        ".hidden",
        "_SUCCESS",
        "old.gz",
        "ORDERS_BATCH_1.JSONL",
        "x.orders_batch_1.jsonl",
    ]
    archived = [(n, name, NOON, make_order_json(name)) for n, name in enumerate(names)]
    landing.restore_files(table(spark, ORDER_MESSAGE, archived), str(tmp_path))
    loaded = load_order_files(lake, str(tmp_path), NOON)
    assert values(loaded, "order_id") == sorted(names[: len(batch_labels)])
    start_file_ingest(lake, str(tmp_path), interval=None).awaitTermination()
    assert values(lake.file_orders.read(), "order_id") == sorted(names)


def test_directory_without_order_files_yields_empty_bronze_table(lake, tmp_path):
    assert load_order_files(lake, str(tmp_path), NOON).count() == 0


def test_parse_report_and_quarantine(spark, lake):
    bad_timestamp_lines = [
        make_order_json(order_timestamp=value) for value in ("", "pending", 5, None)
    ]
    feed = messages(
        spark, None, " \t", "{", "{}", make_order_json(""), *bad_timestamp_lines
    )
    (report,) = collect_records(validate_feed(lake, feed).drop("source_file"))
    assert report == {
        "lines": 9,
        "blank_lines": 2,
        "malformed_lines": 1,
        "parsed_lines": 6,
        "missing_order_ids": 1,
        "bad_timestamps": 3,
    }
    assert values(lake.malformed_lines.read(), "message_id", "body") == [(2, "{")]


def test_field_types_are_inferred(spark):
    first = '{"quantity":1,"n":1,"huge":1,"mixed":1,"flag":true,"box":{},"never":null,"late":null}'
    second = '{"quantity":2,"n":1.0,"huge":99999999999999999999,"mixed":"1","N":[],"late":1e2}'
    feed = messages(spark, first, "{", "{}").union(
        messages(spark, second, received_at=noon_plus(days=1))
    )
    fields = parsing.infer_fields(feed)
    assert {row[0]: row[1:] for row in values(fields, *fields.columns)} == {
        "quantity": ("bigint", 2, NOON, True),
        "n": ("double", 2, NOON, False),
        "huge": ("double", 2, NOON, False),
        "mixed": ("string", 2, NOON, False),
        "flag": ("boolean", 1, NOON, False),
        "box": ("struct", 1, NOON, False),
        "N": ("array", 1, noon_plus(days=1), False),
        "never": ("string", 0, None, False),
        "late": ("double", 1, noon_plus(days=1), False),
    }
