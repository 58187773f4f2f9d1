"""Test streaming jobs with restarts, replays and out-of-order data. Malformed messages are synthetic."""

import functools
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from orderlake.operators import gold, usage
from orderlake.operators.cleaning import clean_orders
from orderlake.operators.constraints import ORDER_CONSTRAINTS
from orderlake.schemas import CUSTOMER
from orderlake.sources import tables
from orderlake.streaming import batches, calls, ingest
from orderlake.streaming.calls import start_guarded_log, start_rate_usage
from orderlake.streaming.orders import read_topic_orders_stream, start_silver_upsert
from orderlake.streaming.replay import FileBackedTopic, replay
from tests import rows as make
from tests.rows import (
    NOON,
    make_call,
    day,
    noon_plus,
    order,
    make_order_json,
    collect_records,
    values,
)


class StreamJobHarness:
    """Send batches to a streaming job, restarting the job for each batch."""

    def __init__(self, start, checkpoint_dir):
        self.start = functools.partial(start, interval=None)
        self.commits = Path(urlparse(checkpoint_dir).path) / "commits"
        self.inbox = None

    def send(self, df):
        self.inbox = self.inbox or FileBackedTopic(df)
        self.inbox.deliver(df)
        self.start(self.inbox.stream()).awaitTermination()

    def replay_last_batch(self):
        """Restart as if the job had crashed between its sink writes and the checkpoint commit."""
        last_commit = max(self.commits.glob("[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()
        query = self.start(self.inbox.stream())
        query.awaitTermination()
        assert last_commit.exists()


def test_replay_delivers_rows_once_and_batches_equal_timestamps_together(spark, lake):
    df = make.table(
        spark, "id int, at timestamp", [(n, noon_plus(hours=n // 4)) for n in range(36)]
    )
    received_batches = []

    def start(stream_df):
        def record_batch(batch_df, label):
            received_batches.append(values(batch_df, "id"))

        return batches.for_each_batch(
            stream_df, record_batch, lake.checkpoint("replay"), None
        )

    replay(df, "at", start)
    assert [n for batch in received_batches for n in batch] == list(range(36))
    assert [len(batch) % 4 for batch in received_batches] == [0, 0, 0]


def test_silver_and_revenue_match_batch_run_after_each_micro_batch(spark, lake):
    job = functools.partial(start_silver_upsert, lake, keep_daily_revenue=True)
    harness = StreamJobHarness(job, lake.checkpoint("silver"))
    initial_orders = [
        order("A", quantity=9),
        order("B"),
        order("C", region="Africa", event_date=None),
    ]
    corrections = [
        order(
            "A",
            event_date=day(3),
            order_timestamp=None,
            ingestion_timestamp=noon_plus(days=2),
        ),
        order("C", ingestion_timestamp=noon_plus(days=2)),
    ]
    stale_orders = [
        order("A", quantity=5, ingestion_timestamp=noon_plus(days=1)),
        order(None),
        *initial_orders,
    ]
    sent_orders = []
    for batch in (initial_orders, corrections, stale_orders):
        harness.send(make.orders(spark, *batch))
        if batch is corrections:
            harness.replay_last_batch()
        sent_orders += batch
        expected_df = clean_orders(make.orders(spark, *sent_orders))
        assert collect_records(lake.silver.read(), "order_id") == collect_records(
            expected_df, "order_id"
        )
        sort_keys = ("region", "event_date")
        expected_revenue = collect_records(gold.daily_revenue(expected_df), *sort_keys)
        assert (
            collect_records(lake.daily_revenue.read(), *sort_keys) == expected_revenue
        )
    assert lake.silver.latest_version() == 2


def test_revenue_recovers_from_failure_between_silver_and_gold_writes(
    spark, lake, monkeypatch
):
    job = functools.partial(start_silver_upsert, lake, keep_daily_revenue=True)
    harness = StreamJobHarness(job, lake.checkpoint("silver"))
    harness.send(make.orders(spark, order("A")))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(lake.daily_revenue, "overwrite", lambda df: 1 / 0)
        harness.send(
            make.orders(
                spark,
                order("A", event_date=day(1), ingestion_timestamp=noon_plus(days=1)),
            )
        )
    harness.start(harness.inbox.stream()).awaitTermination()
    assert values(lake.daily_revenue.read(), "event_date", "order_count") == [
        (day(1), 1)
    ]


def test_constraint_violations_do_not_block_stream(spark, lake):
    lake.silver.storage.add_constraints(ORDER_CONSTRAINTS)
    harness = StreamJobHarness(
        functools.partial(start_silver_upsert, lake), lake.checkpoint("silver")
    )
    harness.send(make.orders(spark, order("A"), order("refund", quantity=-1)))
    harness.replay_last_batch()
    assert values(lake.silver.read(), "order_id") == ["A"]
    assert values(lake.rejected_orders.read(), "order_id") == ["refund"]


def test_bronze_ingest_is_exactly_once_and_partitioned_by_event_date(spark, lake):
    harness = StreamJobHarness(
        functools.partial(ingest.start_topic_ingest, lake),
        lake.checkpoint("topic_orders"),
    )
    harness.send(make.messages(spark, make_order_json(), None))
    harness.send(
        make.messages(
            spark, make_order_json(), "{", first_id=2, received_at=noon_plus(days=-30)
        )
    )
    harness.replay_last_batch()
    bronze_df = lake.topic_orders.read()
    assert values(bronze_df, "message_id", "order_id") == [
        (0, "A"),
        (1, None),
        (2, "A"),
        (3, None),
    ]
    assert any("event_date=2024-03-01" in path for path in bronze_df.inputFiles())


def test_silver_stream_can_start_from_empty_bronze(spark, lake):
    topic = FileBackedTopic(make.messages(spark))
    trigger_interval = "100 milliseconds"
    topic.deliver(make.messages(spark))
    queries = [ingest.start_topic_ingest(lake, topic.stream(), trigger_interval)]
    queries.append(
        start_silver_upsert(lake, read_topic_orders_stream(lake), trigger_interval)
    )
    try:
        topic.deliver(make.messages(spark, make_order_json()))
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_records(lake.silver.read()) == [order()]


def test_kafka_records_are_converted_to_messages(spark):
    schema = "partition int, offset long, timestamp timestamp, value binary"
    kafka_records = [(0, 7, NOON, make_order_json("é").encode()), (1, 7, NOON, None)]
    bronze_df = ingest.decode_messages(
        ingest.from_kafka_records(make.table(spark, schema, kafka_records))
    )
    assert values(bronze_df, "message_id", "order_id") == [(7, "é"), (2**48 + 7, None)]


def test_file_stream_evolves_schema_without_restart(lake, tmp_path):
    source_dir = tmp_path / "watched"
    source_dir.mkdir()
    (source_dir / "first").write_text('{"id":1}\n\nnoise\n')
    query = ingest.start_file_ingest(lake, str(source_dir), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        (tmp_path / "second").write_text('{"id":"x","shipping":{"days":2}}\n')
        (tmp_path / "second").rename(source_dir / "second.part")
        query.processAllAvailable()
    finally:
        query.stop()
    ingest.start_file_ingest(lake, str(source_dir), interval=None).awaitTermination()
    serialized_df = lake.file_orders.read().selectExpr(
        "id", "to_json(shipping) AS shipping"
    )
    actual = values(serialized_df, "id", "shipping")
    assert actual == [("1", None), ("x", '{"days":2}'), (None, None)]


def test_enrichment_is_idempotent_on_batch_replay(spark, lake):
    customers_df = make.table(
        spark, CUSTOMER, [{"customer_id": "C1", "country": c} for c in ("NO", "PE")]
    )
    job = functools.partial(ingest.start_enrichment, lake, customers=customers_df)
    harness = StreamJobHarness(job, lake.checkpoint("enriched_messages"))
    harness.send(make.messages(spark, make_order_json(), ""))
    harness.replay_last_batch()
    actual = values(lake.enriched_messages.read(), "message_id", "country")
    assert actual == [(0, "NO"), (0, "PE"), (1, "Unknown")]


def test_health_monitor_adds_late_messages_to_their_interval(spark, lake):
    harness = StreamJobHarness(
        functools.partial(ingest.start_health_monitor, lake),
        lake.checkpoint("ingest_health"),
    )
    columns = (
        "interval_start",
        "input_rows",
        "processed_rows",
        "lag_minutes",
        "lagging",
    )
    late_order, future_order = (
        make_order_json(order_timestamp=ts) for ts in ("2024-03-01T11:50", "2031-01-01")
    )
    harness.send(
        make.messages(
            spark, late_order, future_order, "{", received_at=noon_plus(seconds=119)
        )
    )
    assert values(lake.ingest_health.read(), *columns) == [(NOON, 3, 2, 12.0, True)]

    harness.send(
        make.messages(spark, make_order_json(order_timestamp="2024-03-01T11:57"))
    )
    harness.replay_last_batch()
    assert values(lake.ingest_health.read(), *columns) == [(NOON, 4, 3, 5.0, False)]
    batch_sizes = values(
        lake.ingest_batches.read().filter("processing_seconds > 0"), "input_rows"
    )
    assert batch_sizes == [1, 3]


def test_guarded_log_deduplicates_requests_regardless_of_lateness(spark, lake):
    harness = StreamJobHarness(
        functools.partial(start_guarded_log, lake), lake.checkpoint("guarded_calls")
    )
    harness.send(
        make.make_calls_df(
            spark,
            make_call(1),
            make_call(1),
            make_call(2, called_at=noon_plus(days=400)),
        )
    )
    harness.send(
        make.make_calls_df(
            spark, make_call(1), make_call(3, called_at=noon_plus(days=-400))
        )
    )
    harness.replay_last_batch()
    assert values(lake.guarded_calls.read(), "request_id") == [1, 2, 3]

    batch_with_late_call_df = make.make_calls_df(
        spark, make_call(4), make_call(5, called_at=noon_plus(days=-60))
    )
    plan = make.get_physical_plan(
        calls._deduplicate_requests(batch_with_late_call_df, lake.guarded_calls)
    )
    assert re.search(r"call_day#\d+ IN \(2024-0[13]-01,2024-0[13]-01\)", plan)


@pytest.mark.parametrize("fold_after", [100, 1])
def test_streaming_usage_matches_batch_run(spark, lake, monkeypatch, fold_after):
    monkeypatch.setattr(tables, "MAX_LOADS", fold_after)
    limits = usage.RateLimits(requests=2, tokens=25)
    harness = StreamJobHarness(
        functools.partial(start_rate_usage, lake, limits=limits),
        lake.checkpoint("rate_usage"),
    )
    first_batch = [
        make_call(1),
        make_call(2),
        make_call(3, called_at=noon_plus(days=9), token_count=None),
    ]
    second_batch = [
        make_call(2),
        make_call(4, called_at=noon_plus(seconds=30)),
        make_call(5, model_name="M"),
    ]
    harness.send(make.make_calls_df(spark, *first_batch))
    harness.send(make.make_calls_df(spark, *second_batch))
    harness.replay_last_batch()
    expected_df = usage.compute_rate_limit_usage(
        make.make_calls_df(spark, *first_batch, *second_batch), limits
    )
    assert values(lake.rate_usage.read(), *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )
    assert (
        lake.rate_usage.read().filter("over_request_limit AND over_token_limit").count()
        == 1
    )
