"""Builders for small input DataFrames. All test data is synthetic."""

import json
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake import schemas

DAY = date(2024, 3, 1)
NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def noon_plus(**offset) -> datetime:
    return NOON + timedelta(**offset)


def table(spark, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps, sorted by ``sort_columns``."""
    arrow_table = df.toArrow()
    if sort_columns:
        arrow_table = arrow_table.sort_by(
            [(name, "ascending") for name in sort_columns]
        )
    return arrow_table.to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as tuples (scalars for a single column), sorted with nulls last."""
    rows = [tuple(row.values()) for row in collect_records(df.select(*columns))]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def order(order_id="A", **changes) -> dict:
    row = {
        "order_id": order_id,
        "customer_id": "C1",
        "product_id": "P1",
        "product_name": "Lamp",
        "quantity": 1,
        "unit_price": 10.0,
        "region": "Europe",
        "order_timestamp": NOON,
        "event_date": DAY,
        "ingestion_timestamp": NOON,
        **changes,
    }
    return {"total_price": (row["quantity"] or 0) * (row["unit_price"] or 0.0), **row}


def orders(spark, *rows: dict) -> DataFrame:
    return table(spark, schemas.ORDER, rows)


def make_order_json(order_id="A", **changes) -> str:
    fields = {**order(order_id), "order_timestamp": "2024-03-01T12:00:00", **changes}
    del fields["event_date"], fields["ingestion_timestamp"]
    return json.dumps(fields)


def messages(
    spark, *bodies, first_id=0, received_at=NOON, source_file="orders_batch_1.jsonl"
):
    rows = [
        (first_id + n, source_file, received_at, body) for n, body in enumerate(bodies)
    ]
    return table(spark, schemas.ORDER_MESSAGE, rows)


def make_call(request_id=1, **changes) -> dict:
    return {
        "request_id": request_id,
        "called_at": NOON,
        "model_name": "m",
        "input_prompt": "How were sales?",
        "output": "Fine.",
        "latency_ms": 100.0,
        "token_count": 10,
        "status": "success",
        **changes,
    }


def make_calls_df(spark, *rows: dict) -> DataFrame:
    return table(spark, schemas.MODEL_CALL, rows)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
