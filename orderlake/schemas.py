"""Explicit schemas for the input tables. Every field is nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIMESTAMP = TimestampType()
_VECTOR = ArrayType(FloatType())


def _schema(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


_ORDER_FIELDS = {
    "order_id": _STRING,
    "customer_id": _STRING,
    "product_id": _STRING,
    "product_name": _STRING,
    "quantity": _LONG,
    "unit_price": _DOUBLE,
    "total_price": _DOUBLE,
    "region": _STRING,
}

#: A raw order from the source system, one JSON object per line or message.
RAW_ORDER = _schema(**_ORDER_FIELDS, order_timestamp=_STRING)

#: An order in the bronze and silver layers.
ORDER = _schema(
    **_ORDER_FIELDS,
    order_timestamp=_TIMESTAMP,
    event_date=_DATE,
    ingestion_timestamp=_TIMESTAMP,
)

ORDER_MESSAGE = _schema(
    message_id=_LONG, source_file=_STRING, received_at=_TIMESTAMP, body=_STRING
)

CUSTOMER = _schema(
    customer_id=_STRING,
    customer_name=_STRING,
    email=_STRING,
    loyalty_tier=_STRING,
    registration_date=_DATE,
    country=_STRING,
    city=_STRING,
)

REGION_GRANT = _schema(user_id=_STRING, region=_STRING)

DOCUMENT = _schema(doc_id=_LONG, title=_STRING, content=_STRING, doc_type=_STRING)

PASSAGE = _schema(passage_id=_LONG, title=_STRING, content=_STRING, embedding=_VECTOR)

QUESTION = _schema(
    question_id=_LONG,
    query=_STRING,
    expected=_STRING,
    context_needed=_STRING,
    response=_STRING,
    embedding=_VECTOR,
)

TICKET = _schema(
    ticket_no=_LONG,
    ticket_id=_STRING,
    category=_STRING,
    priority=_STRING,
    sentiment=_STRING,
    conversation=_STRING,
    subject=_STRING,
    created_at=_STRING,
)

MODEL_CALL = _schema(
    request_id=_LONG,
    called_at=_TIMESTAMP,
    model_name=_STRING,
    user_id=_STRING,
    input_prompt=_STRING,
    output=_STRING,
    metadata=MapType(_STRING, _STRING),
    latency_ms=_DOUBLE,
    token_count=_LONG,
    status=_STRING,
    error=_STRING,
)

INPUT_TABLES = {
    "order_events": ORDER,
    "order_feed": ORDER_MESSAGE,
    "customer_accounts": CUSTOMER,
    "region_grants": REGION_GRANT,
    "kb_documents": DOCUMENT,
    "kb_passages": PASSAGE,
    "eval_questions": QUESTION,
    "support_tickets": TICKET,
    "model_calls": MODEL_CALL,
}
