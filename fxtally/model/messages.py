"""Parse JSON transactions from the message topic. Supports both streaming and batch DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtally import schemas
from fxtally.functions.json_text import get_json_field, parse_object
from fxtally.model.cleaning import type_transactions

ARRIVAL_ORDER = ["received_at", "msg_partition", "msg_offset"]
ENVELOPE_COLUMNS = ["msg_partition", "msg_offset", "received_at"]
# Allowed lateness: a message may arrive up to this many days after its transaction date.
GRACE_DAYS = 1


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the typed transaction columns to every message; see ``is_readable``.

    A field is null if it is missing or its JSON type does not match the schema.
    """
    payload_schema = schemas.TRANSACTION_FILE
    body = parse_object(F.col("msg_value"), payload_schema)
    # The generator blocks predicate pushdown, so the JSON is parsed once rather than once per use.
    parsed = messages.select("*", F.explode(F.array(body)).alias("_body"))
    payload_cols = [
        get_json_field(F.col("_body"), field).alias(field.name)
        for field in payload_schema
    ]
    return type_transactions(parsed.select(*messages.columns, *payload_cols))


def is_readable() -> Column:
    """Check whether a parsed message was one complete JSON object with an integer ``transaction_id``."""
    return F.col("transaction_id").isNotNull()


def arrival_delay_days() -> Column:
    """Return the days from transaction date to message arrival; negative if future-dated."""
    return F.datediff(F.to_date("received_at"), "transaction_date")


def readable_messages(messages: DataFrame) -> DataFrame:
    """Return the envelope and typed transaction columns of each successfully parsed message."""
    return (
        parse_messages(messages)
        .filter(is_readable())
        .select(*ENVELOPE_COLUMNS, *schemas.TRANSACTIONS.names)
    )
