"""Schema definitions for input and derived tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# Source amounts and rates: 12 integer digits and 6 decimal places.
NUMBER = DecimalType(18, 6)
# Converted amounts: enough precision for the largest amount at the largest cross rate.
MONEY = DecimalType(33, 3)
MONEY_TOTAL = DecimalType(38, 3)


class SchemaError(ValueError):
    """Raised when an input does not match its declared schema."""


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable columns, optionally appended to the fields of ``base``."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


CUSTOMERS = build_schema(
    customer_id=BIGINT, country=TEXT, customer_age=INT, customer_gender=TEXT
)
TRANSACTION_FILE = build_schema(
    transaction_id=BIGINT,
    transaction_date=TEXT,
    customer_id=BIGINT,
    transaction_type=TEXT,
    currency=TEXT,
    amount=TEXT,
)
RAW_TRANSACTIONS = build_schema(TRANSACTION_FILE, load_date=DATE)
RAW_RATES = build_schema(
    exchange_rate_id=BIGINT,
    from_currency=TEXT,
    to_currency=TEXT,
    effective_date=TEXT,
    rate=TEXT,
)
RATE_CORRECTIONS = build_schema(RAW_RATES, published_at=TIMESTAMP)
COUNTRY_CURRENCIES = build_schema(country=TEXT, currency=TEXT)
CUSTOMER_UPDATES = build_schema(
    change_id=BIGINT,
    customer_id=BIGINT,
    change_type=TEXT,
    changed_at=TIMESTAMP,
    captured_at=TIMESTAMP,
    country=TEXT,
    customer_age=INT,
    customer_gender=TEXT,
)
LEDGER_ENTRIES = build_schema(
    transaction_id=BIGINT,
    transaction_date=DATE,
    customer_id=BIGINT,
    transaction_type=TEXT,
    currency=TEXT,
    amount=DecimalType(18, 2),
    updated_at=TIMESTAMP,
)
MESSAGES = build_schema(
    msg_offset=BIGINT,
    msg_partition=INT,
    received_at=TIMESTAMP,
    msg_key=TEXT,
    msg_value=TEXT,
)
LANDING_LINES = build_schema(file_name=TEXT, line_no=BIGINT, line_text=TEXT)

INPUT_TABLES = {
    "raw_customers": CUSTOMERS,
    "raw_transactions": RAW_TRANSACTIONS,
    "raw_exchange_rates": RAW_RATES,
    "rate_corrections": RATE_CORRECTIONS,
    "country_currencies": COUNTRY_CURRENCIES,
    "customer_updates": CUSTOMER_UPDATES,
    "ledger_entries": LEDGER_ENTRIES,
    "transaction_messages": MESSAGES,
    "landing_lines": LANDING_LINES,
}

TRANSACTIONS = build_schema(
    transaction_id=BIGINT,
    transaction_date=DATE,
    customer_id=BIGINT,
    transaction_type=TEXT,
    currency=TEXT,
    amount=NUMBER,
)
RATES = build_schema(
    exchange_rate_id=BIGINT,
    from_currency=TEXT,
    to_currency=TEXT,
    effective_date=DATE,
    rate=NUMBER,
)
FINAL_TABLE = build_schema(
    transaction_id=BIGINT,
    transaction_date=DATE,
    customer_id=BIGINT,
    country=TEXT,
    amount_in_eur=MONEY,
    valid_from=DATE,
    valid_to=DATE,
    last_transaction=BooleanType(),
)
MONTHLY_REPORT = build_schema(
    month=TEXT,
    country=TEXT,
    unique_users=BIGINT,
    transaction_count=BIGINT,
    total_amount_eur=MONEY_TOTAL,
)


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(actual_columns: list[str], schema: StructType, source: str) -> None:
    """Raise ``SchemaError`` if any declared column is missing from ``actual_columns``."""
    missing = [name for name in schema.names if name not in actual_columns]
    if missing:
        raise SchemaError(f"{source} lacks the columns {', '.join(missing)}")


def enforce_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Return the declared columns in schema order, or raise ``SchemaError``.

    Integers of a different width and ``NullType`` columns are cast to the declared type. Any other
    type mismatch is rejected, because a silent cast could change values.
    """
    require_columns(df.columns, schema, source)
    for field in schema:
        actual_type = df.schema[field.name].dataType
        both_integral = all(
            isinstance(data_type, IntegralType)
            for data_type in (actual_type, field.dataType)
        )
        if actual_type not in (field.dataType, NullType()) and not both_integral:
            raise SchemaError(
                f"{source} has {field.name} as {actual_type.simpleString()}, "
                f"declared as {field.dataType.simpleString()}"
            )
    if df.schema == schema:
        return df
    return df.selectExpr(
        *[
            f"CAST({quoted(field.name)} AS {field.dataType.simpleString()})"
            for field in schema
        ]
    )
