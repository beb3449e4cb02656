"""Check cleaned transactions for consistency with customers, the ledger and each other."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtally.functions.money import is_outgoing, ratio
from fxtally.functions.periods import DateLike, as_date
from fxtally.model.cleaning import TRANSACTION_VALUE_COLUMNS
from fxtally.model.enrichment import totals_with_country, with_home_currency
from fxtally.operators.lookup import join_group_members
from fxtally.workspace import materialize


def find_orphan_customers(
    transactions: DataFrame, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Find customer IDs that have transactions but are missing from the customer file.

    ``in_change_log`` distinguishes customers who registered after the file was created from true orphans.
    """
    change_log_ids = (
        updates.select("customer_id")
        .distinct()
        .withColumn("in_change_log", F.lit(True))
    )
    return (
        transactions.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("transaction_count"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
        .join(customers.select("customer_id").distinct(), "customer_id", "left_anti")
        .join(change_log_ids, "customer_id", "left")
        .fillna({"in_change_log": False})
    )


def find_foreign_currency_payments(
    transactions: DataFrame, country_currencies: DataFrame
) -> DataFrame:
    """Find outgoing transactions that are not in the home currency of their ``country``."""
    expected_currency = F.col("home_currency")
    return (
        with_home_currency(transactions.filter(is_outgoing()), country_currencies)
        .filter(
            expected_currency.isNotNull()
            & ~expected_currency.eqNullSafe(F.col("currency"))
        )
        .select(
            "transaction_id",
            "transaction_date",
            "customer_id",
            "country",
            "currency",
            expected_currency.alias("expected_currency"),
            "amount",
        )
    )


def compute_currency_concentration(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the most-used currency and its share of outgoing payments for each country."""
    customer_counts = (
        transactions.filter(is_outgoing() & F.col("currency").isNotNull())
        .groupBy("customer_id", "currency")
        .count()
    )
    return (
        totals_with_country(customer_counts, customers)
        .filter(F.col("country").isNotNull())
        .groupBy("country", "currency")
        .agg(F.sum("count").alias("uses"))
        .groupBy("country")
        .agg(
            F.sum("uses").alias("out_count"),
            F.count("*").alias("currency_count"),
            F.min_by("currency", F.struct(-F.col("uses"), "currency")).alias(
                "main_currency"
            ),
            ratio(F.max("uses"), F.sum("uses")).alias("main_share"),
            (F.count("*") == 1).alias("dependency_holds"),
        )
    )


def differing_columns(left: Column, right: Column) -> Column:
    """Return the comma-separated names of the value columns that differ between two transaction structs."""
    mismatches = [
        F.when(~left[name].eqNullSafe(right[name]), name)
        for name in TRANSACTION_VALUE_COLUMNS
    ]
    return F.concat_ws(",", *mismatches)


def find_ledger_mismatches(
    transactions: DataFrame, ledger: DataFrame, ledger_start: DateLike
) -> DataFrame:
    """Reconcile transactions with the ledger, returning IDs missing from either side or with differing values.

    The ledger begins at ``ledger_start``, so earlier transactions are not expected in it.
    """

    def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
        rows_with_id = df.filter(F.col("transaction_id").isNotNull())
        return rows_with_id.select(
            "transaction_id", F.struct(*TRANSACTION_VALUE_COLUMNS).alias(struct_name)
        )

    file_row = F.col("filed")
    ledger_row = F.col("booked")
    mismatch_type = (
        F.when(file_row.isNull(), "missing_in_files")
        .when(
            ledger_row.isNull()
            & (file_row["transaction_date"] >= as_date(ledger_start)),
            "missing_in_ledger",
        )
        .when(F.col("differing_columns") != "", "different")
    )
    is_matched = file_row.isNotNull() & ledger_row.isNotNull()
    return (
        pack_values(transactions, "filed")
        .join(pack_values(ledger, "booked"), "transaction_id", "full")
        .withColumn(
            "differing_columns",
            F.when(is_matched, differing_columns(file_row, ledger_row)),
        )
        .select(
            "transaction_id",
            mismatch_type.alias("finding"),
            "differing_columns",
            file_row["amount"].alias("file_amount"),
            ledger_row["amount"].alias("ledger_amount"),
        )
        .filter(F.col("finding").isNotNull())
    )


def find_resubmissions(transactions: DataFrame) -> DataFrame:
    """Find transactions that duplicate the values of one with a lower ID, ignoring rows with nulls.

    Each duplicate references its group's lowest ID as ``original_id``, so the output is linear in the
    group size. The transactions are scanned twice: to find duplicate groups, then to fetch their rows.
    """
    complete_rows = transactions.dropna()
    duplicate_groups = materialize(
        complete_rows.groupBy(*TRANSACTION_VALUE_COLUMNS)
        .agg(
            F.min("transaction_id").alias("original_id"),
            F.count("*").alias("group_size"),
        )
        .filter(F.col("group_size") > 1)
    )
    group_members = join_group_members(
        duplicate_groups, complete_rows, TRANSACTION_VALUE_COLUMNS, size="group_size"
    )
    return group_members.filter(F.col("transaction_id") != F.col("original_id"))
