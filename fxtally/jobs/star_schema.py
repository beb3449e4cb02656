"""Star schema: a transaction fact table with customer, currency and date dimensions."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.functions.periods import month_label, quarter_label
from fxtally.operators.keys import key_violations, with_surrogate_key
from fxtally.operators.lookup import lookup_join
from fxtally.sinks.table import UNDATED_PARTITION, PartitionSpec, Snapshot, Table
from fxtally.workspace import materialize, releasing_scratch, run_concurrently

# Key of the unknown member, used for null or unmatched references. All its attributes are null.
UNKNOWN_KEY = -1
_BY_MONTH = PartitionSpec(
    "period",
    f"if({{row}}date_key < 0, '{UNDATED_PARTITION}', string({{row}}date_key DIV 100))",
    "date_key",
)


class IntegrityError(RuntimeError):
    """Raised when a primary or foreign key constraint is violated."""


class StarSchema:
    """Fact and dimension tables whose surrogate keys are stable across loads.

    Dimension members are retained after they are removed from the source.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.facts = Table(spark, f"{path}/fact_transaction", _BY_MONTH)
        self.dimensions = {
            f"{name}_key": Table(spark, f"{path}/dim_{name}")
            for name in ("date", "customer", "currency")
        }

    @releasing_scratch()
    def load(self, transactions: DataFrame, customers: DataFrame) -> None:
        """Load all four tables from stored, cleaned rows. Nothing is published unless all key checks pass."""
        currency_dates = materialize(
            transactions.select("currency", "transaction_date").distinct()
        )
        currencies = currency_dates.select("currency").distinct()
        steps = {
            "date_key": partial(self._stage_dates, currency_dates),
            "customer_key": partial(
                self._stage_members, "customer_key", customers, "customer_id"
            ),
            "currency_key": partial(
                self._stage_members, "currency_key", currencies, "currency"
            ),
        }
        staged = dict(zip(steps, run_concurrently(self.spark, *steps.values())))
        dimension_dfs = {
            key: self.dimensions[key].read(snapshot=staged[key]) for key in staged
        }
        staged_facts = self.facts.stage(_build_fact_rows(transactions, dimension_dfs))
        _check_keys(self.facts.read(snapshot=staged_facts), dimension_dfs)
        for key, dimension in self.dimensions.items():
            dimension.commit(staged[key])
        self.facts.commit(staged_facts)

    def flat_view(self) -> DataFrame:
        """Return the facts denormalized with date, customer id, country and currency from the dimensions."""
        attributes = {
            "date_key": ["transaction_date"],
            "customer_key": ["customer_id", "country"],
            "currency_key": ["currency"],
        }
        rows = self.facts.read()
        for key, columns in attributes.items():
            rows = lookup_join(
                rows, self.dimensions[key].read().select(key, *columns), [key]
            )
        return rows

    def _stage_members(
        self, key: str, members: DataFrame, natural_key: str
    ) -> Snapshot:
        table = self.dimensions[key]
        members = members.filter(F.col(natural_key).isNotNull())
        if not table.exists():
            return table.stage(
                self._with_unknown(with_surrogate_key(members, natural_key, key), key)
            )
        existing = table.read()
        max_key = max(existing.agg(F.max(key)).first()[0], 0)
        new_members = with_surrogate_key(
            members.join(existing, natural_key, "left_anti"), natural_key, key, max_key
        )
        matched_members = members.join(existing.select(natural_key, key), natural_key)
        missing_from_source = existing.join(members, natural_key, "left_anti")
        return table.stage(
            missing_from_source.unionByName(matched_members)
            .unionByName(new_members)
            .select(*existing.columns)
        )

    def _stage_dates(self, source: DataFrame) -> Snapshot:
        table = self.dimensions["date_key"]
        transaction_date = F.col("transaction_date")
        dates = source.select(transaction_date)
        if table.exists():
            dates = dates.unionByName(table.read().select(transaction_date))
        dim_date = (
            dates.dropna()
            .distinct()
            .withColumns(
                {
                    "date_key": _date_key(),
                    "year": F.year(transaction_date),
                    "quarter": quarter_label(transaction_date),
                    "month": month_label(transaction_date),
                    "iso_weekday": F.weekday(transaction_date) + 1,
                }
            )
        )
        return table.stage(self._with_unknown(dim_date, "date_key"))

    def _with_unknown(self, members: DataFrame, key: str) -> DataFrame:
        unknown_key = F.lit(UNKNOWN_KEY).cast(members.schema[key].dataType).alias(key)
        unknown_member = self.spark.range(1, numPartitions=1).select(unknown_key)
        return unknown_member.unionByName(members, allowMissingColumns=True)


def _date_key() -> Column:
    transaction_date = F.col("transaction_date")
    return (
        F.year(transaction_date) * 10_000
        + F.month(transaction_date) * 100
        + F.dayofmonth(transaction_date)
    )


def _build_fact_rows(
    transactions: DataFrame, dimension_dfs: dict[str, DataFrame]
) -> DataFrame:
    rows = transactions.withColumn("date_key", _date_key())
    for key, natural_key in (
        ("customer_key", "customer_id"),
        ("currency_key", "currency"),
    ):
        rows = lookup_join(
            rows, dimension_dfs[key].select(natural_key, key), [natural_key]
        )
    foreign_keys = [
        F.coalesce(key, F.lit(UNKNOWN_KEY)).alias(key) for key in dimension_dfs
    ]
    return rows.select("transaction_id", *foreign_keys, "transaction_type", "amount")


def _check_keys(facts: DataFrame, dimension_dfs: dict[str, DataFrame]) -> None:
    violations = key_violations(facts, "transaction_id", dimension_dfs)
    violation_counts = violations.groupBy("problem", "key").count().collect()
    if violation_counts:
        summary = ", ".join(
            f"{count} {problem} {key}" for problem, key, count in violation_counts
        )
        raise IntegrityError(f"nothing was published: {summary}")
