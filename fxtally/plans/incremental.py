"""Plans that simulate an initial load followed by scheduled incremental runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.functions.money import cast_decimals_to_double
from fxtally.functions.periods import DateLike, TimestampLike, as_date, time_literal
from fxtally.jobs import warehouse as tables
from fxtally.jobs.customer_table import CustomerTable
from fxtally.jobs.deliveries import merge_delivery
from fxtally.jobs.history_repair import with_row_state
from fxtally.jobs.rate_corrections import RateStore
from fxtally.jobs.warehouse import Warehouse
from fxtally.model.enrichment import with_converted_amount
from fxtally.plans.inputs import Inputs, resolve_output_folder
from fxtally.reports.monthly import join_previous_report, build_monthly_report
from fxtally.workspace import releasing_scratch

LATER_DELIVERIES_FROM = "2023-06-01"


@releasing_scratch()
def merge_late_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: DateLike = LATER_DELIVERIES_FROM,
) -> DataFrame:
    """Write the final table as of ``cutoff``, merge the later deliveries, and flag the changed rows."""
    warehouse, incremental_df = _run_initial_load(spark, data_dir, output, cutoff)
    previous_df = warehouse.write_final_table()
    merge_delivery(warehouse, incremental_df, run=2)
    return cast_decimals_to_double(
        with_row_state(warehouse[tables.FINAL_TABLE], previous_df)
    )


@releasing_scratch()
def refresh_monthly_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: DateLike = LATER_DELIVERIES_FROM,
) -> DataFrame:
    """Write the monthly report as of ``cutoff``, refresh it, and return the new and previous metrics."""
    warehouse, incremental_df = _run_initial_load(spark, data_dir, output, cutoff)
    converted_df = with_converted_amount(
        warehouse[tables.TRANSACTIONS].read(), warehouse.eur_rates()
    )
    report_table = warehouse[tables.MONTHLY_REPORT]
    previous_df = report_table.store(
        build_monthly_report(converted_df, warehouse[tables.CUSTOMERS].read())
    )
    merge_delivery(warehouse, incremental_df, run=2)
    return cast_decimals_to_double(
        join_previous_report(report_table.read(), previous_df)
    )


@releasing_scratch()
def merge_customer_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: TimestampLike = "2023-01-01",
) -> DataFrame:
    """Write the customers, then merge the CDC records captured before ``cutoff``, followed by the rest."""
    inputs = Inputs(spark, data_dir)
    table = CustomerTable(
        spark, f"{resolve_output_folder(spark, output)}/current_customers"
    )
    table.register(inputs.customers)
    is_before_cutoff = F.col("captured_at") < time_literal(cutoff)
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        table.merge(inputs["customer_updates"].filter(batch_filter))
    return table.read()


@releasing_scratch()
def restate_corrected_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the published rate corrections and return the restated EUR amounts."""
    inputs = Inputs(spark, data_dir)
    rate_store = RateStore(spark, resolve_output_folder(spark, output))
    if not rate_store.rates.exists():
        rate_store.load(inputs.daily_rates)
    rate_store.correct(inputs["rate_corrections"], inputs.transactions)
    return cast_decimals_to_double(rate_store.restated.read())


def _run_initial_load(
    spark: SparkSession, data_dir: str, output: str | None, cutoff: DateLike
) -> tuple[Warehouse, DataFrame]:
    """Load a warehouse with the deliveries before ``cutoff``; return it and the later raw transactions."""
    raw = Inputs(spark, data_dir).raw
    warehouse = Warehouse(spark, resolve_output_folder(spark, output))
    is_before_cutoff = F.col("load_date") < as_date(cutoff)
    warehouse.load(
        {
            tables.TRANSACTIONS: raw.transactions.filter(is_before_cutoff),
            tables.CUSTOMERS: raw.customers,
            tables.EXCHANGE_RATES: raw.exchange_rates,
        }
    )
    return warehouse, raw.transactions.filter(~is_before_cutoff)
