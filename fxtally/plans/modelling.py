"""Data modelling plans: dimensions, history tables and country enrichment."""

import logging

from pyspark.sql import DataFrame, SparkSession

from fxtally.functions.money import cast_decimals_to_double
from fxtally.jobs.star_schema import StarSchema
from fxtally.model.country_model import held_out_accuracy, predict_countries
from fxtally.model.customers import customer_versions, standardise_countries
from fxtally.model.history import validity_intervals
from fxtally.plans.inputs import Inputs, resolve_output_folder, open_output_table
from fxtally.workspace import releasing_scratch

log = logging.getLogger(__name__)


def enrich_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each cleaned transaction with its customer's country."""
    return cast_decimals_to_double(Inputs(spark, data_dir).located)


@releasing_scratch()
def star_schema_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the fact table and its three dimensions, and return the denormalized view."""
    inputs = Inputs(spark, data_dir)
    star_schema = StarSchema(spark, resolve_output_folder(spark, output))
    star_schema.load(inputs.stored_transactions, inputs.customers)
    return cast_decimals_to_double(star_schema.flat_view())


def transaction_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build contiguous half-open validity intervals from each customer's transactions."""
    return validity_intervals(*Inputs(spark, data_dir).histories)


@releasing_scratch()
def customer_dimension_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer dimension, with one version per period of unchanged attributes."""
    inputs = Inputs(spark, data_dir)
    versions_df = customer_versions(inputs.customers, inputs["customer_updates"])
    return open_output_table(spark, output, "customer_versions").store(versions_df)


def standardize_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize customer country names against the reference table."""
    inputs = Inputs(spark, data_dir)
    return standardise_countries(inputs.customers, inputs["country_currencies"])


@releasing_scratch()
def infer_missing_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a predicted country for each paying customer, and the model's held-out accuracy."""
    inputs = Inputs(spark, data_dir)
    output_folder = resolve_output_folder(spark, output)
    predictions_df = open_output_table(
        spark, output_folder, "country_predictions"
    ).store(
        predict_countries(
            inputs.transactions, inputs.customers, inputs["country_currencies"]
        )
    )
    accuracy_df = open_output_table(spark, output_folder, "country_accuracy").store(
        held_out_accuracy(predictions_df)
    )
    log.info("leave-one-out result: %s", accuracy_df.first().asDict())
    return predictions_df
