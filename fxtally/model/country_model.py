"""Predict a customer's country from their most frequent outgoing currency.

The model is a plurality vote: each customer with a known country contributes one vote to their
currency's group and one to the overall group. Predictions use the currency group, falling back to
the overall group if it has no other labelled customers. The customer's own vote is excluded, so
every prediction is leave-one-out and accuracy is measured on held-out labels.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxtally.functions.money import is_outgoing
from fxtally.model.enrichment import totals_with_country
from fxtally.operators.dedup import keep_first
from fxtally.operators.lookup import lookup_join
from fxtally.workspace import materialize

_OVERALL = "overall"


def predict_countries(
    transactions: DataFrame, customers: DataFrame, country_currencies: DataFrame
) -> DataFrame:
    """Return a ``predicted_country`` and its vote share for each customer with outgoing transactions.

    ``known_country`` is the customer's country if it appears in ``country_currencies``, otherwise null.
    """
    examples_df = materialize(
        _build_examples(transactions, customers, country_currencies)
    )
    vote_summary_df = _aggregate_votes(examples_df).withColumnRenamed(
        "result", "own_poll"
    )
    overall_df = vote_summary_df.filter(F.col("poll") == _OVERALL).select(
        F.col("own_poll").alias("overall_poll")
    )
    prediction = F.coalesce(_winner(F.col("own_poll")), _winner(F.col("overall_poll")))
    return (
        lookup_join(examples_df, vote_summary_df, ["poll"])
        .withColumn("overall_poll", overall_df.scalar())
        .select("customer_id", "known_country", prediction.alias("prediction"))
        .select("customer_id", "known_country", "prediction.*")
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the number of labelled customers and the prediction accuracy on them."""
    is_correct = F.col("predicted_country").eqNullSafe(F.col("known_country"))
    return predictions.filter(F.col("known_country").isNotNull()).agg(
        F.count("*").alias("labelled_customers"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )


def _build_examples(
    transactions: DataFrame, customers: DataFrame, country_currencies: DataFrame
) -> DataFrame:
    currency_usage_df = (
        transactions.filter(is_outgoing())
        .filter("customer_id IS NOT NULL AND currency IS NOT NULL")
        .groupBy("customer_id", "currency")
        .agg((-F.count("*")).alias("rarity"))
    )
    with_country_df = totals_with_country(
        keep_first(currency_usage_df, ["customer_id"], ["rarity"]), customers
    )
    known_countries_df = country_currencies.select(
        "country", F.col("country").alias("known_country")
    )
    return lookup_join(with_country_df, known_countries_df, ["country"]).select(
        "customer_id",
        "known_country",
        F.concat(F.lit("pays in "), "currency").alias("poll"),
    )


def _aggregate_votes(examples_df: DataFrame) -> DataFrame:
    """Return each group's total votes and top two countries, which suffice for leave-one-out prediction."""
    votes_df = (
        examples_df.filter(F.col("known_country").isNotNull())
        .select(
            F.explode(F.array("poll", F.lit(_OVERALL))).alias("poll"), "known_country"
        )
        .groupBy("poll", F.col("known_country").alias("country"))
        .agg(F.count("*").alias("votes"))
    )
    rank_window = Window.partitionBy("poll").orderBy(F.desc("votes"), "country")

    def get_candidate(rank: int) -> Column:
        return F.max(F.when(F.col("place") == rank, F.struct("country", "votes")))

    vote_summary = F.struct(
        F.sum("votes").alias("total"),
        get_candidate(1).alias("leader"),
        get_candidate(2).alias("runner_up"),
    )
    ranked_df = votes_df.withColumn("place", F.row_number().over(rank_window))
    return ranked_df.groupBy("poll").agg(vote_summary.alias("result"))


def _winner(vote_summary: Column) -> Column:
    """Return the top country and its vote share, excluding the customer's own vote; null if no votes remain."""
    known_country = F.col("known_country")

    def build_sort_key(candidate: Column) -> Column:
        votes = candidate["votes"] - known_country.eqNullSafe(
            candidate["country"]
        ).cast("int")
        return F.when(
            votes > 0,
            F.struct((-votes).alias("deficit"), candidate["country"].alias("name")),
        )

    best = F.least(
        build_sort_key(vote_summary["leader"]),
        build_sort_key(vote_summary["runner_up"]),
    )
    vote_share = -best["deficit"] / (
        vote_summary["total"] - known_country.isNotNull().cast("int")
    )
    prediction = F.struct(
        best["name"].alias("predicted_country"), vote_share.alias("confidence")
    )
    return F.when(best.isNotNull(), prediction)
