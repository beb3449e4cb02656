"""Derive rates for currencies that have no direct quote against the base currency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.functions.money import BASE_CURRENCY
from fxtally.operators.dedup import keep_first
from fxtally.operators.unions import union_all
from fxtally.workspace import ParquetCheckpointer

_NODE = ["effective_date", "currency"]


def derive_chained_rates(quotes: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Derive daily rates against ``base`` for every currency reachable through a chain of quotes.

    Uses the shortest path, breaking ties lexicographically by currency codes. Runs a breadth-first
    search over all days at once: each iteration joins the frontier to the quotes, until no new
    currencies are reached.
    """
    checkpointer = ParquetCheckpointer(quotes.sparkSession)
    edges = checkpointer.keep(_build_edges(quotes).filter(F.col("neighbour") != base))
    frontier_edges = edges.filter(F.col("currency") == base).withColumns(
        {"route": F.array("currency"), "rate": F.lit(1.0)}
    )
    levels: list[DataFrame] = []
    while True:
        # Edges are bidirectional, so any visited neighbour must be in the last two levels.
        frontier, metrics = checkpointer.keep_measured(
            _expand_frontier(frontier_edges, levels[-2:]), rows=F.count("*")
        )
        levels.append(frontier)
        if not metrics["rows"]:
            break
        frontier_edges = frontier.join(edges, _NODE)
    return union_all(levels).select(
        *_NODE,
        (F.size("route") - 1).alias("link_count"),
        F.array_join("route", ">").alias("route"),
        "rate",
    )


def _build_edges(quotes: DataFrame) -> DataFrame:
    """Build an edge in each direction from the valid quote with the lowest id per currency pair and day."""
    source = F.col("from_currency")
    target = F.col("to_currency")
    valid_quotes = quotes.filter(
        F.col("effective_date").isNotNull() & (source != target) & (F.col("rate") > 0)
    ).withColumns({"low": F.least(source, target), "high": F.greatest(source, target)})

    def make_edge(src, dst, as_quoted: bool):
        return F.struct(
            src.alias("currency"),
            dst.alias("neighbour"),
            F.lit(as_quoted).alias("as_quoted"),
        )

    return keep_first(
        valid_quotes, ["effective_date", "low", "high"], ["exchange_rate_id"]
    ).select(
        "effective_date",
        F.col("rate").cast("double").alias("quote"),
        F.inline(
            F.array(make_edge(source, target, True), make_edge(target, source, False))
        ),
    )


def _expand_frontier(frontier_edges: DataFrame, visited: list[DataFrame]) -> DataFrame:
    rate, quote = F.col("rate"), F.col("quote")
    neighbours = frontier_edges.select(
        "effective_date",
        F.col("neighbour").alias("currency"),
        F.concat("route", F.array("neighbour")).alias("route"),
        F.when(F.col("as_quoted"), rate * quote).otherwise(rate / quote).alias("rate"),
    )
    if visited:
        neighbours = neighbours.join(
            union_all(visited).select(*_NODE), _NODE, "left_anti"
        )
    return keep_first(neighbours, _NODE, ["route"])
