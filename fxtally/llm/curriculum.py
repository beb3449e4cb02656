"""Source mixing with a time-varying curriculum, using only DataFrame operations.

A source's schedule defines its weight at evenly spaced points in training (knots), with linear
interpolation between them. The area under the schedule determines the source's share of the word
budget, and the area up to a given time is its cumulative demand in words. Inverting that demand gives
each document's scheduled time. Its position is the cumulative demand of all sources at that time.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtally.llm.columns import (
    first_words,
    keyed_rows,
    row_key,
    text_or_empty,
    word_count,
)
from fxtally.llm.prefix_sums import shuffle_partitions, with_exclusive_prefix_sum
from fxtally.operators.lookup import join_group_members
from fxtally.workspace import ParquetCheckpointer, materialize

Schedule = Sequence[float]
Schedules = Mapping[str | None, Schedule] | Sequence[Schedule]


@dataclass(frozen=True)
class Curriculum:
    """A corpus and its sampling ``plan``, which has one row per document in ``docs``.

    The plan's columns are ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target`` (the
    source's word target), ``taken`` (words sampled, including repeats) and ``draws``, which holds the
    ``epoch``, number of ``words`` sampled and training ``position`` for each use of the document.
    """

    docs: DataFrame
    plan: DataFrame
    has_repeated_rows: bool

    def in_training_order(self, with_position: bool = False) -> DataFrame:
        """Return one row of ``docs`` per draw, range-sorted by position. Partial draws have truncated text."""
        keyed_docs = keyed_rows(self.docs, row_key("source"))
        if self.has_repeated_rows:
            keyed_docs = keyed_docs.dropDuplicates(["key"])
        sampled_docs = keyed_docs.join(
            self.plan.filter("taken > 0").select("key", "size", "draws"), "key"
        )
        draws = sampled_docs.select("key", "size", "row", F.inline("draws"))
        is_truncated = F.col("words") < F.col("size")
        text = first_words(F.col("row.text"), F.col("words"))
        row = F.col("row").withField(
            "text", F.when(is_truncated, text).otherwise(F.col("row.text"))
        )
        if "n_chars" in self.docs.columns:
            row = row.withField(
                "n_chars",
                F.when(is_truncated, F.length(text)).otherwise(F.col("row.n_chars")),
            )
        if with_position:
            row = row.withField("position", F.col("position"))
        return (
            draws.withColumn("row", row)
            .orderBy("position", "key", "epoch")
            .select("row.*")
        )


def plan_curriculum(
    docs: DataFrame,
    schedules: Schedules,
    budget: float = 1.0,
    max_epochs: int = 1,
    whole_documents: bool = True,
    seed: int = 0,
) -> Curriculum:
    """Sample ``budget`` times the corpus word count from ``docs`` and assign each draw a training position.

    ``schedules`` is either a mapping from source to schedule, which excludes unlisted sources, or a list
    assigned round-robin to the sources in code point order, nulls last. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the others by weight. Documents are
    shuffled within each source using ``seed``. A document that crosses its source's target is included if
    at least half of it fits, or truncated at the target if ``whole_documents`` is false. The result is
    deterministic regardless of input partitioning.

    Null sources and ids are treated as regular values. Texts without words have size 0 and are never
    sampled; very long texts get no special handling. Rows are deduplicated on id, source and text.
    Ties in position are broken by id. Empty input produces an empty plan.
    """
    weight_lists = list(
        schedules.values() if isinstance(schedules, Mapping) else schedules
    )
    if (
        len({len(w) for w in weight_lists}) != 1
        or len(weight_lists[0]) < 2
        or min(map(min, weight_lists)) < 0
    ):
        raise ValueError(
            "schedules need the same number of weights, at least two, and none below zero"
        )
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "the budget may not be negative, and max_epochs must be at least 1"
        )

    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias(
        "origin"
    )
    word_counts = docs.select(
        row_key("source"), source_key, word_count(text_or_empty()).alias("size")
    )
    with ParquetCheckpointer(docs.sparkSession) as checkpointer:
        doc_sizes, metrics = checkpointer.keep_measured(
            word_counts.groupBy("key", "origin", "size").count(),
            copies=F.max("count"),
            words=F.sum("size"),
        )
        totals = doc_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("rows")
        )
        weighted_sources = checkpointer.keep(
            _with_schedule(totals, schedules, checkpointer)
        )
        sources = _with_target_words(
            weighted_sources, budget * (metrics["words"] or 0), max_epochs
        )
        joined = join_group_members(
            sources,
            _with_shuffled_offsets(doc_sizes.drop("count"), seed),
            ["origin"],
            "rows",
        )
        allocations = [
            _allocate_epoch_words(epoch, whole_documents) for epoch in range(max_epochs)
        ]
        sampled = sum(
            F.greatest(num_words, F.lit(0)) for _, num_words in allocations
        ).alias("taken")
        draws = _build_draws(
            allocations,
            _total_demand(sources, len(weight_lists[0])),
            len(weight_lists[0]),
        ).alias("draws")
        plan = joined.select(
            "key",
            "key.doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            draws,
            sampled,
        )
        return Curriculum(docs, materialize(plan), (metrics["copies"] or 0) > 1)


def _build_schedule_curve(weights: Schedule) -> Column:
    """Build a struct of the schedule's weights and its cumulative area at each unit-spaced knot."""
    areas = accumulate(
        ((left + right) / 2 for left, right in pairwise(weights)), initial=0.0
    )
    return F.struct(
        F.lit(list(map(float, weights))).alias("weights"),
        F.lit(list(areas)).alias("areas"),
    )


def _with_schedule(
    sources: DataFrame, schedules: Schedules, checkpointer: ParquetCheckpointer
) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(schedules, Mapping):
        zero_schedule = [0.0] * len(next(iter(schedules.values())))
        source_keys = F.array(
            *(
                F.struct(F.lit(name).cast("string").alias("source"))
                for name in schedules
            )
        )
        curves = F.array(
            *map(_build_schedule_curve, [zero_schedule, *schedules.values()])
        )
        return sources.withColumn(
            "curve", curves[F.array_position(source_keys, F.col("origin"))]
        )
    partitioned = sources.repartitionByRange(source.asc_nulls_last())
    blocks = checkpointer.keep(
        partitioned.withColumns({"block": F.spark_partition_id(), "one": F.lit(1)})
    )
    ranked = with_exclusive_prefix_sum(
        blocks, "one", [], [source.asc_nulls_last()], "rank"
    )
    curve = F.array(*map(_build_schedule_curve, schedules))[
        F.col("rank") % len(schedules)
    ]
    return ranked.select(*sources.columns, curve.alias("curve"))


def _with_target_words(
    sources: DataFrame, word_budget: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the rest."""
    weight = F.element_at("curve.areas", -1)
    cap = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = cap < weight * level
        allocated, active_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_level = (
            (word_budget - (allocated or 0)) / active_weight if active_weight else level
        )
        if next_level <= level * (1 + 1e-14):
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * level)
            )
        level = next_level


def _total_demand(sources: DataFrame, num_knots: int) -> Column:
    """Return the combined schedule of all sources, scaled so that its area is measured in words."""
    scale = F.try_divide("target", F.element_at("curve.areas", -1))
    rates = sources.agg(
        *(F.sum(scale * F.col("curve.weights")[knot]) for knot in range(num_knots))
    ).first()
    # Round to whole words so that floating-point summation order does not affect the result.
    return _build_schedule_curve([round(rate or 0) for rate in rates])


def _with_shuffled_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``before``, the total word count of the same source's preceding documents in shuffled order."""
    block_bits = (4 * shuffle_partitions(doc_sizes.sparkSession)).bit_length()
    hashed = doc_sizes.withColumn("lot", F.xxhash64(F.lit(seed), "key"))
    blocks = hashed.withColumn("block", F.shiftright("lot", 64 - block_bits))
    return with_exclusive_prefix_sum(
        blocks, "size", ["origin"], ["lot", "key"], "before"
    )


def _allocate_epoch_words(epoch: int, whole_documents: bool) -> tuple[Column, Column]:
    """Return a document's cumulative word offset in its source and the words allocated in ``epoch``, if any."""
    size = F.col("size")
    start = epoch * F.col("source_size") + F.col("before")
    num_words = F.least(size, F.round("target").cast("long") - start)
    return start, (
        F.when(2 * num_words >= size, size).otherwise(0)
        if whole_documents
        else num_words
    )


def _build_draws(
    allocations: list[tuple[Column, Column]], total_curve: Column, num_knots: int
) -> Column:
    """Build the ``draws`` array. Epochs and knots are unrolled because Spark has no codegen for lambdas."""

    def build_draw(epoch: int, start: Column, num_words: Column) -> Column:
        quantile = F.least(F.try_divide(start + num_words / 2, "target"), F.lit(1.0))
        position = _cumulative_demand(
            total_curve, *_inverse_cdf(F.col("curve"), num_knots, quantile)
        )
        return F.struct(
            F.lit(epoch).alias("epoch"),
            num_words.alias("words"),
            position.alias("position"),
        )

    num_epochs = sum((num_words > 0).cast("int") for _, num_words in allocations)
    return F.slice(
        F.array(
            *(build_draw(epoch, *alloc) for epoch, alloc in enumerate(allocations))
        ),
        1,
        num_epochs,
    )


def _inverse_cdf(
    curve: Column, num_knots: int, quantile: Column
) -> tuple[Column, Column]:
    """Return the segment index and offset within it at which the schedule reaches ``quantile`` of its area."""
    areas, weights = curve["areas"], curve["weights"]
    target_area = quantile * areas[num_knots - 1]
    segment = sum(
        ((areas[knot] < target_area).cast("int") for knot in range(1, num_knots - 1)),
        F.lit(0),
    )
    remaining_area = target_area - areas[segment]
    weight = weights[segment]
    # Solve weight * x + slope * x^2 / 2 = remaining_area in a form that is also valid for zero slope.
    discriminant = (
        weight * weight + 2 * (weights[segment + 1] - weight) * remaining_area
    )
    return segment, F.coalesce(
        F.try_divide(2 * remaining_area, weight + F.sqrt(F.abs(discriminant))),
        F.lit(0.0),
    )


def _cumulative_demand(curve: Column, segment: Column, offset: Column) -> Column:
    weight = curve["weights"][segment]
    next_weight = curve["weights"][segment + 1]
    return curve["areas"][segment] + offset * (
        weight + (next_weight - weight) * offset / 2
    )
