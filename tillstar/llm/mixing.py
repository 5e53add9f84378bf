"""Mix sources to target weights, interleaved so that any contiguous range of the schedule approximates them.

Each source's documents are shuffled, concatenated for as many epochs as its target needs, and split into
fixed-size token blocks. Slot i of the schedule is assigned to the source whose cumulative weight interval contains
the i-th golden-ratio point; the slots of a source are ranked, and its n-th slot is joined to its n-th block.

Uses only DataFrame functions on ids and sizes. Running totals are computed over balanced range partitions, so
neither a skewed source nor a table of millions of sources ends up in a single task. A token is a run of
characters other than ASCII whitespace. Null and empty texts have size 0 and are never sampled, null is a valid
source, and duplicate rows count as separate documents. Empty input produces an empty mix.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.columns import named, pack_columns, text_or_empty, unpack_columns
from tillstar.operators.ranking import with_running_totals
from tillstar.operators.skew import skew_safe_join
from tillstar.session import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightingStrategy = Callable[[DataFrame], DataFrame]

TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


def weight_by_name(weights: Mapping[str | None, float]) -> WeightingStrategy:
    """Assign weights by source name. Unlisted sources get weight 0."""
    cases = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def weight_round_robin(weights: Sequence[float]) -> WeightingStrategy:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_totals(
            sources, [F.asc_nulls_last("source")], {"rank": F.lit(1)}
        )
        weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            F.lit(list(map(float, weights)))[weight_index].alias("weight"),
        )

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``serial`` is a surrogate key for the input rows, whose own ids may be null or duplicated.

    * ``members``: ``serial``, ``id``, ``source``, ``size``, ``source_size`` and the source's ``target``.
    * ``schedule``: one row per block segment: ``slot``, ``source``, the document's ``serial``, ``id`` and
      ``size``, the zero-based ``epoch``, the segment's ``offset`` in the block, its ``first_token`` in the document
      and its number of ``tokens``.
    """

    members: DataFrame
    schedule: DataFrame
    seed: int

    def usage(self) -> DataFrame:
        """Return ``members`` with each document's tokens ``taken`` across all epochs and its ``first_slot``."""
        doc_usage = self.schedule.groupBy("serial").agg(
            F.sum("tokens").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.members.join(doc_usage, "serial", "left").fillna(0, ["taken"])

    def whole_documents(
        self,
        docs: DataFrame,
        key: str = "doc_id",
        source: str = "source",
        text: str = "text",
    ) -> DataFrame:
        """Apply the plan to the ``docs`` it was built from, emitting a row once per epoch that uses at least half of it.

        Rounding affects only one id per source. Each row's shuffle key determines whether it falls before its
        source's cutoff, so the texts only need to be joined to the per-source cutoffs.
        """
        doc_epochs = self.schedule.groupBy(
            "serial", "source", "id", "epoch", "size"
        ).agg(F.sum("tokens").alias("tokens"))
        position = F.struct(
            "epoch", _shuffle_key(F.col("epoch"), self.seed).alias("draw")
        )
        cutoffs = (
            doc_epochs.filter("2 * tokens >= size")
            .groupBy(F.struct("source").alias("of"))
            .agg(F.max(position).alias("end"))
        )
        join_key = F.struct(named(source).alias("source")).alias("of")
        rows = docs.filter(text_or_empty(text).rlike(TOKEN_PATTERN)).select(
            pack_columns(docs.columns), named(key).alias("id"), join_key
        )
        n_copies = F.col("end.epoch") + (
            _shuffle_key(F.col("end.epoch"), self.seed) <= F.col("end.draw")
        ).cast("int")
        with_cutoffs = skew_safe_join(rows, materialize(cutoffs), ["of"])
        return unpack_columns(
            with_cutoffs.withColumn(
                "time", F.explode(F.array_repeat(F.lit(0), n_copies.cast("int")))
            )
        )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightingStrategy,
    share: float = 1.0,
    max_epochs: float = 1.0,
    block_tokens: int = 2048,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> MixPlan:
    """Plan a mix of ``share`` times the total token count, reading each source at most ``max_epochs`` times.

    A capped source's shortfall is redistributed to the others by weight. Each source meets its target to the nearest
    token, so only its last block may be partial. The same rows and ``seed`` produce the same mix on any cluster.
    """
    if share < 0 or max_epochs < 0 or block_tokens < 1:
        raise ValueError(
            "share and max_epochs cannot be negative, and a block needs a token"
        )
    doc_sizes = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("serial"),
            named(key).alias("id"),
            named(source).alias("source"),
            F.regexp_count(text_or_empty(text), F.lit(TOKEN_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    sources = materialize(
        weight_fn(
            materialize(
                doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            )
        )
    )
    sources = _with_block_layout(
        sources.withColumn(
            "target", _compute_target_tokens(sources, share, max_epochs)
        ),
        block_tokens,
    )

    null_safe_key = F.struct("source")
    members = skew_safe_join(
        doc_sizes.withColumn("of", null_safe_key),
        sources.withColumn("of", null_safe_key).drop("source"),
        ["of"],
    )
    schedule = (
        _build_shuffled_blocks(members, block_tokens, seed)
        .join(_assign_slots(sources), "block")
        .drop("block")
    )
    return MixPlan(
        members.select(*doc_sizes.columns, "source_size", "target"), schedule, seed
    )


def _compute_target_tokens(
    sources: DataFrame, share: float, max_epochs: float
) -> Column:
    """Compute each source's token target by water-filling.

    Increases the tokens per unit of weight until no more sources reach their cap. Each iteration runs one aggregation.
    """
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= tokens_per_weight * weight
        remaining_tokens, uncapped_weight = sources.agg(
            F.sum("source_size") * float(share)
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or remaining_tokens / uncapped_weight <= tokens_per_weight * (1 + 1e-12)
        ):
            return F.least(cap, tokens_per_weight * weight)
        tokens_per_weight = remaining_tokens / uncapped_weight


def _with_block_layout(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Add each source's token ``quota``, number of ``epochs`` and ``blocks``, and global block and token offsets."""
    with_counts = sources.withColumn(
        "quota", F.round("target").cast("long")
    ).withColumns(
        {
            "epochs": F.expr(
                "if(quota > 0, (quota + source_size - 1) div source_size, 0)"
            ),
            "blocks": F.expr(f"(quota + {block_tokens - 1}) div {block_tokens}"),
        }
    )
    n_tokens = F.col("epochs") * F.col("source_size")
    cumulative = with_running_totals(
        with_counts, ["source"], {"end_block": F.col("blocks"), "end_token": n_tokens}
    )
    first_block = F.col("end_block") - F.col("blocks")
    first_token = F.col("end_token") - n_tokens
    return materialize(
        cumulative.select(
            *with_counts.columns,
            first_block.alias("first_block"),
            first_token.alias("origin"),
        )
    )


def _shuffle_key(epoch: Column, seed: int) -> Column:
    return F.xxhash64("id", epoch, F.lit(seed))


def _build_shuffled_blocks(
    members: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Split documents into block segments, reshuffling each epoch. Blocks are numbered source by source."""
    doc_epochs = members.filter((F.col("size") > 0) & (F.col("epochs") > 0)).select(
        *("serial", "id", "source", "size", "quota", "first_block", "origin"),
        F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)).alias("epoch"),
    )
    doc_epochs = doc_epochs.withColumn("draw", _shuffle_key(F.col("epoch"), seed))
    cumulative = with_running_totals(
        doc_epochs,
        ["origin", "epoch", "draw", "id", "size", "serial"],
        {"reach": F.col("size")},
    )
    end_offset = F.col("reach") - F.col("origin")
    spans = cumulative.withColumns(
        {"start": end_offset - F.col("size"), "end": F.least(end_offset, "quota")}
    ).filter("start < end")
    spanned_blocks = F.expr(
        f"explode(sequence(start div {block_tokens}, (end - 1) div {block_tokens}))"
    )
    block_start = F.col("number") * block_tokens
    segment_start = F.greatest("start", block_start)
    return spans.withColumn("number", spanned_blocks).select(
        (F.col("first_block") + F.col("number")).alias("block"),
        *("source", "serial", "id", "size", "epoch"),
        (segment_start - block_start).alias("offset"),
        (segment_start - F.col("start")).alias("first_token"),
        (F.least("end", block_start + block_tokens) - segment_start).alias("tokens"),
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Assign a ``block`` to each ``slot``.

    The points are a permutation of a grid with one position per block, so every source gets exactly as many
    slots as it has blocks. The range join of points to source intervals runs as an equi-join on grid cells.
    """
    n_blocks, n_sources = sources.agg(
        F.coalesce(F.sum("blocks"), F.lit(0)), F.count("*")
    ).first()
    cell_size = (
        n_blocks
        // max(
            n_sources,
            8 * int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        + 1
    )
    point = (
        F.col("slot").cast("decimal(19, 0)")
        * _find_golden_step(n_blocks)
        % max(n_blocks, 1)
    ).cast("long")
    points = (
        sources.sparkSession.range(n_blocks).toDF("slot").withColumn("point", point)
    )
    intervals = sources.filter("blocks > 0").select(
        "first_block",
        "blocks",
        F.expr(
            f"explode(sequence(first_block div {cell_size}, (first_block + blocks - 1) div {cell_size})) AS cell"
        ),
    )
    source_slots = (
        points.withColumn("cell", F.expr(f"point div {cell_size}"))
        .join(intervals, "cell")
        .filter("point >= first_block AND point < first_block + blocks")
    )
    ranked = with_running_totals(
        source_slots.select("first_block", "slot"),
        ["first_block", "slot"],
        {"rank": F.lit(1)},
    )
    return ranked.select("slot", (F.col("rank") - 1).alias("block"))


def _find_golden_step(grid_size: int) -> int:
    """Find the step near ``grid_size`` / golden ratio that is coprime to ``grid_size`` and spreads points most evenly.

    A lattice's discrepancy is bounded by the sum of the partial quotients of ``step / grid_size``.
    """

    def sum_partial_quotients(step: int) -> int:
        total, dividend = 0, grid_size
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total

    ideal_step = round(grid_size * GOLDEN_SECTION)
    steps = range(max(ideal_step - 500, 1), min(ideal_step + 500, grid_size))
    coprime_steps = [step for step in steps if math.gcd(step, grid_size) == 1]
    return min(
        coprime_steps,
        key=lambda step: (sum_partial_quotients(step), abs(step - ideal_step)),
        default=1,
    )
