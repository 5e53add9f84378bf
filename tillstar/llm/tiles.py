"""Partition all-pairs comparisons within arbitrarily large groups into tasks of bounded size.

Each group is hash-partitioned into blocks and each pair of blocks forms a *tile*, so any two members are compared
in exactly one task. This is quadratic in the group size. For very large (skewed) groups, a linear pass therefore
first finds the *core*: members so close to the most central member that they need not be compared with each other.
All other pairs are still tiled, so this optimisation never changes the result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.skew import skew_safe_join
from tillstar.session import materialize

# Skew threshold. Up to this group size, tiling is cheaper than the extra scan and jobs needed to find a core.
CROWD = 4096


def build_tiles_and_cores(
    members: DataFrame,
    blocks: Column,
    with_values: Callable[[DataFrame], DataFrame],
    get_core_mask: Callable[[pa.Array], np.ndarray],
    centrality: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return members replicated per ``tile`` with ``side`` and ``value``, and core nodes with their ``centre``.

    ``members`` has ``group``, ``node`` and other small columns. ``blocks`` is an aggregate expression for the number
    of blocks a set of members needs. ``with_values`` adds the large ``value`` column and is applied as late as
    possible. ``get_core_mask`` takes a centre's value followed by one block's values and returns a core membership
    mask. A skewed group's centre is its ``node`` with the highest ``centrality``, which defaults to the total size
    of all skewed groups containing that node.
    """
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"), blocks.alias("blocks")
    )
    groups = materialize(groups.filter("size > 1"))
    skewed_groups = groups.filter(F.col("size") > CROWD)
    small_groups = groups.filter(F.col("size") <= CROWD)
    to_tile = skew_safe_join(members, small_groups, ["group"]).withColumns(
        {"in_core": F.lit(False), "core_blocks": F.lit(0)}
    )
    cores = members.select("group", "node", F.col("node").alias("centre")).limit(0)
    if not skewed_groups.isEmpty():
        skewed_members = materialize(
            skew_safe_join(members, materialize(skewed_groups), ["group"])
        )
        if centrality is None:
            centrality = skewed_members.groupBy("node").agg(
                F.sum("size").alias("centrality")
            )
        cores = materialize(
            _find_cores(
                with_values(_replicate_centres(skewed_members, centrality)),
                get_core_mask,
            )
        )
        to_tile = to_tile.unionByName(_with_block_counts(cores, skewed_members, blocks))
    return _in_tiles(with_values(to_tile)), cores


def should_compare(side_a: np.ndarray, side_b: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs to compare: those on opposite sides, or in a single-block tile (side 0).

    Pairs on the same side of a two-block tile are either compared in another tile or need no comparison.
    """
    return side_a * side_b <= 0


def _hash_to_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(blocks))


def _replicate_centres(skewed_members: DataFrame, centrality: DataFrame) -> DataFrame:
    """Assign each member to a ``block`` and add a copy of its group's centre to every block."""
    most_central = F.max_by(
        F.struct(*skewed_members.columns), F.struct("centrality", "node")
    ).alias("member")
    centres = (
        skewed_members.join(centrality, "node", "left")
        .groupBy("group")
        .agg(most_central)
        .select("member.*")
    )
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    assigned = skewed_members.select(
        "*", _hash_to_block("blocks").alias("block"), F.lit(False).alias("leads")
    )
    return assigned.union(materialize(centres).select("*", all_blocks, F.lit(True)))


def _find_cores(
    blocks: DataFrame, get_core_mask: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    def select_core_members(block: pa.Table) -> pa.Table:
        block = block.sort_by([("leads", "descending")])
        core = (
            block[1:]
            .select(["group", "node"])
            .filter(get_core_mask(block["value"].combine_chunks())[1:])
        )
        return core.append_column("centre", pa.repeat(block["node"][0], len(core)))

    blocks = blocks.select("group", "block", "node", "leads", "value").groupBy(
        "group", "block"
    )
    return blocks.applyInArrow(
        select_core_members, "group long, node long, centre long"
    )


def _with_block_counts(
    cores: DataFrame, skewed_members: DataFrame, blocks: Column
) -> DataFrame:
    """Add each skewed group's non-core ``blocks`` and ``core_blocks`` counts. Drop groups with only core members."""
    in_core = F.col("in_core")
    n_blocks = F.col("needed")
    flagged = skewed_members.join(cores, ["group", "node"], "left").withColumn(
        "in_core", F.col("centre").isNotNull()
    )
    flagged = materialize(flagged.drop("centre", "blocks"))
    subgroups = flagged.groupBy("group", "in_core").agg(blocks.alias("needed"))
    block_counts = subgroups.groupBy("group").agg(
        F.max(F.when(~in_core, n_blocks).otherwise(0)).alias("blocks"),
        F.max(F.when(in_core, n_blocks).otherwise(0)).alias("core_blocks"),
    )
    return skew_safe_join(
        flagged, materialize(block_counts.filter("blocks > 0")), ["group"]
    )


def _in_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to its block's tiles. Core blocks are numbered last and pair only with non-core blocks."""
    in_core = F.col("in_core")
    n_non_core = F.col("blocks")
    other_block = F.col("other")
    block = F.when(in_core, n_non_core + _hash_to_block("core_blocks")).otherwise(
        _hash_to_block("blocks")
    )
    n_tiles = F.when(in_core, n_non_core).otherwise(n_non_core + F.col("core_blocks"))
    paired = members.withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
    tile = F.struct(
        "group",
        F.least(block, other_block).alias("low"),
        F.greatest(block, other_block).alias("high"),
    )
    return paired.withColumns(
        {"tile": tile, "side": F.signum(block - other_block).cast("byte")}
    )
