"""Exact frequent itemset mining for skewed data, where a few baskets may contain a large fraction of all items."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.ranking import top_n_per_group
from tillstar.operators.skew import KeyProfile, skew_safe_join, repartition_if_small
from tillstar.session import materialize

# Pairs are enumerated directly only for baskets up to this size. Larger baskets use candidate generation.
MAX_SMALL_BASKET_SIZE = 256


@dataclass(frozen=True)
class Baskets:
    """Distinct (basket, item) ``members``, per-item ``support``, the basket count and the largest basket size."""

    members: DataFrame
    support: DataFrame
    count: int
    largest: int

    @classmethod
    def of(cls, df: DataFrame, basket_col: str, item_col: str) -> Baskets:
        members = materialize(
            df.select(F.col(basket_col).alias("basket"), F.col(item_col).alias("item"))
            .dropna()
            .distinct()
        )
        basket_count, max_basket_size = (
            members.groupBy("basket").count().agg(F.count("*"), F.max("count")).first()
        )
        support = materialize(
            members.groupBy("item").agg(F.count("*").alias("support"))
        )
        return cls(members, support, basket_count, max_basket_size or 0)


def item_columns(size: int) -> list[str]:
    return [f"item_{position}" for position in range(1, size + 1)]


def with_support(pairs: DataFrame, support: DataFrame) -> DataFrame:
    """Add ``support_1`` and ``support_2``, keeping only pairs with both items in ``support``."""
    profile = KeyProfile(pairs, expected=[["item_1"], ["item_2"]])
    for position, item_col in enumerate(item_columns(2), 1):
        pairs = skew_safe_join(
            pairs,
            support.toDF(item_col, f"support_{position}"),
            [item_col],
            profile=profile,
        )
    return pairs


def frequent_pairs(
    baskets: Baskets, min_baskets: int, listed_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return pairs ``item_1`` < ``item_2`` that co-occur in at least ``min_baskets``, with the count as ``baskets``.

    The result is materialized so that downstream joins can detect hot keys without recomputing the pairs.
    """
    frequent_items = baskets.support.filter(F.col("support") >= min_baskets).select(
        "item"
    )
    members = skew_safe_join(baskets.members, frequent_items, ["item"], "left_semi")
    if baskets.largest <= listed_size:
        return materialize(
            _count_small_basket_pairs(members).filter(F.col("baskets") >= min_baskets)
        )

    profile = KeyProfile(baskets.members)
    large_baskets = materialize(
        members.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > listed_size)
    )
    large_members = materialize(
        skew_safe_join(members, large_baskets, ["basket"], profile=profile)
    )
    small_members = skew_safe_join(
        members, large_baskets.select("basket"), ["basket"], "left_anti", profile
    )
    pair_cols = item_columns(2)

    def sum_pair_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*pair_cols).agg(F.sum("baskets").alias("baskets"))

    large_candidates = _find_large_basket_candidates(
        large_members, min_baskets, listed_size
    ).withColumn("baskets", F.lit(0))
    candidates = materialize(
        sum_pair_counts(
            _count_small_basket_pairs(small_members).union(large_candidates)
        )
    )
    candidate_support = with_support(
        candidates, materialize(large_members.groupBy("item").count())
    )
    viable_pairs = _order_items_by_support(
        candidate_support.filter(
            F.col("baskets") + F.least("support_1", "support_2") >= min_baskets
        )
    )
    large_counts = _count_support(large_members, materialize(viable_pairs), 2).select(
        F.least(*pair_cols), F.greatest(*pair_cols), "baskets"
    )
    return materialize(
        sum_pair_counts(candidates.union(large_counts)).filter(
            F.col("baskets") >= min_baskets
        )
    )


def frequent_itemsets(
    baskets: Baskets,
    min_baskets: int,
    max_size: int,
    listed_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return sorted arrays of 2 to ``max_size`` ``items`` that occur in at least ``min_baskets``, with their counts.

    Itemsets are generated level by level as in Apriori (Agrawal and Srikant, 1994). Only candidates whose subsets
    are all frequent are counted, which avoids enumerating every subset of a basket.
    """
    pairs = materialize(
        _order_items_by_support(
            with_support(
                frequent_pairs(baskets, min_baskets, listed_size), baskets.support
            )
        )
    )
    itemsets = pairs
    result = _to_item_arrays(pairs, 2)
    for size in range(3, max_size + 1):
        candidates = materialize(_generate_candidates(itemsets, pairs, size))
        if candidates.isEmpty():
            break
        itemsets = materialize(
            _count_support(baskets.members, candidates, size).filter(
                F.col("baskets") >= min_baskets
            )
        )
        result = result.union(_to_item_arrays(itemsets, size))
    return result


def _count_small_basket_pairs(members: DataFrame) -> DataFrame:
    """Count item pairs by direct enumeration. Assumes that all baskets are small."""
    basket_items = (
        repartition_if_small(members, "basket")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    exploded_df = basket_items.select(
        "items", F.posexplode("items").alias("place", "item_1")
    )
    subsequent_items = F.slice("items", F.col("place") + 2, F.size("items"))
    pairs = exploded_df.select("item_1", F.explode(subsequent_items).alias("item_2"))
    return pairs.groupBy("item_1", "item_2").agg(F.count("*").alias("baskets"))


def _find_large_basket_candidates(
    members: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    """Return a superset of the pairs that reach ``min_baskets`` in large baskets alone.

    Uses prefix filtering: besides its smallest basket, such a pair shares at least ``min_baskets - 1`` larger ones,
    so each item can skip that many of its largest baskets. A few huge baskets therefore produce no pairs. The
    remaining items are hashed into blocks so that no single task generates all the pairs of a basket.
    """
    skipped_members = top_n_per_group(
        members, ["item"], [F.desc("size"), "basket"], min_baskets - 1
    )
    remaining_members = members.join(
        skipped_members.select("basket", "item"), ["basket", "item"], "left_anti"
    )
    num_blocks = F.ceil(F.col("size") / block_size)
    salted_df = remaining_members.select(
        "basket",
        F.pmod(F.xxhash64("item"), num_blocks).alias("block"),
        F.col("item").alias("item_1"),
    )
    replicated_df = remaining_members.select(
        "basket",
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
        F.col("item").alias("item_2"),
    )
    pairs = salted_df.join(replicated_df, ["basket", "block"])
    return pairs.filter(F.col("item_1") < F.col("item_2")).select("item_1", "item_2")


def _order_items_by_support(pairs: DataFrame) -> DataFrame:
    """Put the rarer item of each pair first. Support counting starts from the first item, so this is cheapest."""
    is_ordered = F.col("support_1") <= F.col("support_2")
    return pairs.select(
        F.when(is_ordered, F.col("item_1")).otherwise(F.col("item_2")).alias("item_1"),
        F.when(is_ordered, F.col("item_2")).otherwise(F.col("item_1")).alias("item_2"),
        "baskets",
    )


def _generate_candidates(itemsets: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """Generate candidates of ``size`` items whose subsets of ``size - 1`` items are all in ``itemsets``."""
    item_cols = item_columns(size)
    frequent_subsets = itemsets.select(*item_cols[:-1])
    candidates = skew_safe_join(
        frequent_subsets,
        pairs.select("item_1", "item_2").toDF(*item_cols[-2:]),
        [item_cols[-2]],
    )
    for subset in list(combinations(item_cols, size - 1))[1:]:
        candidates = candidates.join(
            frequent_subsets.toDF(*subset), list(subset), "left_semi"
        )
    return candidates.select(*item_cols)


def _count_support(members: DataFrame, itemsets: DataFrame, size: int) -> DataFrame:
    """Count the baskets containing each itemset by matching its first item, then filtering on each further item."""
    matches = members.select("basket", F.col("item").alias("item_1"))
    for length in range(2, size + 1):
        *prefix_cols, next_col = item_columns(length)
        candidates = skew_safe_join(
            matches, itemsets.select(*prefix_cols, next_col).distinct(), prefix_cols
        )
        matches = candidates.join(
            members.select("basket", F.col("item").alias(next_col)),
            ["basket", next_col],
            "left_semi",
        )
    return matches.groupBy(*item_columns(size)).agg(F.count("*").alias("baskets"))


def _to_item_arrays(itemsets: DataFrame, size: int) -> DataFrame:
    return itemsets.select(
        F.sort_array(F.array(*item_columns(size))).alias("items"), "baskets"
    )
