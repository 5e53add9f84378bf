"""Recommend popular SKUs to each customer, boosting the SKU clusters they already buy from.

Clusters are communities in the customer-SKU graph, detected by label propagation on bipartite modularity
(Barber and Clark, 2009). Every iteration uses all purchases but never generates purchase pairs, so the cost is
linear in the number of purchases regardless of the length of any customer's history. Each iteration shuffles
every purchase twice, as two integers.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import divide_truncated
from tillstar.operators.ranking import top_n_per_group, with_running_totals
from tillstar.operators.skew import (
    KeyProfile,
    count_rows_by_key,
    repartition_by_keys,
    deduplicate_and_join,
    joined_repeatedly,
    skew_safe_join,
    estimate_sort_partitions,
    with_group_totals,
)
from tillstar.plans.mart.orders import filter_positive_total
from tillstar.session import materialize, release_materialized

PASSES = 6
# Modularity resolution. A customer's purchases in a cluster count only above this multiple of the number expected
# from the cluster's popularity, which keeps clusters small.
RESOLUTION = 2
# Bias toward the larger cluster when a customer's options are nearly tied, which encourages clusters to merge.
LEAN = 0.05
# Penalty on a cluster's votes for a SKU, in standard deviations. Stops best sellers' clusters absorbing every SKU.
CAUTION = 10
# Weight of a customer's cluster affinity relative to global popularity.
LOYALTY = 0.5
# Number of SKUs stored per row of a popularity ranking.
_PAGE = 32
# Sentinel label for the global ranking, never assigned to a cluster.
_SHOP = 0
# Extra entries in a ranking's head beyond the top N, since a customer may have already bought some of its SKUs.
_SPARE = 2
# Approximate memory use of a row holding part of a ranking, relative to a plain row.
_LIST_WEIGHT = 3


def recommend_skus(lines: DataFrame, before: date, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` unpurchased SKUs for each customer with a purchase prior to ``before``.

    A SKU's ``score`` is its share of all purchases, boosted by the customer's relative affinity for its cluster.
    The result is the exact top N by that score. A customer gets fewer only if they have bought nearly every SKU.
    """
    paid_lines = filter_positive_total(lines, "customer_id", "sku_id").filter(
        F.col("order_date") < F.lit(before)
    )
    paid_lines = paid_lines.select("customer_id", "sku_id")
    customers = _index_ids(paid_lines.select("customer_id"), "customer")
    # These indices break ties between clusters. Order by hash to avoid favouring any particular id pattern.
    catalog = _index_ids(paid_lines.select("sku_id"), "sku", F.xxhash64("sku_id"))
    profile = KeyProfile(paid_lines, expected=[["customer_id"], ["sku_id"]])
    paid_lines = deduplicate_and_join(
        paid_lines, customers, ["customer_id"], profile
    ).drop("customer_id")
    paid_lines = skew_safe_join(
        paid_lines,
        catalog,
        ["sku_id"],
        profile=profile,
        tasks=profile.tasks(["sku_id"]),
    )
    purchases = materialize(paid_lines.select("customer", "sku"))
    total = max(purchases.count(), 1)
    label_base = catalog.count() + 1

    with joined_repeatedly(purchases, ["sku"]) as join_on_sku:
        skus = _rank_skus(
            materialize(
                cluster_skus(purchases, join_on_sku, total, label_base).join(
                    catalog, "sku"
                )
            )
        )
        candidates = materialize(
            _prune_candidates(
                _find_candidate_positions(join_on_sku, skus, total, label_base, top_n),
                total,
                top_n,
            )
        )
    tasks = estimate_sort_partitions(candidates, candidates.count() * _LIST_WEIGHT)
    return _select_top_recommendations(
        repartition_by_keys(_looked_up(candidates, skus, tasks), ["customer"], tasks),
        customers,
        total,
        top_n,
    )


def cluster_skus(
    purchases: DataFrame,
    join_on_sku: Callable[[DataFrame], DataFrame],
    total: int,
    label_base: int,
) -> DataFrame:
    """Cluster SKUs by label propagation, returning each ``sku`` with its ``buyers`` count and cluster ``label``.

    Every SKU starts in its own cluster. Each iteration assigns every customer to the cluster that best explains
    their purchases, then moves every SKU to the cluster with the most votes from its buyers, adjusted for chance.

    ``purchases`` holds ``total`` (``customer``, ``sku``) pairs, with SKU indices in ``[1, label_base)``. A label is
    encoded as the cluster's purchase count times ``label_base``, plus the index of its seed SKU. ``join_on_sku``
    joins the purchases to a table of SKUs.
    """
    skus = purchases.groupBy("sku").agg(F.count("*").alias("buyers"))
    skus = materialize(
        skus.withColumn("label", F.col("buyers") * label_base + F.col("sku"))
    )
    profile = KeyProfile(purchases, expected=[["customer"], ["sku"]])
    cluster_id = F.col("label") % label_base
    share = _cluster_share(total, label_base)

    def best_label(gain: Column) -> Column:
        return F.max_by(
            "label", F.struct(gain.alias("gain"), cluster_id.alias("group"))
        )

    with joined_repeatedly(purchases, ["customer"]) as join_on_customer:
        for _ in range(PASSES):
            label_counts = count_rows_by_key(
                join_on_sku(skus).select("customer", "label"), ["customer"], profile
            )
            label_counts = label_counts.withColumn(
                "owned", F.sum("count").over(Window.partitionBy("customer"))
            )
            gain = (
                F.col("count")
                - RESOLUTION * F.col("owned") * share
                + LEAN * F.ln(share)
            )
            # Customers with a single purchase provide no co-purchase signal.
            customer_labels = materialize(
                label_counts.filter("owned > 1")
                .groupBy("customer")
                .agg(best_label(gain).alias("label"))
            )
            votes = count_rows_by_key(
                join_on_customer(customer_labels).select("sku", "label"),
                ["sku"],
                profile,
            )
            sku_votes = skus.withColumnRenamed("label", "present").join(
                votes, "sku", "left"
            )
            new_label = F.coalesce(
                best_label(F.col("count") - CAUTION * F.sqrt(F.col("buyers") * share)),
                "present",
            )
            assignments = sku_votes.groupBy("sku", "buyers", "present").agg(
                (new_label % label_base).alias("group")
            )
            assignments = materialize(assignments.drop("present"))
            with_sizes = with_group_totals(
                assignments, ["group"], {"size": F.sum("buyers")}
            )
            relabelled = with_sizes.select(
                "sku",
                "buyers",
                (F.col("size") * label_base + F.col("group")).alias("label"),
            )
            previous_skus, skus = skus, materialize(relabelled)
            release_materialized(previous_skus, customer_labels, assignments)
    return skus


def _index_ids(ids: DataFrame, name: str, *order_by: Column) -> DataFrame:
    """Deduplicate ``ids`` and add a 1-based index in the column ``name``."""
    indexed = with_running_totals(
        ids.distinct(), [*order_by, *ids.columns], {name: F.lit(1)}
    )
    return materialize(indexed.select(*ids.columns, name))


def _cluster_share(total: int, label_base: int) -> Column:
    return divide_truncated(F.col("label"), F.lit(label_base)) / total


def _rank_skus(skus: DataFrame) -> DataFrame:
    """Add each SKU's 1-based popularity rank, both globally (``rank``) and within its cluster (``place``)."""
    popularity_order = [F.desc("buyers"), "sku_id"]
    ranked = with_running_totals(skus, popularity_order, {"rank": F.lit(1)})
    ranked = materialize(
        with_running_totals(ranked, ["label", "rank"], {"place": F.lit(1)})
    )
    ranked = with_group_totals(ranked, ["label"], {"top": F.min("place")})
    cluster_rank = F.col("place") - F.col("top") + 1
    return materialize(
        ranked.select(
            *skus.columns,
            F.col("rank").cast("int"),
            cluster_rank.cast("int").alias("place"),
        )
    )


def _explode_rankings(ranked: DataFrame, *kept: str) -> DataFrame:
    """Explode each row into two, with the SKU's ``label`` and ``place`` in its cluster and global rankings."""
    global_entry = F.struct(
        F.lit(_SHOP).cast("long").alias("label"), F.col("rank").alias("place")
    )
    return ranked.select(
        *kept, F.inline(F.array(F.struct("label", "place"), global_entry))
    )


def _score(buyers: Column, total: int) -> Column:
    return buyers / total * F.col("boost")


def _find_candidate_positions(
    join_on_sku: Callable[[DataFrame], DataFrame],
    skus: DataFrame,
    total: int,
    label_base: int,
    top_n: int,
) -> DataFrame:
    """Return the first ``top_n`` unpurchased positions (``free``) per customer and ranking.

    Each row also has the score multiplier (``boost``) and the buyer counts of the ranking's top SKUs (``head``).
    Scores increase with popularity within a cluster, and likewise outside all of a customer's clusters, so only
    the first unpurchased positions of each ranking need to be considered.
    """
    head = F.sort_array(F.collect_list(F.col("buyers").cast("int")), asc=False).alias(
        "head"
    )
    cluster_heads = (
        skus.filter(F.col("place") <= top_n + _SPARE).groupBy("label").agg(head)
    )
    global_head = F.lit(
        skus.filter(F.col("rank") <= top_n + _SPARE).agg(head).first()[0]
    ).cast("array<int>")
    purchases = join_on_sku(
        skew_safe_join(
            skus.select("sku", "label", "place", "rank"), cluster_heads, ["label"]
        )
    ).drop("sku")
    exploded = _explode_rankings(
        repartition_by_keys(
            purchases,
            ["customer"],
            estimate_sort_partitions(purchases, total * _LIST_WEIGHT),
        ),
        "customer",
        "head",
    )
    rankings = exploded.groupBy("customer", "label").agg(
        F.collect_list("place").alias("taken"), F.first("head").alias("head")
    )
    num_purchased = F.size("taken")
    is_global = F.col("label") == _SHOP
    customer_total = F.max(num_purchased).over(Window.partitionBy("customer"))
    return rankings.select(
        "customer",
        "label",
        F.when(is_global, 1.0)
        .otherwise(
            1
            + LOYALTY
            * num_purchased
            / customer_total
            / _cluster_share(total, label_base)
        )
        .alias("boost"),
        F.slice(
            F.array_except(F.sequence(F.lit(1), num_purchased + top_n), "taken"),
            1,
            top_n,
        ).alias("free"),
        F.when(is_global, global_head).otherwise(F.col("head")).alias("head"),
    )


def _prune_candidates(candidates: DataFrame, total: int, top_n: int) -> DataFrame:
    """Drop the positions from `_find_candidate_positions` that cannot reach the customer's ``top_n``.

    Clusters are disjoint, so the Nth best score in the heads of a customer's clusters is a lower bound for every
    recommendation. A position beyond a head scores no higher than the head's last entry, and is kept if that
    upper bound meets the threshold.
    """
    head_size = F.size("head")
    customer_window = Window.partitionBy("customer")

    def score_upper_bound(position: Column) -> Column:
        return _score(F.element_at("head", F.least(position, head_size)), total)

    def can_reach_top_n(position: Column) -> Column:
        return ((position <= head_size) | (head_size == top_n + _SPARE)) & (
            score_upper_bound(position) >= F.col("bar")
        )

    head_positions = F.filter(
        "free", lambda position: (F.col("label") != _SHOP) & (position <= head_size)
    )
    candidates = candidates.withColumn(
        "scores", F.transform(head_positions, score_upper_bound)
    )
    candidates = candidates.withColumn(
        "leads",
        F.row_number().over(customer_window.orderBy(F.get("scores", 0).desc()))
        <= top_n,
    )
    scores = F.flatten(
        F.collect_list(F.when(F.col("leads"), F.col("scores"))).over(customer_window)
    )
    candidates = candidates.withColumn(
        "bar", F.coalesce(F.get(F.sort_array(scores, asc=False), top_n - 1), F.lit(0.0))
    )
    # The explode prevents Spark from re-evaluating the threshold for every position.
    candidates = candidates.withColumn("bar", F.explode(F.array("bar")))
    candidates = candidates.select(
        "customer", "label", "boost", F.filter("free", can_reach_top_n).alias("free")
    )
    return candidates.filter(F.size("free") > 0)


def _looked_up(candidates: DataFrame, skus: DataFrame, tasks: int | None) -> DataFrame:
    """Resolve each row's ``free`` positions to ``sku_ids`` and ``buyers`` in rank order, one row per page."""

    def page_index(position: Column) -> Column:
        return divide_truncated(position - 1, F.lit(_PAGE))

    grouped = _explode_rankings(skus, "sku_id", "buyers").groupBy(
        "label", page_index(F.col("place")).alias("page")
    )
    pages = grouped.agg(
        F.sort_array(F.collect_list(F.struct("place", "sku_id", "buyers"))).alias(
            "entries"
        )
    )
    candidate_pages = candidates.withColumn(
        "page", F.explode(F.array_distinct(F.transform("free", page_index)))
    )
    entries = F.transform(
        "free",
        lambda position: F.get(
            "entries", (position - 1 - F.col("page") * _PAGE).cast("int")
        ),
    )
    joined = skew_safe_join(
        candidate_pages, materialize(pages), ["label", "page"], tasks=tasks
    )
    joined = joined.withColumn("found", F.array_compact(entries))
    return joined.select(
        "customer", "boost", F.col("found.sku_id").alias("sku_ids"), "found.buyers"
    )


def _select_top_recommendations(
    candidates: DataFrame, customers: DataFrame, total: int, top_n: int
) -> DataFrame:
    """Merge each customer's rows from `_looked_up` into their ``top_n`` recommendations."""

    def build_entry(buyers: Column, sku_id: Column) -> Column:
        return F.struct((-_score(buyers, total)).alias("cost"), sku_id.alias("sku_id"))

    # A SKU appears at most twice (cluster and global rankings), so this many rows or entries cover the top N SKUs.
    limit = 2 * top_n
    score_order = [_score(F.get("buyers", 0), total).desc(), F.get("sku_ids", 0)]
    top_candidates = top_n_per_group(candidates, ["customer"], score_order, limit)
    entries = F.sort_array(
        F.flatten(F.collect_list(F.zip_with("buyers", "sku_ids", build_entry)))
    )
    merged = (
        top_candidates.groupBy("customer")
        .agg(F.slice(entries, 1, limit).alias("offers"))
        .join(customers, "customer")
    )
    top_skus = merged.select(
        "*",
        F.posexplode(F.slice(F.array_distinct("offers.sku_id"), 1, top_n)).alias(
            "at", "sku_id"
        ),
    )
    negated_score = F.element_at(
        "offers.cost", F.array_position("offers.sku_id", F.col("sku_id")).cast("int")
    )
    return top_skus.select(
        "customer_id",
        (F.col("at") + 1).alias("position"),
        "sku_id",
        (-negated_score).alias("score"),
    )
