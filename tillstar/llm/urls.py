"""URL filtering using explicit allow/block rules, with a gradient-boosted tree classifier as the fallback.

The classifier uses only lexical URL features and host suffix statistics. Features, rules and predictions
are all evaluated in the JVM that reads the row.

A null URL or one without ``://`` has an empty host and path and is classified like any other. Each row is
classified independently and kept intact, so duplicates are preserved and empty input gives empty output.
Added columns overwrite existing columns of the same name.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.columns import named, pack_columns, text_or_empty, unpack_columns
from tillstar.operators.skew import skew_safe_join
from tillstar.session import materialize

ALLOW, BLOCK = "allow", "block"
# Pseudo-count that smooths each suffix's block rate toward the global block rate.
SUFFIX_PRIOR = 20
# Words that mark a host as gambling, adult, pharmacy, advertising or abuse.
UNWANTED_HOST_WORDS = (
    *(
        "ads",
        "adserver",
        "adult",
        "bet",
        "bets",
        "betting",
        "casino",
        "escort",
        "malware",
    ),
    *("phishing", "pills", "poker", "porn", "spam", "viagra", "warez", "xxx"),
)


class Rule(NamedTuple):
    """An allow/block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """The fitted classifier, per-suffix statistics and the block rate across all labelled URLs.

    If the labels contain only one class, ``trees`` is None and ``blocked_share`` is used as every URL's risk.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked_share: float


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, lowercasing A-Z."""
    return F.translate(
        F.regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    return F.regexp_extract(url, "://[^/?#]*+([^?#]*)", 1)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    query = F.regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_depth": _count(host, "[^.]+"),
        "path_depth": _count(path, "[^/]+"),
        "digit_ratio": _count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "host_digit_ratio": _count(host, "[0-9]")
        / F.greatest(F.length(host), F.lit(1)),
        "host_hyphens": _count(host, "-"),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": _count(query, "[^&]+"),
        "query_length": F.length(query),
        "escapes": _count(url, "%"),
        "suffix_length": F.length(_extract_suffix(host)),
    }


def entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a string's character distribution, in bits per character."""

    def add_entropy_term(acc: Column, probability: Column) -> Column:
        return acc - probability * F.log2(probability)

    distinct_chars = F.array_remove(F.array_distinct(F.split(text, "")), "")
    probabilities = F.transform(
        distinct_chars,
        lambda char: 1 - F.length(F.replace(text, char)) / F.length(text),
    )
    return F.coalesce(
        F.aggregate(probabilities, F.lit(0.0), add_entropy_term), F.lit(0.0)
    )


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = UNWANTED_HOST_WORDS, url_col: str = "url"
) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: a ``url`` is ``blocked`` if any host token is in ``words``."""
    is_blocked = F.arrays_overlap(
        F.split(extract_host(text_or_empty(url_col)), "[^a-z]+"), F.lit(list(words))
    )
    return pages.select(named(url_col).alias("url"), is_blocked.alias("blocked"))


def fit_url_model(
    labelled_df: DataFrame,
    max_examples: int = 200_000,
    trees: int = 15,
    max_depth: int = 4,
    url_col: str = "url",
    label_col: str = "blocked",
) -> UrlModel:
    """Compute suffix statistics over all labelled URLs and train on at most ``max_examples`` distinct examples.

    Sampling is hash-based, so the model is independent of row order and partitioning. Unlabelled rows are ignored.
    """
    examples = labelled_df.select(
        text_or_empty(url_col).alias("url"),
        named(label_col).cast("boolean").cast("int").alias("label"),
    )
    examples = materialize(examples.dropna().distinct())
    suffix = _extract_suffix(extract_host(F.col("url"))).alias("suffix")
    suffix_stats = materialize(
        examples.groupBy(suffix).agg(
            F.count("*").alias("urls"), F.sum("label").alias("blocked")
        )
    )
    blocked_count, total_count = suffix_stats.agg(
        F.sum("blocked"), F.sum("urls")
    ).first()
    blocked_share = blocked_count / total_count if total_count else 0.0
    model = UrlModel(None, suffix_stats, blocked_share)
    if blocked_share in (0, 1):
        return model

    # Pre-filter so the final sort need not merge every partition's top rows. The sampled hashes are far below the cutoff.
    url_hash = F.xxhash64("url") / 2.0**64 + 0.5
    order_by = [url_hash, "url", "label"]
    candidates = examples.filter(url_hash <= (2 * max_examples + 100) / total_count)
    train_df = _with_features(candidates.orderBy(*order_by).limit(max_examples), model)
    # Training makes many small passes over a bounded sample, so a single partition is fastest and deterministic.
    train_df = materialize(
        train_df.repartition(1)
        .sortWithinPartitions(*order_by)
        .select("features", "label")
    ).coalesce(1)
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=0, checkpointInterval=-1
    )
    return UrlModel(classifier.fit(train_df), suffix_stats, blocked_share)


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    max_risk: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule``, the ``verdict`` and the model's ``risk`` score.

    Block rules win ties on length. If no rule matches, URLs with a risk above ``max_risk`` are blocked.
    """
    df = _with_features(
        pages.select(pack_columns(pages.columns), text_or_empty(url_col).alias("url")),
        model,
    )
    if model.trees:
        df = model.trees.transform(df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        df = df.withColumn("risk", F.lit(model.blocked_share))

    host, path = F.col("host"), F.col("path")
    rule_decisions = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    ]
    model_decision = F.array(
        F.lit(None), F.when(F.col("risk") > max_risk, BLOCK).otherwise(ALLOW)
    )
    decision = F.coalesce(*rule_decisions, model_decision)
    return unpack_columns(
        df,
        host=host,
        path=path,
        rule=decision[0],
        verdict=decision[1],
        risk=F.col("risk"),
    )


def _with_features(df: DataFrame, model: UrlModel) -> DataFrame:
    url = F.col("url")
    parsed_df = df.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    ).withColumn("suffix", _extract_suffix(F.col("host")))
    enriched_df = skew_safe_join(parsed_df, model.suffixes, ["suffix"], "left").fillna(
        0, ["urls", "blocked"]
    )
    features = [
        *lexical_features(url, F.col("host"), F.col("path")).values(),
        F.log1p("urls"),
        (F.col("blocked") + SUFFIX_PRIOR * model.blocked_share)
        / (F.col("urls") + SUFFIX_PRIOR),
    ]
    return enriched_df.withColumn(
        "features",
        array_to_vector(F.array(*[feature.cast("double") for feature in features])),
    )


def _extract_suffix(host: Column) -> Column:
    return F.substring_index(F.substring_index(host, ".", -1), ":", 1)


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))
