"""Pseudonymise PII and secrets with realistic, keyed surrogates.

All mentions of an entity share one surrogate across the corpus, each in its original format, which preserves
coreference. Different entities get different surrogates, and no surrogate equals a real value in the corpus,
except for listed given names, which are permuted among themselves. See `entities` for what is detected.

Uses only DataFrame functions. Texts without mentions are never shuffled, and entities are deduplicated
before they are shuffled, so a hot key, such as one address on a third of all pages, costs no more than any other.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm import entities
from tillstar.llm.columns import pack_columns, text_or_empty, unpack_columns
from tillstar.llm.sieve import BloomFilter
from tillstar.operators.skew import skew_safe_join
from tillstar.session import materialize

# After this many collisions an entity's format is considered exhausted, and each further attempt adds a character.
FORMAT_PRESERVING_ATTEMPTS = 6


def replace_pii(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add their count (``n_entities``) and ``kinds`` in text order.

    The same ``secret`` and entities produce the same surrogates; without the secret, guesses at the originals cannot
    be verified. A hash of the secret appears in the query plan, and the originals remain in the shared directory
    until the application ends, so treat both as being as sensitive as the input.

    Null, empty and PII-free texts are unchanged. Every input row produces one output row, regardless of its other
    columns, and empty input produces empty output. Existing columns with the same names are replaced.
    """
    rows = docs.select(pack_columns(docs.columns), text_or_empty(text).alias("text"))
    has_mentions = F.col("text").rlike(entities.MENTION_PATTERN)
    pattern = entities.build_mention_pattern(F.col("names"))
    with_bare_names = F.when(
        F.size("names") > 0, F.regexp_extract_all("text", pattern, 0)
    )
    pii_rows = materialize(
        rows.filter(has_mentions)
        .withColumn(
            "found", F.regexp_extract_all("text", F.lit(entities.MENTION_PATTERN), 0)
        )
        .withColumn("names", entities.filter_name_mentions(F.col("found")))
        .select(
            F.monotonically_increasing_id().alias("serial"),
            "row",
            "names",
            F.xxhash64("text").alias("text_hash"),
            F.coalesce(with_bare_names, "found").alias("mentions"),
        )
    )
    mentions = pii_rows.select(
        "serial", F.posexplode("mentions").alias("place", "mention")
    )
    mentions = mentions.withColumn("kind", entities.classify_mention(F.col("mention")))
    mentions = materialize(
        mentions.withColumn(
            "entity", entities.normalise_mention(F.col("kind"), F.col("mention"))
        )
    )

    surrogates = assign_surrogates(mentions.select("kind", "entity"), secret)
    formatted = entities.format_surrogate(
        F.col("kind"), F.col("mention"), F.col("surrogate")
    ).alias("written")
    replacements = skew_safe_join(mentions, surrogates, ["kind", "entity"]).groupBy(
        "serial"
    )
    replacements = replacements.agg(
        F.sort_array(F.collect_list(F.struct("place", "kind", formatted))).alias("new")
    )
    segments = F.zip_with(
        F.split(F.col("row")[text], pattern),
        "new.written",
        lambda prefix, surrogate: F.concat_ws("", prefix, surrogate),
    )
    pseudonymised_rows = pii_rows.join(replacements, "serial").select(
        F.col("row")
        .withField("`" + text.replace("`", "``") + "`", F.array_join(segments, ""))
        .alias("row"),
        F.col("new.kind").alias("kinds"),
    )

    # Rerun the regex only on the few texts that the Bloom filter flags as possibly containing PII.
    flagged = BloomFilter(pii_rows.select("text_hash")).flag(rows, F.xxhash64("text"))
    clean_rows = flagged.filter(F.when(F.col("caught"), ~has_mentions).otherwise(True))
    all_rows = pseudonymised_rows.union(
        clean_rows.select("row", F.array().cast("array<string>"))
    )
    return unpack_columns(
        all_rows, n_entities=F.size("kinds").cast("long"), kinds=F.col("kinds")
    )


def assign_surrogates(mentions: DataFrame, secret: str) -> DataFrame:
    """Assign a ``surrogate`` to each distinct (``kind``, ``entity``) pair.

    Each iteration generates a candidate for every pending entity. A candidate is rejected if it collides with a real
    value, an assigned surrogate or the candidate of an entity that sorts earlier, and its entity is retried.
    Each iteration is materialized and processes far fewer entities than the previous one.
    """
    kind, entity = F.col("kind"), F.col("entity")
    distinct_entities = materialize(mentions.select("kind", "entity").distinct())
    assigned = [
        distinct_entities.filter(kind == "given_name").withColumn(
            "surrogate", entities.substitute_given_name(entity, secret)
        )
    ]
    pending = distinct_entities.filter(kind != "given_name")
    for attempt in count():
        candidates = (
            pending.withColumn(
                "seed", _keyed_hash(secret, kind, entity, F.lit(attempt))
            )
            .withColumn(
                "drawn",
                entities.generate_surrogate(
                    kind,
                    entity,
                    F.col("seed"),
                    max(attempt + 1 - FORMAT_PRESERVING_ATTEMPTS, 0),
                ),
            )
            .select(
                "kind",
                "entity",
                entities.with_check_digit(kind, entity, F.col("drawn")).alias(
                    "surrogate"
                ),
            )
        )
        reserved = [
            distinct_entities.select(entity.alias("surrogate")),
            *[df.select("surrogate") for df in assigned],
        ]
        combined = candidates.unionByName(
            reduce(DataFrame.union, reserved), allowMissingColumns=True
        )
        sorted_entities = F.sort_array(
            F.collect_list(F.when(entity.isNotNull(), F.struct(entity, kind)))
        )
        by_surrogate = combined.groupBy("surrogate")
        by_surrogate = by_surrogate.agg(
            sorted_entities.alias("claimants"),
            F.bool_or(entity.isNull()).alias("taken"),
        )
        ranked = by_surrogate.select(
            "surrogate", "taken", F.posexplode("claimants").alias("rank", "claimant")
        )
        is_accepted = (F.col("rank") == 0) & ~F.col("taken")
        results = materialize(
            ranked.select(
                "claimant.kind",
                "claimant.entity",
                "surrogate",
                is_accepted.alias("won"),
            )
        )
        assigned.append(results.filter("won").drop("won"))
        pending = results.filter("NOT won").select("kind", "entity")
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)


def _keyed_hash(secret: str, *parts: Column) -> Column:
    """Compute an HMAC-style nested SHA-256 of ``parts`` with two keys derived from ``secret``."""
    inner_key, outer_key = (
        hashlib.sha256(f"{label}:{secret}".encode()).hexdigest()
        for label in ("inner", "outer")
    )
    return F.sha2(
        F.concat(
            F.lit(outer_key), F.sha2(F.concat_ws("\n", F.lit(inner_key), *parts), 256)
        ),
        256,
    )
