"""String expressions for captions and IDs, supporting both Latin and Thai text."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def lower(text: Column) -> Column:
    """Lowercase text using Unicode rules. Spark's faster ``lower`` depends on the system locale for non-ASCII text."""
    unicode_lower = F.lower(F.collate(text, "UNICODE")).cast("string")
    return F.when(is_ascii(text), F.lower(text)).otherwise(unicode_lower)


def strip_accents(text: Column) -> Column:
    """Remove Latin accents but keep Thai marks. Uses a pandas UDF because Spark lacks Unicode decomposition."""

    @F.pandas_udf("string")
    def strip_accents_udf(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD").str.replace("[\u0300-\u036f]", "", regex=True)

    return strip_accents_udf(text)


def case_blind(text: Column) -> Column:
    """Normalize text like a case- and accent-insensitive collation. Only non-ASCII text is sent to the UDF."""
    return lower(F.coalesce(strip_accents(F.when(~is_ascii(text), text)), text))


def mentions(text: Column, keyword: str) -> Column:
    """Check whether ``keyword`` is a substring of ``text``. Matching is case-insensitive but accent-sensitive."""
    return text.rlike(f"(?iu){re.escape(keyword)}")


def hashtags(caption: Column) -> Column:
    """Extract distinct lowercase hashtags without the #. Thai vowel and tone marks count as part of a tag."""
    return F.array_distinct(
        F.transform(
            F.regexp_extract_all(caption, F.lit(r"#([\p{L}\p{M}\p{Nd}_]+)")), lower
        )
    )


def handles(caption: Column) -> Column:
    """Extract distinct usernames from @name tokens delimited by ASCII whitespace."""
    return F.array_distinct(F.regexp_extract_all(caption, F.lit(r"(?<!\S)@(\S+)")))


def extract_id_tokens(caption: Column) -> Column:
    """Extract distinct tokens in the SKU ID format: maximal sequences of ASCII letters, digits and hyphens."""
    return F.array_distinct(F.regexp_extract_all(caption, F.lit("([A-Za-z0-9-]+)")))


def words(text: Column) -> Column:
    """Tokenize text into lowercase sequences of letters, combining marks and digits, keeping duplicates."""
    return F.regexp_extract_all(lower(text), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"))
