"""Detect short license notices in text with fuzzy matching.

A notice that allows k edits is split into k + 1 seeds, so every occurrence contains at least one seed exactly.
One Aho-Corasick pass finds the seeds of all notices, and only a small window around each hit is verified with the
``regex`` library's bounded-error matching. Each text is scanned within its partition, with no shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillstar.llm.batches import map_batches, ensure_parallelism
from tillstar.llm.columns import text_or_empty, with_struct_fields


class Notice(NamedTuple):
    """A phrase that identifies a license, and its maximum edit distance (insertions, deletions and substitutions).

    If only a short ``name`` in the phrase distinguishes the license from others, that name allows at most one edit.
    """

    label: str
    phrase: str
    edits: int
    name: str = ""


# Standard wording of common notices. Phrases that differ from another license by one letter must match exactly.
NOTICES = (
    Notice("agpl", "gnu affero general public license", 3),
    Notice("agpl", "under the agpl license", 2, "agpl"),
    Notice("all-rights-reserved", "all rights reserved", 1),
    Notice("apache-2", "apache 2 0 license", 2),
    Notice("apache-2", "apache license version 2", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("bsd", "under the bsd license", 2, "bsd"),
    Notice("cc-by", "cc by 4 0", 0),
    Notice("cc-by", "creative commons attribution 4 0", 3),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-nd", "creative commons attribution noderivatives", 3),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("cc0", "cc0 1 0 universal", 1),
    Notice("epl", "eclipse public license", 2),
    Notice("epl", "under the epl license", 2, "epl"),
    Notice("gpl", "gnu general public license", 2),
    Notice("gpl", "under the gpl license", 2, "gpl"),
    Notice("isc", "under the isc license", 2, "isc"),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("lgpl", "gnu library general public license", 3),
    Notice("lgpl", "under the lgpl license", 2, "lgpl"),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mit", "under the mit license", 2, "mit"),
    Notice("mpl", "mozilla public license", 2),
    Notice("mpl", "under the mpl license", 2, "mpl"),
)

_SCAN_SCHEMA = (
    "n_words long, notices array<struct<"
    "label: string, phrase: string, edits: int, first_word: long, start: long, end: long>>"
)
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, text: str = "text"
) -> DataFrame:
    """Scan each full text and add ``n_words`` and the ``notices`` found, replacing columns with those names.

    Words are runs of ASCII letters, digits and non-ASCII characters. A-Z is lowercased, and separators between
    words collapse to one space. A match starts and ends on word boundaries, and numbers in its phrase must match
    exactly. Each match has a ``label``, ``phrase``, minimum ``edits``, zero-based ``first_word`` index, and ``start``
    and exclusive ``end`` code point offsets in the original text. Matches are in text order. A match is dropped if
    it overlaps one with fewer edits, or if it is inexact and equally close to two licenses. Every exact
    occurrence is reported.

    Null and empty texts have no words and no notices. Rows are scanned independently, so duplicates are preserved.
    """
    notices = [
        notice._replace(
            phrase=_normalise_phrase(notice.phrase), name=_normalise_phrase(notice.name)
        )
        for notice in notices
    ]
    if not notices or any(
        not 0 <= notice.edits < len(notice.phrase) for notice in notices
    ):
        raise ValueError(
            "give at least one notice, each with more characters than edits"
        )
    scan_type = to_arrow_type(StructType.fromDDL(_SCAN_SCHEMA))

    def make_batch_fn():
        scan = _Scanner(notices).scan
        return lambda texts: pa.array(
            map(scan, texts.cast(pa.large_binary()).to_pylist()), scan_type
        )

    return with_struct_fields(
        ensure_parallelism(docs),
        map_batches(text_or_empty(text), make_batch_fn, _SCAN_SCHEMA),
    )


def format_labels(notices: Column) -> Column:
    """Return the distinct labels as a sorted, comma-separated string."""
    return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")


def best_match_score(notices: Column) -> Column:
    """Return the highest score (1 - edits / phrase length): 1 for an exact match, 0 if there are no matches."""
    scores = F.transform(
        notices, lambda notice: 1 - notice["edits"] / F.length(notice["phrase"])
    )
    return F.coalesce(F.array_max(scores), F.lit(0.0))


def _normalise(text: bytes) -> str:
    """Return the lowercased words with a single space before, between and after them."""
    return b" ".join([b"", *text.translate(_NORMALISATION_TABLE).split(), b""]).decode(
        errors="replace"
    )


def _normalise_phrase(phrase: str) -> str:
    return _normalise(phrase.encode()).strip(" ")


def _marks(notice: Notice) -> list[regex.Pattern]:
    """Compile the patterns a match must contain: the notice's numbers, and its name exactly or as a word one edit away."""
    patterns = [f" {word} " for word in notice.phrase.split(" ") if word.isdigit()]
    if name := regex.escape(notice.name):
        patterns.append(f"{name}| (?:{name}){{e<=1}} ")
    return list(map(regex.compile, patterns))


class _Match(NamedTuple):
    start: int
    end: int
    edits: int
    notice: Notice


class _Scanner:
    def __init__(self, notices: Sequence[Notice]):
        seed_index = defaultdict(list)
        for notice in notices:
            boundaries = [
                len(notice.phrase) * i // (notice.edits + 1)
                for i in range(notice.edits + 2)
            ]
            for start, end in pairwise(boundaries):
                seed_index[notice.phrase[start:end]].append((notice, end - 1))
        self._seeds = ahocorasick.Automaton()
        for seed, entries in seed_index.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()
        self._marks = {notice: _marks(notice) for notice in notices}
        self._patterns = {
            notice: [
                regex.compile(
                    f"(?<= )(?:{regex.escape(notice.phrase)}){{e<={edits}}}(?= )"
                )
                for edits in range(notice.edits + 1)
            ]
            for notice in notices
        }

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        words = _normalise(text)
        candidates = {
            (notice, pos - offset)
            for pos, entries in self._seeds.iter(words)
            for notice, offset in entries
        }
        matches = sorted(
            {
                match
                for candidate in candidates
                if (match := self._verify(words, *candidate))
            }
        )
        return words.count(" ") - 1, (
            list(_locate_matches(_drop_ambiguous_matches(matches), words, text))
            if matches
            else []
        )

    def _verify(self, words: str, notice: Notice, start: int) -> _Match | None:
        """Verify a seed hit and return the match near ``start`` with the fewest edits, or None."""
        window_start = max(start - notice.edits - 1, 0)
        window = words[window_start : start + len(notice.phrase) + notice.edits + 1]
        for edits, pattern in enumerate(self._patterns[notice]):
            if match := pattern.search(window):
                same_license = all(
                    required.search(f" {match[0]} ") for required in self._marks[notice]
                )
                return (
                    _Match(
                        window_start + match.start(),
                        window_start + match.end(),
                        edits,
                        notice,
                    )
                    if same_license
                    else None
                )
        return None


def _drop_ambiguous_matches(matches: Sequence[_Match]) -> list[_Match]:
    suppressed, overlapping = set(), []
    for match in matches:
        overlapping = [other for other in overlapping if other.end > match.start] + [
            match
        ]
        min_edits = min(other.edits for other in overlapping)
        suppressed.update(other for other in overlapping if other.edits > min_edits)
    best_matches = [match for match in matches if match not in suppressed]
    labels_by_span = defaultdict(set)
    for match in best_matches:
        labels_by_span[match.start, match.end].add(match.notice.label)
    return [
        match
        for match in best_matches
        if not match.edits or len(labels_by_span[match.start, match.end]) == 1
    ]


def _locate_matches(
    matches: Sequence[_Match], words: str, text: bytes
) -> Iterator[tuple]:
    """Map offsets in the normalised ``words`` to word indices and offsets in the original text."""
    original = text.decode(errors="replace")
    pos = 1
    word_index = 0
    start = _WORD_PATTERN.search(original).start()
    for match in matches:
        skipped = words.count(" ", pos, match.start)
        pos = match.start
        word_index = word_index + skipped
        start = _nth_word(original, start, skipped).start()
        end = _nth_word(original, start, words.count(" ", match.start, match.end)).end()
        yield match.notice.label, match.notice.phrase, match.edits, word_index, start, end


def _nth_word(text: str, start: int, n: int) -> re.Match:
    return next(islice(_WORD_PATTERN.finditer(text, start), n, None))
