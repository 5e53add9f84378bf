"""Compression-based language identification: a text compresses best with the dictionary of its own language.

Each language has a Zstandard raw-content dictionary of its most frequent words. A text is reduced to its distinct
lowercase words, since repeats and punctuation compress equally well with every dictionary. The result is
compressed in short frames, so that matches come from the dictionary and not from the text itself.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillstar.functions.text import lower
from tillstar.llm.batches import map_batches, ensure_parallelism
from tillstar.llm.columns import named, text_or_empty, with_struct_fields
from tillstar.session import materialize, create_small_dataframe

UNDETERMINED = "und"
# A text is rejected unless its best compressed size is at least this fraction smaller than the second best.
MIN_MARGIN = 0.02
# Together with the dictionary size, this bounds the size of the model that is collected and broadcast.
MAX_LANGUAGES = 1_000
FRAME_BYTES = 4096

_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
_WORD_PATTERN = r"[^\x00-\x60\x7B-\x7F]+"
_LETTERS_ONLY = bytes(
    byte if regex.match(_WORD_PATTERN, chr(byte)) else ord(" ") for byte in range(256)
)
# Zstandard does not search a frame's last bytes for matches, and stores a frame raw unless it compresses enough. Both
# would cause ties on short texts, so every frame is padded with bytes that always compress.
_PADDING = b" " + bytes(48)


def fit_dictionaries(
    labelled_docs: DataFrame,
    texts_per_language: int = 1_000,
    dictionary_bytes: int = 64 << 10,
    text: str = "text",
    label: str = "lang",
) -> dict[str, bytes]:
    """Build a dictionary for each language from at most ``texts_per_language`` distinct, untruncated texts.

    Texts are sampled by hash, so the result is independent of ids, row order and partitioning. Rows without a
    label or without words contribute nothing; if there are no other rows, the result is empty.
    """
    examples = labelled_docs.select(
        named(label).cast("string").alias("lang"), text_or_empty(text).alias("text")
    )
    examples = examples.where(F.col("lang").isNotNull()).withColumn(
        "draw", F.xxhash64("text")
    )
    sample = (
        examples.join(_find_sample_cutoffs(examples, texts_per_language), "lang")
        .where("draw <= last_draw")
        .distinct()
    )
    words = F.array_distinct(
        F.regexp_extract_all(lower(F.col("text")), F.lit(_WORD_PATTERN), 0)
    )
    word_counts = (
        sample.select("lang", F.explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    # Put the most frequent words last, where back-references to them are shortest.
    content = F.array_join(
        F.sort_array(F.collect_list(F.struct("count", "word")))["word"], " "
    ).cast("binary")
    start = F.greatest(F.length(content) - dictionary_bytes, F.lit(0)) + 1
    dictionaries = word_counts.groupBy("lang").agg(
        F.substring(content, start, dictionary_bytes)
    )
    return {
        lang: bytes(dictionary) for lang, dictionary in sorted(dictionaries.collect())
    }


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
    text: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the margin over the runner-up) and ``rejected`` (score below ``min_margin``).

    Ties go to the first language in code point order, with score 0. A single language is scored against compression
    without a dictionary. Null texts, texts without letters and all texts when there are no dictionaries are ``und``
    and rejected. Each row is scored independently on its full text, so duplicate rows are preserved. Existing
    columns with the same names are replaced.
    """
    return with_struct_fields(
        ensure_parallelism(docs),
        _predict_language(docs, dictionaries, min_margin, text),
    )


def drop_unidentified(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
    text: str = "text",
) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects, leaving the rest unchanged."""
    return docs.where(
        ~_predict_language(docs, dictionaries, min_margin, text)["rejected"]
    )


def _find_sample_cutoffs(examples: DataFrame, sample_size: int) -> DataFrame:
    """Return the largest of each language's ``sample_size`` smallest hashes.

    The distinct hash count gives an estimate of the cutoff, which is used to prefilter the hashes.
    """
    hashes = materialize(examples.select("lang", "draw").distinct())
    counts = hashes.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} labels")
    with_counts = hashes.join(
        F.broadcast(
            create_small_dataframe(
                hashes.sparkSession, counts, "lang string, texts long"
            )
        ),
        "lang",
    )
    candidates = with_counts.where(
        F.col("draw") / 2.0**64 + 0.5 <= (2 * sample_size + 100) / F.col("texts")
    )
    smallest_hashes = F.slice(F.sort_array(F.collect_list("draw")), 1, sample_size)
    return F.broadcast(
        candidates.groupBy("lang").agg(F.array_max(smallest_hashes).alias("last_draw"))
    )


def _predict_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float, text: str
) -> Column:
    model = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    prediction_type = to_arrow_type(StructType.fromDDL(_PREDICTION_SCHEMA))

    def make_batch_fn():
        compressors = {
            lang: _build_compressor(dictionary)
            for lang, dictionary in model.value.items()
        }
        baseline = _build_compressor(b"")
        letter_pattern = regex.compile(r"\p{L}")

        def predict(data: bytes) -> tuple[str, float, bool]:
            decoded = data.decode(errors="replace")
            if not compressors or not letter_pattern.search(decoded):
                return UNDETERMINED, 0.0, True
            frames = _split_frames(decoded)
            (best_size, lang), *others = sorted(
                (_size(frames, compressor), lang)
                for lang, compressor in compressors.items()
            )
            margin = max(
                1 - best_size / (others[0][0] if others else _size(frames, baseline)),
                0.0,
            )
            return lang, margin, margin < min_margin

        return lambda texts: pa.array(
            map(predict, texts.cast(pa.large_binary()).to_pylist()), prediction_type
        )

    return map_batches(text_or_empty(text), make_batch_fn, _PREDICTION_SCHEMA)


def _split_frames(text: str) -> list[bytes]:
    words = b" ".join(
        [b"", *dict.fromkeys(text.lower().encode().translate(_LETTERS_ONLY).split())]
    )
    return [
        words[start : start + FRAME_BYTES] + _PADDING
        for start in range(0, len(words), FRAME_BYTES)
    ]


def _size(frames: list[bytes], compressor: zstandard.ZstdCompressor) -> int:
    return sum(len(compressor.compress(frame)) for frame in frames)


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor for ``dictionary`` with the greedy strategy.

    Greedy search takes the longest of several matches. Faster strategies take the first and misclassify more texts.
    """
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=max((len(dictionary) + 2 * FRAME_BYTES).bit_length(), 17),
        hash_log=17,
        chain_log=17,
        search_log=3,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        b" " + dictionary + b" ", zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)
