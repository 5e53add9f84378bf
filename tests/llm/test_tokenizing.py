import random
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import (
    SentencePieceNormalizer,
    SentencePieceProcessor,
    sentencepiece_model_pb2,
)

from tests.llm.corpus import (
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tillstar.llm import batches, queries, tokenizing, transducer
from tillstar.llm.normaliser import Normaliser
from tillstar.llm.transducer import Transducer
from tillstar.session import create_small_dataframe
from tillstar.sources.tables import read_table

EDGE_CASE_TEXTS = ["", " ", "  a   b  ", " " * 70 + "x", "a" * 99, "-" * 77]
EDGE_CASE_TEXTS += ["<s> </s><unk><0x41>", "สวัสดี 😀\0\r\n\t𐍈𐍈", "ﬁ ①"]
USER_DEFINED = ["<turn>", "<turn>end", "<ﬁ>", "▁@@"]
EDGE_CASE_TEXTS += [
    "the<turn>end<turn> <turn>en <tur",
    "<ﬁ>ﬁ  @@@ @@",
    "\x01",
    "\u00a0e\u0301\u3000 ｶﾞ\t",
]
CROSS_WORD_PIECES = ["▁of▁the", "▁in▁the", "▁in▁the▁a", "e▁", "▁a▁a", "é▁t"]
EDGE_CASE_TEXTS += [
    "out of the in the a a a  of  the café table in the",
    generate_text(0, 40),
]
FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "a",
        "e",
        "t",
        "h",
        "in",
        "the",
        "é",
        "-",
        "=",
        "0",
        "▁",
        "梦",
        "😀",
        "ก",
    ]
)
TEXTS = st.lists(
    st.one_of(st.text(max_size=30), st.lists(FRAGMENTS, max_size=40).map("".join)),
    min_size=1,
    max_size=8,
)


@pytest.fixture(scope="module")
def model_file() -> bytes:
    return Path(tokenizing.get_default_model_path()).read_bytes()


@pytest.fixture(
    scope="module",
    params=[
        *(
            "bpe",
            "unigram",
            "no_bytes",
            "tidy_spaces",
            "nfkc",
            "nfkc+user",
            "unigram+user",
        ),
        *("bpe+unused", "unigram+unused", "bpe+across", "unigram+across"),
    ],
)
def machines(request, model_file):
    """Return the variant name, transducer and reference SentencePiece processor for each variant of the public model."""
    model = sentencepiece_model_pb2.ModelProto.FromString(model_file)
    variant, _, vocab_variant = request.param.partition("+")
    if variant == "unigram":
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        rng = random.Random(0)
        for piece in model.pieces[259:]:
            piece.score = -rng.randrange(5_000, 15_000) / 1024
    if variant == "no_bytes":
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    if variant == "nfkc":
        normalizer = SentencePieceNormalizer(rule_name="nmt_nfkc")
        model.normalizer_spec.ParseFromString(normalizer.serialized_normalizer_spec())
        model.normalizer_spec.add_dummy_prefix = (
            model.normalizer_spec.escape_whitespaces
        ) = True
    model.normalizer_spec.remove_extra_whitespaces = request.param in (
        "tidy_spaces",
        "nfkc",
    )
    for piece in USER_DEFINED if vocab_variant == "user" else []:
        model.pieces.add(piece=piece, type=model.SentencePiece.USER_DEFINED)
    for index, piece in enumerate(
        CROSS_WORD_PIECES if vocab_variant == "across" else []
    ):
        model.pieces.add(piece=piece, score=-4.5 - index)
    for piece in model.pieces[259::3] if vocab_variant == "unused" else []:
        piece.type = model.SentencePiece.UNUSED
    serialized = model.SerializeToString()
    return (
        variant,
        Transducer(serialized),
        SentencePieceProcessor(model_proto=serialized),
    )


@settings(max_examples=150, deadline=None, derandomize=True)
@given(texts=TEXTS)
def test_shortest_path_encoding_matches_sentencepiece(machines, texts):
    variant, tokenizer, reference = machines
    texts = texts + EDGE_CASE_TEXTS
    ids = tokenizer.encode(pa.array(texts))
    expected = reference.encode(texts)
    if variant == "unigram":
        # Compare scores because segmentations such as a + aa and aa + a tie, and either is valid.
        assert [sum(reference.get_score(i)) for i in ids.to_pylist()] == [
            sum(reference.get_score(i)) for i in expected
        ]
    else:
        assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in expected
    ]


@pytest.mark.parametrize("rule_name", ["nmt_nfkc", "nfkc_cf"])
def test_normaliser_matches_sentencepiece_for_every_character(rule_name):
    reference = SentencePieceNormalizer(rule_name=rule_name)
    normaliser = Normaliser(
        sentencepiece_model_pb2.NormalizerSpec.FromString(
            reference.serialized_normalizer_spec()
        )
    )
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x30000)]))
    for text in (characters, unicodedata.normalize("NFD", characters)):
        assert (
            normaliser(text.encode())
            == reference.normalize(text).replace("▁", " ").encode()
        )


def test_state_cache_eviction_does_not_change_encoding(model_file, monkeypatch):
    monkeypatch.setattr(transducer, "REMEMBERED_ARCS", 50)
    texts = [generate_text(seed, 50) for seed in range(5)]
    expected = SentencePieceProcessor(model_proto=model_file).encode(texts)
    assert Transducer(model_file).encode(pa.array(texts)).to_pylist() == expected


def test_query_encodes_and_round_trips_every_document(spark, tiny_dir, model_file):
    reference = SentencePieceProcessor(model_proto=model_file)
    expected = {
        row.doc_id: reference.encode(row.text)
        for row in read_table(spark, tiny_dir, "documents").collect()
    }
    rows = queries.sentencepiece_round_trip(spark, tiny_dir).collect()
    assert {row.doc_id: row.token_ids for row in rows} == expected
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


def test_round_trip_preserves_edge_case_rows(spark):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        generate_text(1, 100_000),
        "ab" * 100_000,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_id=[None] * len(texts))
    )
    rows = tokenizing.decode(tokenizing.encode(docs_df)).collect()
    assert len(rows) == len(texts) and all(
        row.decoded == row.text and row.row == "theirs" for row in rows
    )
    assert {row.text: row.n_tokens for row in rows if not row.text} == {
        None: None,
        "": 0,
    }


def test_decode_handles_special_and_invalid_token_ids(spark):
    truncated_utf8_ids = [3 + 0xE2, 3 + 0x82]
    ids_df = create_small_dataframe(
        spark,
        enumerate([[1, 272, 2], [None], [10**6], truncated_utf8_ids]),
        "n int, token_ids array<int>",
    )
    assert [
        row.decoded for row in tokenizing.decode(ids_df).orderBy("n").collect()
    ] == ["the", " ⁇ ", " ⁇ ", "��"]


def test_empty_input_returns_empty_result(spark):
    assert tokenizing.round_trip(documents(spark, [])).count() == 0


def test_large_table_uses_one_python_pass_and_no_shuffle(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(batches, "SMALLEST_SPLIT_BYTES", 0)
    plan = get_physical_plan(queries.sentencepiece_round_trip(spark, tiny_dir))
    assert plan.count("mapped(") == 1 and "Exchange" not in plan
