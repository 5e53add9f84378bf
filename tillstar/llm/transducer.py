"""A SentencePiece model as a weighted finite-state transducer over the tropical semiring (min, +).

Three transducers are composed with the input, and their states are built lazily:

* the `normaliser` rewrites the text and has a single path, of weight 0;
* the *lexicon* maps a piece's characters to its id, or an unknown character to its bytes;
* the *grammar* tracks the previous piece and assigns a weight to the next one.

In a unigram model, a piece's weight is its negated score. In a BPE model, scores are merge ranks, so summing them
is meaningless. However, a sequence is a valid BPE tokenization if and only if every adjacent pair is the BPE
tokenization of its own text (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024).
The BPE grammar gives such pairs weight 1 and all others infinity. In both cases the shortest path emits the same
ids as the original model.

A user-defined piece has a near-zero weight in a unigram model. In a BPE model it is always a standalone token.
An unused piece is omitted from the lexicon unless merges produce it, in which case it emits its two constituents.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import sentencepiece_model_pb2

from tillstar.llm.batches import lengths_to_offsets
from tillstar.llm.normaliser import (
    SPACE_MARK,
    Normaliser,
    decode_utf8,
    build_longest_match_pattern,
)

# A unigram model scores an unknown character this far below its rarest piece.
UNKNOWN_PENALTY = 10.0
USER_DEFINED_WEIGHT = 0.1
# The state cache is cleared once it exceeds this many arcs, to bound memory use per task.
REMEMBERED_ARCS = 2_000_000
# Sentinel for a piece's leading space during decoding. This byte never occurs in valid UTF-8.
_MARK_BYTE = b"\xff"


class _State(dict):
    """A state whose arcs are computed by ``expand(state, label)`` on first access and then cached."""

    __slots__ = ("expand", "text", "pieces", "back", "ids", "weight", "merges")

    def __init__(self, expand, text: str):
        self.expand, self.text = expand, text

    def __missing__(self, label: str):
        arc = self[label] = self.expand(self, label)
        return arc


class Transducer:
    """Encodes and decodes non-null Arrow arrays. The model's whitespace marker is a plain space internally."""

    def __init__(self, model_bytes: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        piece_types = model.SentencePiece
        trainer_spec = model.trainer_spec
        self._rules = model.normalizer_spec
        self._by_merges = trainer_spec.model_type == trainer_spec.BPE
        user_defined = [
            piece.piece
            for piece in model.pieces
            if piece.type == piece_types.USER_DEFINED
        ]
        self._normalise = Normaliser(self._rules, user_defined)
        self._alone = {
            text.replace(SPACE_MARK, " ") for text in user_defined if self._by_merges
        }
        self._unused = {
            piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.type == piece_types.UNUSED
        }
        self._ids = {}
        self._weights = {}
        self._byte_ids = {}
        surfaces = []
        for piece_id, piece in enumerate(model.pieces):
            text = piece.piece.replace(SPACE_MARK, " ")
            if piece.type in (
                piece_types.NORMAL,
                piece_types.USER_DEFINED,
                piece_types.UNUSED,
            ):
                if piece_id not in self._unused or (self._by_merges and len(text) > 1):
                    self._ids[text] = piece_id
                    self._weights[text] = (
                        USER_DEFINED_WEIGHT
                        if piece.type == piece_types.USER_DEFINED
                        else -piece.score
                    )
                surfaces.append(
                    _MARK_BYTE + text[1:].encode() if text[0] == " " else text.encode()
                )
            elif piece.type == piece_types.BYTE:
                self._byte_ids[int(text[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(text[3:-1]).replace(_MARK_BYTE, b"\xfe"))
            else:
                surfaces.append(
                    trainer_spec.unk_surface.encode()
                    if piece.type == piece_types.UNKNOWN
                    else b""
                )
        if (
            trainer_spec.model_type not in (trainer_spec.BPE, trainer_spec.UNIGRAM)
            or not self._rules.escape_whitespaces
        ):
            raise ValueError(
                "only unigram and BPE models that mark spaces are supported"
            )
        if trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that put the space after a word are not supported")
        self._binds_space = _build_space_binding_mask(self._ids.keys() - self._alone)
        self._unknown_id, self._unknown_weight = (
            trainer_spec.unk_id,
            max(self._weights.values()) + UNKNOWN_PENALTY,
        )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._prefixes = {
            text[:end] for text in self._ids for end in range(1, len(text) + 1)
        }
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Split at boundaries no piece can span, and encode each distinct word once."""
        normalised = list(
            map(self._normalise, texts.cast(pa.large_binary()).to_pylist())
        )
        words, word_offsets = _split_words(normalised, self._binds_space, self._alone)
        words = words.dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        paths = self._shortest_paths(
            words.dictionary.take(order).to_numpy(zero_copy_only=False)
        )
        paths = paths.take(np.argsort(order)).take(words.indices)
        return pa.ListArray.from_arrays(paths.offsets.take(word_offsets), paths.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode token ids to text. Control ids emit nothing, and each invalid UTF-8 byte becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._unknown_id,
        )
        surfaces = pa.LargeListArray.from_arrays(
            lengths_to_offsets(ids.value_lengths()), self._surfaces.take(flat_ids)
        )
        joined = pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary())).to_pylist()
        if self._rules.remove_extra_whitespaces:
            joined = [data.lstrip(_MARK_BYTE) for data in joined]
        elif self._rules.add_dummy_prefix:
            joined = [data.removeprefix(_MARK_BYTE) for data in joined]
        return pa.array(
            [decode_utf8(data.replace(_MARK_BYTE, b" ")) for data in joined],
            pa.string(),
        )

    def _shortest_paths(self, words: Iterable[str]) -> pa.ListArray:
        """Find the shortest path for each of the sorted ``words``, reusing the prefix shared with the previous word.

        One best path per position is enough. Unigram weights do not depend on the previous piece, and in BPE only
        one path to a position has finite weight, so the search stops at the first one.
        """
        ids, offsets, is_bpe = [], [0], self._by_merges
        path, prev_word = [], ""
        for word in words:
            if word in self._alone:
                ids.append(self._ids[word])
                offsets.append(len(ids))
                continue
            if not path or self._arcs > REMEMBERED_ARCS:
                path, prev_word = [self._start()], ""
            prefix_len = 0
            for char, prev_word_char in zip(word, prev_word):
                if char != prev_word_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            state, prev_word = path[-1][0], word
            for next_char in word[prefix_len:]:
                state, min_distance = state[next_char], inf
                for piece in state.pieces:
                    _, distance, prev_piece = path[piece.back]
                    distance += piece[prev_piece.text]
                    if distance < min_distance:
                        min_distance, best_piece = distance, piece
                        if is_bpe:
                            break
                path.append((state, min_distance, best_piece))
            ids += self._output(path)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, np.int32)
        )

    def _output(self, path: list[tuple]) -> list[int]:
        """Backtrack the best path and return its ids. Without byte fallback, consecutive unknowns share one id."""
        ids, position = [], len(path) - 1
        while position:
            piece = path[position][2]
            if self._byte_ids or not ids[-1:] == piece.ids == [self._unknown_id]:
                ids += piece.ids
            position += piece.back
        return ids[::-1]

    def _start(self) -> tuple[_State, float, _State]:
        if self._arcs > REMEMBERED_ARCS:
            self._forget()
        return self._lexicon_state(""), 0.0, self._piece("")

    def _forget(self) -> None:
        self._lexicon, self._grammar, self._arcs = {}, {}, 0

    def _lexicon_state(self, text: str) -> _State:
        """Return the lexicon state for ``text``, with all pieces that end there.

        ``text`` is the longest suffix of the input that could start a piece.
        """
        if text not in self._lexicon:
            state = self._lexicon[text] = _State(self._read, text)
            suffixes = (text[start:] for start in range(len(text)))
            state.pieces = [
                self._piece(suffix)
                for suffix in suffixes
                if suffix in self._ids or len(suffix) == 1
            ]
        return self._lexicon[text]

    def _read(self, state: _State, next_char: str) -> _State:
        self._arcs += 1
        text = state.text + next_char
        while len(text) > 1 and text not in self._prefixes:
            text = text[1:]
        return self._lexicon_state(text)

    def _piece(self, text: str) -> _State:
        """Return the grammar state after a piece or unknown character. Its ``ids`` are reversed for backtracking."""
        if text not in self._grammar:
            piece = self._grammar[text] = _State(self._weigh, text)
            piece.back, piece.weight = -len(text), self._weights.get(
                text, self._unknown_weight
            )
            piece.merges = self._merges(text) if self._by_merges else None
            if self._ids.get(text) in self._unused and piece.merges:
                _, left, right = piece.merges[-2]
                piece.ids = self._piece(right).ids + self._piece(left).ids
            elif text in self._ids or not self._byte_ids:
                piece.ids = [self._ids.get(text, self._unknown_id)]
            else:
                piece.ids = [
                    self._byte_ids[byte]
                    for byte in reversed(text.replace(" ", SPACE_MARK).encode())
                ]
        return self._grammar[text]

    def _merges(self, text: str) -> list[tuple[float, str, str]]:
        """Return a piece's BPE steps as (next merge rank, first symbol, last symbol), or [] if it is unreachable."""
        symbols, steps = list(text), []
        while len(symbols) > 1:
            rank, i = min(
                (self._weights.get(a + b, inf), i)
                for i, (a, b) in enumerate(pairwise(symbols))
            )
            if rank == inf:
                return []
            steps.append((rank, symbols[0], symbols[-1]))
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return [*steps, (inf, text, text)]

    def _weigh(self, piece: _State, prev_text: str) -> float:
        """Return the weight of ``piece`` after ``prev_text``: infinite if a BPE merge would cross their boundary."""
        self._arcs += 1
        if not self._by_merges:
            return piece.weight
        if not piece.merges or not prev_text:
            return 1.0 if piece.merges else inf
        left_steps = iter(self._grammar[prev_text].merges)
        right_steps = iter(piece.merges)
        (left_rank, _, left_symbol), (right_rank, right_symbol, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_rank = self._weights.get(left_symbol + right_symbol, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return inf
            if left_rank == right_rank == inf:
                return 1.0
            if left_rank <= right_rank:
                left_rank, _, left_symbol = next(left_steps)
            else:
                right_rank, right_symbol, _ = next(right_steps)


def _build_space_binding_mask(pieces: Iterable[str]) -> np.ndarray:
    """Return a mask of the byte values that can be followed by a space within a single piece."""
    multiword = [piece.encode() for piece in pieces if " " in piece[1:]]
    return np.isin(
        np.arange(256),
        [
            byte
            for piece in multiword
            for byte, next_byte in pairwise(piece)
            if next_byte == ord(" ")
        ],
    )


def _split_words(
    texts: list[bytes],
    space_binding_mask: np.ndarray,
    standalone_pieces: Collection[str],
) -> tuple[pa.Array, np.ndarray]:
    """Return all words, including their leading spaces, and the offset of each text's first word.

    A word whose last byte is set in ``space_binding_mask`` stays joined to the next. Each occurrence of one of
    ``standalone_pieces`` is a separate word.
    """
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    byte_values = np.frombuffer(data, np.uint8)
    is_space = byte_values == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    word_ends = np.flatnonzero(is_space[1:] & ~is_space[:-1])
    is_boundary[word_ends + 1] = ~space_binding_mask[byte_values[word_ends]]
    is_boundary[offsets] = True
    if standalone_pieces:
        pattern = re.compile(build_longest_match_pattern(standalone_pieces))
        for start, end in (
            match.span()
            for span in pairwise(offsets)
            for match in pattern.finditer(data, *span)
        ):
            is_boundary[start:end] = False
            is_boundary[start] = is_boundary[end] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)
