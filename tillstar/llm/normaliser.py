"""A SentencePiece normaliser implemented as a sequential transducer: each text has a single path, of weight 0.

The character map (e.g. NFKC) applies its rules by leftmost-longest match. Whitespace is then normalised as the
model specifies. The output uses a plain space in place of the model's whitespace marker.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable

import numpy as np

SPACE_MARK = "▁"


class Normaliser:
    """Applies a model's ``normalizer_spec`` to UTF-8 bytes. Strings in ``kept`` are exempt from the character map."""

    def __init__(self, spec, kept: Collection[str] = ()):
        self._tidy = spec.remove_extra_whitespaces
        self._dummy_prefix = spec.add_dummy_prefix
        self._character_map = spec.precompiled_charsmap and _CharacterMap(
            spec.precompiled_charsmap, kept
        )

    def __call__(self, data: bytes) -> bytes:
        if not data:
            return data
        if self._character_map:
            data = self._character_map.rewrite(data)
        if self._tidy:
            data = re.sub(b" +", b" ", data).strip(b" ")
        text = " " * self._dummy_prefix + decode_utf8(data).replace(SPACE_MARK, " ")
        return text.rstrip(" " * self._tidy).encode()


class _CharacterMap:
    """The model's precompiled rules: a double-array trie (Aoe, 1989) of inputs, followed by their replacements."""

    def __init__(self, charsmap: bytes, kept: Collection[str]):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4).astype(np.int64)
        # The arc for a byte is at index state XOR byte. A final state's own unit stores the offset of its output.
        self._labels = (units & 0x800000FF).tolist()
        self._targets = (
            np.arange(len(units)) ^ (units >> 10 << np.where(units & 0x200, 8, 0))
        ).tolist()
        self._ends_rule = (units & 0x100 > 0).tolist()
        self._output_starts = (units & 0x7FFFFFFF).tolist()
        self._outputs = charsmap[4 + trie_size :]

        # The first two bytes rule out most positions, and a regex checks them much faster than a trie traversal.
        root_arcs = self._arcs(self._targets[0])
        single_byte_rules = _build_byte_class(
            byte for byte, arc in root_arcs.items() if self._ends_rule[arc]
        )
        second_bytes = _build_byte_class(
            {
                byte
                for arc in root_arcs.values()
                for byte in self._arcs(self._targets[arc])
            }
        )
        self._openings = re.compile(
            b"(%b)|%b|%b(?=%b)"
            % (
                build_longest_match_pattern(kept),
                single_byte_rules,
                _build_byte_class(root_arcs),
                second_bytes,
            )
        )

    def rewrite(self, data: bytes) -> bytes:
        parts, last_end, pos = [], 0, 0
        while candidate := self._openings.search(data, pos):
            pos = candidate.end()
            if not candidate[1] and (
                rule := self._longest_rule(data, candidate.start())
            ):
                pos, output_start = rule
                parts += (
                    data[last_end : candidate.start()],
                    self._outputs[output_start : self._outputs.index(0, output_start)],
                )
                last_end = pos
        return b"".join([*parts, data[last_end:]])

    def _arcs(self, state: int) -> dict[int, int]:
        return {
            byte: state ^ byte
            for byte in range(1, 256)
            if self._labels[state ^ byte] == byte
        }

    def _longest_rule(self, data: bytes, start: int) -> tuple[int, int] | None:
        """Return the end position and output offset of the longest rule that matches at ``start``, or None."""
        state, longest_match = self._targets[0], None
        for pos in range(start, len(data)):
            byte = data[pos]
            arc = state ^ byte
            if not byte or self._labels[arc] != byte:
                break
            state = self._targets[arc]
            if self._ends_rule[arc]:
                longest_match = pos + 1, self._output_starts[state]
        return longest_match


def build_longest_match_pattern(strings: Collection[str]) -> bytes:
    """Build a regex that matches the longest of ``strings`` at a position, or never matches if there are none."""
    return (
        b"|".join(
            re.escape(string.encode())
            for string in sorted(strings, key=len, reverse=True)
        )
        or b"(?!)"
    )


def _build_byte_class(values: Iterable[int]) -> bytes:
    escaped = re.escape(bytes(values))
    return b"[%b]" % escaped if escaped else b"(?!)"


def decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
