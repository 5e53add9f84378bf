"""Normalise chat records of different layouts into canonical turns and format them as training text with a loss mask.

A record's *fingerprint* is the hash of its nested field paths, restricted to the paths that some layout uses. It
selects the layout, a declarative mapping from paths to turns, so one table can mix layouts. Only DataFrame
functions are used. Very long conversations are formatted in parts, so they do not have to fit in a single task.

A null role or text is treated as empty, and a null id as a regular id. Turns are ordered by turn number (nulls
last), then by role and text. Duplicate rows are kept as separate turns. Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.columns import named, pack_columns

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LOSS_ROLE = "assistant"


@dataclass(frozen=True)
class FieldsLayout:
    """A layout whose turns have fixed roles. Each turn's text is the concatenation of its non-empty fields."""

    name: str
    turns: Mapping[str, Sequence[str]]
    optional: Sequence[str] = ()

    def paths(self) -> set[str]:
        return {path for paths in self.turns.values() for path in paths}

    def read(self, record: Column) -> Column:
        turns = []
        for role, paths in self.turns.items():
            text = F.concat_ws(
                "\n\n",
                *[F.nullif(_get_field(record, path), F.lit("")) for path in paths],
            )
            is_required = F.lit(not set(paths) <= set(self.optional))
            turns.append(F.when(is_required | (text != ""), F.array(F.lit(role), text)))
        return F.transform(
            F.array_compact(F.array(*turns)),
            lambda turn, index: _build_turn(index, turn[0], turn[1]),
        )


@dataclass(frozen=True)
class MessagesLayout:
    """A layout with an array of messages at ``path``. Each message has a role, optionally remapped by ``roles``.

    Message text may be an array of parts, which are concatenated; parts without text, such as images, are
    skipped. A top-level ``system`` field becomes the first turn.
    """

    name: str
    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)
    system: str = "system"

    @property
    def optional(self) -> Sequence[str]:
        return (self.system,)

    def paths(self) -> set[str]:
        return {f"{self.path}[].{self.role}", f"{self.path}[].{self.text}", self.system}

    def read(self, record: Column) -> Column:
        system = _get_field(record, self.system)
        has_system = F.coalesce(system != "", F.lit(False))

        def parse_message(message: Column, index: Column) -> Column:
            role = _get_field(message, self.role)
            mapped_role = F.coalesce(
                *[
                    F.when(role == source, target)
                    for source, target in self.roles.items()
                ],
                role,
            )
            parts_text = F.array_join(
                F.transform(
                    _get_field(message, self.text, "array<variant>"), _extract_part_text
                ),
                "",
            )
            return _build_turn(
                index + has_system.cast("int"),
                mapped_role,
                F.coalesce(parts_text, _get_field(message, self.text)),
            )

        turns = F.transform(
            _get_field(record, self.path, "array<variant>"), parse_message
        )
        return F.array_compact(
            F.concat(
                F.array(
                    F.when(has_system, _build_turn(F.lit(0), F.lit("system"), system))
                ),
                turns,
            )
        )


@dataclass(frozen=True)
class TurnPerRecordLayout:
    """A layout with one record per turn. Records in the same conversation share a conversation id."""

    name: str
    number: str
    role: str
    text: str
    optional = ()

    def paths(self) -> set[str]:
        return {self.number, self.role, self.text}

    def read(self, record: Column) -> Column:
        return F.array(
            _build_turn(
                _get_field(record, self.number, "long"),
                _get_field(record, self.role),
                _get_field(record, self.text),
            )
        )


Layout = FieldsLayout | MessagesLayout | TurnPerRecordLayout

# Field names used by public instruction and chat datasets.
LAYOUTS: tuple[Layout, ...] = (
    FieldsLayout(
        "prompt_completion",
        {"system": ["system"], "user": ["prompt"], "assistant": ["completion"]},
        ["system"],
    ),
    FieldsLayout(
        "prompt_response",
        {"system": ["system"], "user": ["prompt"], "assistant": ["response"]},
        ["system"],
    ),
    FieldsLayout(
        "question_answer",
        {"user": ["context", "question"], "assistant": ["answer"]},
        ["context"],
    ),
    FieldsLayout(
        "instruction",
        {
            "system": ["system"],
            "user": ["instruction", "input"],
            "assistant": ["output"],
        },
        ["system", "input"],
    ),
    FieldsLayout(
        "instruction_response",
        {"user": ["instruction", "context"], "assistant": ["response"]},
        ["context"],
    ),
    FieldsLayout(
        "question_response",
        {"system": ["system_prompt"], "user": ["question"], "assistant": ["response"]},
        ["system_prompt"],
    ),
    MessagesLayout("messages", "messages", "role", "content"),
    MessagesLayout(
        "dialogue",
        "conversations",
        "from",
        "value",
        {"human": "user", "gpt": "assistant"},
    ),
    TurnPerRecordLayout("turn_rows", "turn", "role", "text"),
)


def to_variant_records(
    df: DataFrame, key: str = "conv_id", columns: Sequence[str] | None = None
) -> DataFrame:
    """Convert rows of any schema to ``conv_id`` and a variant ``record``, so that tables can be unioned."""
    record = F.to_variant_object(pack_columns(columns or df.columns))
    return df.select(named(key).alias("conv_id"), record.alias("record"))


def parse_records(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    key: str = "conv_id",
    record: str = "record",
) -> DataFrame:
    """Parse each JSON string or variant record into ``conv_id``, ``fingerprint``, ``layout`` and ``turns``.

    Fields that no layout uses are ignored. If a record matches no layout, its fingerprint is recomputed without
    null fields, because in a table with a merged schema every row has the fields of all the other layouts.

    A record that is null, is invalid JSON, or populates the fields of several layouts gets a null layout and no
    turns. Count these records by fingerprint to find missing mappings.
    """
    known_paths = sorted({path for layout in layouts for path in layout.paths()})
    parsed = records.select(named(key).alias("conv_id"), named(record).alias("record"))
    if dict(parsed.dtypes)["record"] != "variant":
        parsed = parsed.withColumn("record", F.try_parse_json("record"))

    def compute_fingerprint(predicate: Callable[[Column], Column]) -> Column:
        return F.xxhash64(
            F.concat_ws(
                ",",
                *[
                    F.when(_has_field(F.col("record"), path, predicate), path)
                    for path in known_paths
                ],
            )
        )

    fingerprinted = parsed.withColumn("of_all_fields", compute_fingerprint(F.isnotnull))
    full_fingerprint = F.col("of_all_fields")
    has_match = full_fingerprint.isin(
        *[value for layout in layouts for value in _iter_fingerprints(layout)]
    )
    fingerprinted = fingerprinted.withColumn(
        "fingerprint",
        F.when(has_match, full_fingerprint).otherwise(compute_fingerprint(_is_present)),
    )

    def select_by_layout(choices: Sequence[Column]) -> Column:
        matches = [
            F.col("fingerprint").isin(*_iter_fingerprints(layout)) for layout in layouts
        ]
        return F.coalesce(*map(F.when, matches, choices))

    return fingerprinted.select(
        "conv_id",
        "fingerprint",
        select_by_layout([F.lit(layout.name) for layout in layouts]).alias("layout"),
        select_by_layout([layout.read(F.col("record")) for layout in layouts]).alias(
            "turns"
        ),
    )


def extract_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    key: str = "conv_id",
    record: str = "record",
) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``role`` and ``text`` for each turn of the records `parse_records` can parse."""
    # Use an outer generator so Spark does not duplicate the whole mapping expression in an inferred filter.
    turns = parse_records(records, layouts, key, record).select(
        "conv_id", F.inline_outer("turns")
    )
    return turns.filter(F.col("role").isNotNull())


def format_chats(turns: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Return the ``formatted`` text and the offsets of its ``turns`` for each ``conv_id`` and ``part``.

    A part spans ``turns_per_part`` turn numbers, so most conversations have only part 0. Turns with a null number
    go into a final, null part. Concatenating the parts in order gives the whole conversation.

    A turn is rendered as `TURN_START`, the role, a newline, the text and `TURN_END`. It begins at ``start``, and
    the loss mask runs from ``loss_start`` up to ``loss_end``, covering assistant text only. Offsets are zero-based
    and measured in code points. Texts and roles are escaped to prevent marker injection, and
    `parse_formatted_chat` reverses the escaping.
    """
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    body = escape(F.col("text"))
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    rendered = turns.select(
        "conv_id", part, "turn", "role", header.alias("head"), body.alias("body")
    )
    length = F.length("head") + F.length("body") + len(TURN_END)
    window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "body")
    start = (
        F.sum(length).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - length
    )
    loss_start = F.col("start") + F.length("head")
    loss_end = loss_start + F.when(
        F.col("role") == LOSS_ROLE, F.length("body")
    ).otherwise(0)
    offsets = F.struct(
        "start", loss_start.alias("loss_start"), loss_end.alias("loss_end")
    )
    turn_struct = F.struct(
        offsets.alias("place"), F.concat("head", "body", F.lit(TURN_END)).alias("text")
    )
    parts = rendered.withColumn("start", start).groupBy("conv_id", "part")
    return parts.agg(F.sort_array(F.collect_list(turn_struct)).alias("all")).select(
        "conv_id",
        "part",
        F.array_join("all.text", "").alias("formatted"),
        F.col("all.place").alias("turns"),
    )


def parse_formatted_chat(formatted: Column) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(part: Column) -> Column:
        header = F.substring_index(part, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        return F.struct(
            role.alias("role"),
            unescape(F.substr(part, F.length(header) + 2)).alias("text"),
        )

    return F.transform(_split_turns(formatted), parse_turn)


def extract_loss_text(formatted: Column, turns: Column) -> Column:
    """Return the unescaped text covered by the loss mask. Turn-relative offsets keep the running time linear."""

    def extract_loss_span(part: Column, offsets: Column) -> Column:
        start = offsets["loss_start"] - offsets["start"]
        end = offsets["loss_end"] - offsets["start"]
        return unescape(F.substring(part, start + 1, end - start))

    return F.array_join(
        F.zip_with(_split_turns(formatted), turns, extract_loss_span), ""
    )


def escape(text: Column) -> Column:
    r"""Insert an extra backslash into every ``<|``, ``<\|``, ``<\\|`` and so on. All other text is unchanged."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _split_turns(formatted: Column) -> Column:
    return F.array_remove(F.split(formatted, rf"\Q{TURN_END}\E"), "")


def _get_field(record: Column, path: str, data_type: str = "string") -> Column:
    return F.try_variant_get(record, f"$.{path}", data_type)


def _extract_part_text(part: Column) -> Column:
    return F.when(F.schema_of_variant(part) == "STRING", part.cast("string")).otherwise(
        _get_field(part, "text")
    )


def _is_present(value: Column) -> Column:
    return value.isNotNull() & ~F.is_variant_null(value)


def _has_field(
    record: Column, path: str, predicate: Callable[[Column], Column]
) -> Column:
    """Check whether the field at ``path`` satisfies ``predicate``. ``[]`` matches any element of an array."""
    array_path, separator, element_path = path.partition("[].")
    if separator:
        return F.exists(
            _get_field(record, array_path, "array<variant>"),
            lambda element: _has_field(element, element_path, predicate),
        )
    return predicate(_get_field(record, path, "variant"))


def _iter_fingerprints(layout: Layout) -> Iterator[Column]:
    for count in range(len(layout.optional) + 1):
        for omitted in combinations(layout.optional, count):
            yield F.xxhash64(F.lit(",".join(sorted(layout.paths() - set(omitted)))))


def _build_turn(turn_number: Column, role: Column, text: Column) -> Column:
    role = F.coalesce(role, F.lit(""))
    text = F.coalesce(text, F.lit(""))
    return F.struct(
        turn_number.cast("long").alias("turn"), role.alias("role"), text.alias("text")
    )
