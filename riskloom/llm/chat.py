"""Normalize and format chat records with different schemas for training, using only DataFrame operations.

The nested field paths of each JSON record are hashed into a schema fingerprint, which selects one of the declared
layouts. The layout maps the record to canonical turns, and a chat template renders them with a loss mask:

    <|im_start|>role
    text<|im_end|>

Text is escaped by inserting a backslash between every `<` and a following `|`, so it cannot inject a turn delimiter.
Roles are percent-encoded. `parse_turns` reverses both encodings.

Null roles and texts become empty strings, and long texts are not truncated. Null records, invalid JSON and unknown
layouts produce no turns; use `with_layout` to identify them. Turns are ordered by `turn` (nulls last), then by position
in the record, role and text. Duplicate rows produce duplicate turns. Rows with a null `conv_id` form one conversation.
Other columns are ignored, and empty input produces an empty result.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    length,
    lit,
    map_entries,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
# Conversations are split into parts spanning this many turn numbers to distribute very large ones across tasks.
TURNS_PER_PART = 1024


@dataclass(frozen=True)
class TurnMapping:
    """A mapping from record fields to a turn. The text is the non-empty `text_fields` joined by blank lines.

    The role is `role` if set, otherwise the value of `role_field`. If `each` names an array, every element produces a
    turn. Fields in `optional` may be missing, and an empty turn is dropped if all its text fields are optional.
    """

    text_fields: tuple[str, ...]
    role: str | None = None
    role_field: str | None = None
    each: str | None = None
    optional: tuple[str, ...] = ()

    def path(self, name: str) -> str:
        return f"{self.each}[].{name}" if self.each else name


@dataclass(frozen=True)
class RecordLayout:
    """A declarative mapping from a record schema to turns. `role_names` maps source roles to canonical roles."""

    name: str
    turns: tuple[TurnMapping, ...]
    role_names: dict[str, str] = field(default_factory=dict)

    def shapes(self) -> list[frozenset[str]]:
        """Return every set of field paths that a record with this layout may have."""
        paths = {
            turn.path(name)
            for turn in self.turns
            for name in (*turn.text_fields, turn.role_field)
            if name
        }
        optional = {turn.path(name) for turn in self.turns for name in turn.optional}
        subsets = (
            subset
            for n in range(len(optional) + 1)
            for subset in itertools.combinations(sorted(optional), n)
        )
        return [frozenset(paths.difference(missing)) for missing in subsets]


SYSTEM_TURN = TurnMapping(("system",), "system", optional=("system",))
LAYOUTS = (
    RecordLayout("turn", (TurnMapping(("text",), role_field="role"),)),
    RecordLayout("message", (TurnMapping(("content",), role_field="role"),)),
    RecordLayout(
        "messages",
        (SYSTEM_TURN, TurnMapping(("content",), role_field="role", each="messages")),
    ),
    RecordLayout(
        "speakers",
        (SYSTEM_TURN, TurnMapping(("value",), role_field="from", each="conversations")),
        {"human": "user", "gpt": "assistant"},
    ),
    RecordLayout(
        "completion",
        (
            SYSTEM_TURN,
            TurnMapping(("prompt",), "user"),
            TurnMapping(("completion",), "assistant"),
        ),
    ),
    RecordLayout(
        "response",
        (
            SYSTEM_TURN,
            TurnMapping(("prompt",), "user"),
            TurnMapping(("response",), "assistant"),
        ),
    ),
    RecordLayout(
        "question",
        (
            SYSTEM_TURN,
            TurnMapping(("question",), "user"),
            TurnMapping(("answer",), "assistant"),
        ),
    ),
    RecordLayout(
        "instruction",
        (
            SYSTEM_TURN,
            TurnMapping(("instruction", "input"), "user", optional=("input",)),
            TurnMapping(("output",), "assistant"),
        ),
    ),
)


def to_json_record(*columns: Column | str) -> Column:
    """Serialize typed columns as a JSON record. Null fields are preserved because they are part of its schema."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def _field_paths(value: Column, prefix: Column, depth: int) -> Column:
    """Return an object's field paths up to `depth`, as `a`, `a.b`, or `a[].b` for objects in an array."""

    def entry_paths(entry: Column) -> Column:
        path = concat(prefix, entry["key"])
        if depth == 1:
            return array(path)
        elements = coalesce(
            try_variant_get(entry["value"], "$", "array<variant>"), array()
        )
        array_paths = transform(
            elements,
            lambda element: _field_paths(element, concat(path, lit("[].")), depth - 1),
        )
        object_paths = _field_paths(entry["value"], concat(path, lit(".")), depth - 1)
        return concat(array(path), object_paths, flatten(array_paths))

    entries = map_entries(try_variant_get(value, "$", "map<string, variant>"))
    return coalesce(flatten(transform(entries, entry_paths)), array())


def _schema_fingerprint(paths: Column) -> Column:
    return xxhash64(sort_array(paths))


def with_layout(
    records: DataFrame, layouts: Sequence[RecordLayout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON `record`, adding `parsed`, `schema_fingerprint` and the `layout` name (null if unknown).

    Only paths used by a layout are hashed, so ids and other metadata do not affect layout detection.
    """
    schemas = [
        (schema, layout.name) for layout in layouts for schema in layout.shapes()
    ]
    if len(dict(schemas)) < len(schemas):
        raise ValueError("two layouts claim the same fields")
    known_paths = sorted(set().union(*dict(schemas)))
    paths = _field_paths(
        col("parsed"), lit(""), 1 + max(path.count(".") for path in known_paths)
    )
    fingerprints = array(
        *[_schema_fingerprint(lit(sorted(schema))) for schema, _ in schemas]
    )
    layout_by_fingerprint = map_from_arrays(
        fingerprints, lit([name for _, name in schemas])
    )
    return (
        records.withColumn("parsed", try_parse_json("record"))
        .withColumn(
            "schema_fingerprint",
            _schema_fingerprint(array_intersect(paths, lit(known_paths))),
        )
        .withColumn(
            "layout", try_element_at(layout_by_fingerprint, col("schema_fingerprint"))
        )
    )


def _extract_turns(record: Column, layout: RecordLayout) -> Column:
    def extract_turn(source: Column, mapping: TurnMapping) -> Column:
        def get_field(name: str) -> Column:
            return try_variant_get(source, f"$.{name}", "string")

        role = raw_role = (
            lit(mapping.role)
            if mapping.role
            else coalesce(get_field(mapping.role_field), lit(""))
        )
        for source_role, canonical_role in layout.role_names.items():
            role = when(raw_role == source_role, canonical_role).otherwise(role)
        texts = array_remove(array(*map(get_field, mapping.text_fields)), "")
        return struct(role.alias("role"), array_join(texts, "\n\n").alias("text"))

    def apply_mapping(mapping: TurnMapping) -> Column:
        sources = (
            try_variant_get(record, f"$.{mapping.each}", "array<variant>")
            if mapping.each
            else array(record)
        )
        turns = transform(sources, lambda source: extract_turn(source, mapping))
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if set(mapping.text_fields) <= set(mapping.optional)
            else turns
        )

    return concat(*map(apply_mapping, layout.turns))


def normalize_turns(
    records: DataFrame, layouts: Sequence[RecordLayout] = LAYOUTS
) -> DataFrame:
    """Explode `records(conv_id, turn, record)` into `(conv_id, turn, step, role, text)`; `step` indexes a record's turns."""
    turns = coalesce(
        *[
            when(col("layout") == layout.name, _extract_turns(col("parsed"), layout))
            for layout in layouts
        ]
    )
    return (
        with_layout(records.select("conv_id", "turn", "record"), layouts)
        .select("conv_id", "turn", posexplode(turns).alias("step", "said"))
        .select("conv_id", "turn", "step", "said.role", "said.text")
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def _loss_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["header"])
        end = start + length(turn["body"])
        updated_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == TRAINED_ROLE, updated_spans).otherwise(
            acc["spans"]
        )
        return struct((end + len(TURN_END)).alias("length"), spans.alias("spans"))

    initial = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return aggregate(turns, initial, accumulate_spans)["spans"]


def format_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render canonical turns as `(conv_id, part, formatted, loss_spans)`.

    To reconstruct a conversation, concatenate its parts in order, nulls last. `loss_spans` holds the `(start, end)`
    offsets of the assistant's texts within `formatted`, in code points, zero-based and end-exclusive.
    """
    sorted_turns = sort_array(collect_list(struct("turn", "step", "role", "text")))
    parts = turns.groupBy(
        "conv_id", floor(col("turn") / turns_per_part).alias("part")
    ).agg(sorted_turns.alias("turns"))

    def render_turn(turn: Column) -> Column:
        header = concat(lit(TURN_START), url_encode(turn["role"]), lit("\n"))
        return struct(
            turn["role"].alias("role"),
            header.alias("header"),
            escape(turn["text"]).alias("body"),
        )

    formatted_turns = transform(
        "turns", lambda turn: concat(turn["header"], turn["body"], lit(TURN_END))
    )
    return parts.withColumn("turns", transform("turns", render_turn)).select(
        "conv_id",
        "part",
        array_join(formatted_turns, "").alias("formatted"),
        _loss_spans(col("turns")).alias("loss_spans"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text into an array of `(role, text)` turns."""

    def parse_turn(turn: Column) -> Column:
        lines = split(turn, "\n", 2)
        return struct(
            url_decode(lines[0]).alias("role"), unescape(lines[1]).alias("text")
        )

    return transform(
        regexp_extract_all(
            formatted, lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E"), 1
        ),
        parse_turn,
    )


def extract_loss_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped text of each loss span."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substring(formatted, span["start"] + 1, span["end"] - span["start"])
        ),
    )
