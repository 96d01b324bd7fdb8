"""Normalize chat records of various layouts into canonical turns, and format them as training text with a loss mask.

A record's layout is detected from its fingerprint, a hash of its nested field paths. Only paths that identify some
layout are hashed, so ids, scores and other extra fields do not affect detection. The fingerprint selects a
declarative field mapping. All logic uses Spark expressions, and only conversations that span multiple records
require a shuffle.
"""

import hashlib
import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from spatecast.functions.lists import evaluate_once, collect_sorted_structs
from spatecast.functions.naming import let, unique_column_name
from spatecast.llm.columns import null_to_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"
_JSON_STRING_LIMIT = 20_000_000
# All control tokens share this prefix. In escaped text it is always followed by a backslash, so a different
# suffix can unambiguously encode a line break in a role.
_CONTROL = "<|"
_ESCAPED_CONTROL = "<|\\"
_ESCAPED_LINE_BREAK = "<|n"


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(
        null_to_empty(role).alias("role"), null_to_empty(text).alias("text")
    )


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at ``path``, concatenating the elements for an array path such as ``content[].text``."""
    array_path, separator, element_path = path.partition("[].")
    if separator:
        parts = F.try_variant_get(value, f"$.{array_path}", "array<variant>")
        return F.array_join(
            F.transform(parts, lambda part: _extract_text(part, element_path)), ""
        )
    return F.try_variant_get(value, f"$.{path}", "string")


@dataclass(frozen=True)
class Turn:
    """Mapping for one turn with a fixed role. The texts present at ``paths`` are joined with blank lines."""

    role: str
    paths: Sequence[str]

    def read(self, record: Column) -> Column:
        texts = F.array_compact(
            F.array(*(_extract_text(record, path) for path in self.paths))
        )
        turn = _make_turn(
            F.lit(self.role), F.array_join(F.array_remove(texts, ""), "\n\n")
        )
        return F.when(F.size(texts) > 0, F.array(turn)).otherwise(F.array())


@dataclass(frozen=True)
class Message:
    """Mapping for one turn, with its role at the ``role`` path and its text at the first non-null path in ``texts``."""

    role: str
    texts: Sequence[str]
    renamed_roles: Mapping[str, str] = field(default_factory=dict)

    def read(self, record: Column) -> Column:
        role = _extract_text(record, self.role)
        mapped_role = F.coalesce(
            *(F.when(role == old, new) for old, new in self.renamed_roles.items()), role
        )
        return F.array(
            _make_turn(
                mapped_role,
                F.coalesce(*(_extract_text(record, path) for path in self.texts)),
            )
        )


@dataclass(frozen=True)
class TurnList:
    """Mapping that applies ``message`` to each element of the array at ``path``, producing one turn per element."""

    path: str
    message: Message

    def read(self, record: Column) -> Column:
        messages = F.try_variant_get(record, f"$.{self.path}", "array<variant>")
        return F.coalesce(
            F.flatten(F.transform(messages, self.message.read)), F.array()
        )


@dataclass(frozen=True)
class Layout:
    """Matches records that have every marker path in ``marks`` and no other layout's markers except ``tolerated``."""

    name: str
    marks: Sequence[str]
    turns: Sequence[Turn | Message | TurnList]
    tolerated: Sequence[str] = ()


_SYSTEM_TURN = Turn("system", ["system"])
_CONTENT = Message("role", ["content"])
_CONTENT_PARTS = Message("role", ["content[].text", "content"])
_FROM_VALUE_MESSAGE = Message("from", ["value"], {"human": "user", "gpt": "assistant"})


def _prompt_response_layout(
    name: str, prompt_paths: Sequence[str], response_path: str
) -> Layout:
    turns = _SYSTEM_TURN, Turn("user", prompt_paths), Turn("assistant", [response_path])
    return Layout(
        name, [prompt_paths[0], response_path], turns, tolerated=["role", "text"]
    )


def _message_list_layout(name: str, path: str, message: Message) -> Layout:
    """Build a layout that requires the role and text keys, so a list with other keys is never read as empty turns."""
    marker_paths = [
        f"{path}[].{key.partition('.')[0]}" for key in (message.role, *message.texts)
    ]
    return Layout(
        name,
        marker_paths,
        [_SYSTEM_TURN, TurnList(path, message)],
        tolerated=["prompt", "role", "text"],
    )


LAYOUTS = (
    _prompt_response_layout("prompt_completion", ["prompt"], "completion"),
    _prompt_response_layout("prompt_response", ["prompt"], "response"),
    _prompt_response_layout("question_answer", ["question"], "answer"),
    _prompt_response_layout("instruction_output", ["instruction", "input"], "output"),
    _prompt_response_layout(
        "instruction_response", ["instruction", "context"], "response"
    ),
    _message_list_layout("messages", "messages", _CONTENT),
    _message_list_layout("message_parts", "messages", _CONTENT_PARTS),
    _message_list_layout("messages_from_value", "messages", _FROM_VALUE_MESSAGE),
    _message_list_layout("from_value", "conversations", _FROM_VALUE_MESSAGE),
    _message_list_layout("conversations", "conversations", _CONTENT),
    _message_list_layout("conversation_parts", "conversations", _CONTENT_PARTS),
    _message_list_layout(
        "dialog",
        "dialog.turns",
        Message("speaker", ["utterance"], {"bot": "assistant"}),
    ),
    Layout("single_turn", ["role", "text"], [Message("role", ["text"])]),
)


def field_paths(record: Column, max_depth: int) -> Column:
    """Return the sorted paths of a variant's non-null values up to ``max_depth``, such as ``messages[].role``."""

    def to_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        entries = F.map_entries(
            F.try_variant_get(parent["value"], "$", "map<string, variant>")
        )
        elements = F.try_variant_get(parent["value"], "$", "array<variant>")
        children = F.coalesce(
            F.transform(
                entries,
                lambda entry: to_node(
                    F.concat_ws(".", parent["path"], entry["key"]), entry["value"]
                ),
            ),
            F.transform(
                elements,
                lambda element: to_node(
                    F.concat_ws("", parent["path"], F.lit("[]")), element
                ),
            ),
            F.array(),
        )
        return F.filter(
            children,
            lambda child: child["value"].isNotNull()
            & ~F.is_variant_null(child["value"]),
        )

    def collect_paths(parents: Column, remaining_depth: int) -> Column:
        level = F.flatten(F.transform(parents, get_children))
        if remaining_depth == 1:
            return level["path"]
        return let(
            level,
            lambda nodes: F.concat(
                nodes["path"], collect_paths(nodes, remaining_depth - 1)
            ),
        )

    return F.sort_array(
        F.array_distinct(
            collect_paths(
                F.array(to_node(F.lit(None).cast("string"), record)), max_depth
            )
        )
    )


def _subsets(paths: Sequence[str]) -> Iterable[tuple[str, ...]]:
    return chain.from_iterable(
        combinations(paths, size) for size in range(len(paths) + 1)
    )


def _layout_names_by_fingerprint(layouts: Sequence[Layout]) -> dict[str, str]:
    """Map each fingerprint to the name of the layout it identifies."""
    names = {}
    for layout in layouts:
        for extra_paths in _subsets(layout.tolerated):
            fingerprint = hashlib.sha256(
                "\n".join(sorted({*layout.marks, *extra_paths})).encode()
            ).hexdigest()
            if names.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"The layouts {names[fingerprint]} and {layout.name} cannot be told apart."
                )
    return names


def _as_variant(df: DataFrame, column: str) -> Column:
    if (schema := df.select(column).schema)[0].dataType != StringType():
        # Variants do not support NullType, so cast those fields to string.
        (cast_field,) = StructType.fromJson(
            json.loads(re.sub(r'(?<=[tT]ype":)"void"', '"string"', schema.json()))
        )
        return F.to_variant_object(F.col(column).cast(cast_field.dataType))
    # Only from_json, the slower of Spark's JSON parsers, has a configurable string length limit.
    wrapped_json = F.concat(F.lit('{"record":'), column, F.lit("}"))
    long_record = F.from_json(
        wrapped_json, "record variant", {"maxStringLen": str(2**31 - 1)}
    )["record"]
    error = F.raise_error(
        F.format_string(
            "A record of %d bytes is too large or not JSON.", F.octet_length(column)
        )
    )
    is_long = F.octet_length(column) > _JSON_STRING_LIMIT
    return F.when(is_long, F.coalesce(long_record, error)).otherwise(
        F.try_parse_json(column)
    )


def with_turns(
    records_df: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    record_column: str = "record",
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and canonical ``turns`` columns for each record (a JSON string or a struct).

    Null fields are treated as missing. A message's missing role or text becomes an empty string if another message
    in the same list has that key. Records that are null, are invalid JSON, or do not match exactly one layout are
    kept with null ``layout`` and ``turns``. Large records are never silently dropped: a record over Spark's 128 MB
    variant limit raises an error, as does an unparseable record over 20 MB. Duplicate records give identical
    results, other columns are preserved, and empty input yields empty output.
    """
    marker_paths = sorted({path for layout in layouts for path in layout.marks})
    max_depth = max(1 + path.count(".") + path.count("[]") for path in marker_paths)
    layout_lookup = F.create_map(
        *map(F.lit, chain.from_iterable(_layout_names_by_fingerprint(layouts).items()))
    )

    parsed_column = unique_column_name(records_df, "parsed")
    hash_column = unique_column_name(records_df, "hashed_paths")
    df = records_df.select(
        "*", evaluate_once(**{parsed_column: _as_variant(records_df, record_column)})
    )
    matched_paths = F.array_intersect(
        field_paths(F.col(parsed_column), max_depth), F.lit(marker_paths)
    )
    df = df.select(
        "*",
        evaluate_once(**{hash_column: F.sha2(F.array_join(matched_paths, "\n"), 256)}),
    )
    layout_name = F.try_element_at(layout_lookup, F.col(hash_column))
    cases = (
        F.when(
            layout_name == layout.name,
            F.concat(*(mapping.read(F.col(parsed_column)) for mapping in layout.turns)),
        )
        for layout in layouts
    )
    columns = {
        "fingerprint": F.col(hash_column),
        "layout": layout_name,
        "turns": F.coalesce(*cases).cast(_TURNS_SCHEMA),
    }
    return df.withColumns(columns).drop(parsed_column, hash_column)


def collect_turns(
    records_df: DataFrame, id_column: str = "conv_id", order_column: str = "turn"
) -> DataFrame:
    """Group records into one row per conversation id, concatenating their ``turns`` sorted by ``order_column``.

    Null ids form one group. Null order values sort last, ties are broken by role and text, and duplicate records
    produce duplicate turns. If any record has null ``turns``, the conversation's ``turns`` is null. Other columns
    are dropped, and empty input yields empty output.
    """
    records = collect_sorted_structs(
        F.isnull(order_column).alias("is_last"),
        F.col(order_column).alias("order"),
        "turns",
    )
    return records_df.groupBy(id_column).agg(F.flatten(records["turns"]).alias("turns"))


def escape(text: Column) -> Column:
    """Escape all control tokens in ``text``. Use ``unescape`` to restore the original."""
    return F.replace(text, F.lit(_CONTROL), F.lit(_ESCAPED_CONTROL))


def unescape(text: Column) -> Column:
    """Restore the control tokens escaped by ``escape``."""
    return F.replace(text, F.lit(_ESCAPED_CONTROL), F.lit(_CONTROL))


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling. Appending to an array would be quadratic in conversation length."""

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
        values,
        add_shifted,
    )


def _loss_spans(parts: Column) -> Column:
    """Return the byte span of each ``is_trained`` part's body within the formatted text."""

    def build_span(part: Column, end: Column) -> Column:
        length = F.octet_length(part["body"])
        start = end - len(TURN_END) - length
        return F.when(
            part["is_trained"], F.struct(start.alias("start"), length.alias("length"))
        )

    sizes = F.transform(
        parts,
        lambda part: F.octet_length(part["head"])
        + F.octet_length(part["body"])
        + len(TURN_END),
    )
    return F.array_compact(F.zip_with(parts, let(sizes, _prefix_sums), build_span))


def with_formatted_text(
    conversations_df: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Render ``turns`` into a ``formatted`` column, and add ``loss_spans`` covering the texts of ``trained_role``.

    Each turn is rendered as ``TURN_START``, the role, a line break, the full text and ``TURN_END``. Control tokens
    in roles and texts are escaped to prevent turn injection. Each span has a zero-based ``start`` and a ``length``,
    both in UTF-8 bytes. A null role or text is treated as empty, empty ``turns`` yields an empty string, and null
    ``turns`` yields nulls. Duplicate turns and other columns are preserved, and empty input yields empty output.
    """

    def format_turn(turn: Column) -> Column:
        role = F.replace(
            escape(null_to_empty(turn["role"])), F.lit("\n"), F.lit(_ESCAPED_LINE_BREAK)
        )
        return F.struct(
            F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("head"),
            escape(null_to_empty(turn["text"])).alias("body"),
            (turn["role"] == trained_role).alias("is_trained"),
        )

    parts_column = unique_column_name(conversations_df, "parts")
    df = conversations_df.select(
        "*", evaluate_once(**{parts_column: F.transform("turns", format_turn)})
    )
    formatted_turns = F.transform(
        parts_column, lambda part: F.concat(part["head"], part["body"], F.lit(TURN_END))
    )
    columns = {
        "formatted": F.array_join(formatted_turns, ""),
        "loss_spans": _loss_spans(F.col(parts_column)),
    }
    return df.withColumns(columns).drop(parts_column)


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text back into its original turns."""

    def parse_turn(segment: Column) -> Column:
        newline_pos = F.instr(segment, "\n")
        role = F.replace(
            F.left(segment, newline_pos - 1), F.lit(_ESCAPED_LINE_BREAK), F.lit("\n")
        )
        text = F.substring(
            segment, newline_pos + 1, F.length(segment) - newline_pos - len(TURN_END)
        )
        return _make_turn(unescape(role), unescape(text))

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by ``loss_spans``, in order."""

    def extract_span(data: Column, span: Column) -> Column:
        return unescape(
            F.substring(data, span["start"] + 1, span["length"]).cast("string")
        )

    return let(
        formatted.cast("binary"),
        lambda data: F.transform(loss_spans, lambda span: extract_span(data, span)),
    )
