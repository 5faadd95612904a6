"""Normalise JSON records with different layouts into canonical chat turns.

A record's fingerprint is a hash of its nested field paths. Each fingerprint is matched once against
a list of declared layouts, and the matching layout maps fields to turns. Supporting another dataset
only requires declaring another ``Layout``.

Records are parsed once, by Spark. Python receives only their *outlines* (brackets and field names,
with values stripped) and extracts the paths of each distinct outline. ``schema_of_variant`` is not
suitable here because it omits the fields of arrays whose elements have mixed types.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineflow.functions.columns import case_when
from lineflow.llm.frames import temp_column_name, bind_once, expand_struct

_FINGERPRINT_CACHE_SIZE = 100_000

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches a string value, a field name, or other non-bracket text. Only field names are captured.
_BETWEEN_BRACKETS_PATTERN = (
    rf'{_JSON_STRING_PATTERN}(?!\s*+:)|({_JSON_STRING_PATTERN})|[^"{{}}\[\]]++'
)
_OUTLINE_TOKEN_PATTERN = re.compile(f"{_JSON_STRING_PATTERN}|.")


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed ``role``, whose content is read from the field named by ``text``.

    The ``addition`` field, if non-empty, is appended after a blank line. An ``optional`` turn is
    omitted if its content is empty.
    """

    role: str
    text: str
    addition: str | None = None
    optional: bool = False

    def paths(self) -> set[str]:
        return set() if self.optional else {self.text}

    def turns(self, record: Column) -> Column:
        fields = filter(None, [self.text, self.addition])
        text = F.concat_ws(
            "\n\n",
            *(F.nullif(_get_text_field(record, name), F.lit("")) for name in fields),
        )
        turns = F.array(F.struct(F.lit(self.role).alias("role"), text.alias("text")))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns


@dataclass(frozen=True)
class Messages:
    """One turn per element of the array at ``path``, read from the fields ``role`` and ``text``.

    ``roles`` maps source role names to canonical ones. The text may be a list of parts, whose
    ``text`` fields are concatenated.
    """

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        return {f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"}

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _get_text_field(message, self.role)
            if self.roles:
                mapped_role = case_when(
                    role, {old: F.lit(new) for old, new in self.roles.items()}
                )
                role = F.coalesce(mapped_role, role)
            parts = F.try_variant_get(
                message, f"$.{self.text}", "array<struct<text: string>>"
            )
            text = F.coalesce(
                F.array_join(parts.text, ""), _get_text_field(message, self.text)
            )
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.try_variant_get(record, f"$.{self.path}", "array<variant>"), to_turn
        )


@dataclass(frozen=True)
class Layout:
    """The ordered ``parts`` that produce a record's turns. Nested fields use dot notation."""

    name: str
    parts: Sequence[Turn | Messages]

    def paths(self) -> set[str]:
        """Return the field paths required to match this layout."""
        return set().union(*(part.paths() for part in self.parts))


_SYSTEM_TURN = Turn("system", "system", optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# Layouts commonly used by public instruction and chat datasets.
LAYOUTS = (
    Layout("messages", [_SYSTEM_TURN, Messages("messages", "role", "content")]),
    Layout(
        "conversations",
        [_SYSTEM_TURN, Messages("conversations", "from", "value", _ROLE_ALIASES)],
    ),
    Layout(
        "contents", [_SYSTEM_TURN, Messages("contents", "role", "parts", _ROLE_ALIASES)]
    ),
    Layout(
        "instruction_output",
        [
            _SYSTEM_TURN,
            Turn("user", "instruction", addition="input"),
            Turn("assistant", "output"),
        ],
    ),
    Layout(
        "instruction_response",
        [
            _SYSTEM_TURN,
            Turn("user", "instruction", addition="context"),
            Turn("assistant", "response"),
        ],
    ),
    Layout(
        "prompt_completion",
        [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "completion")],
    ),
    Layout(
        "prompt_response",
        [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "response")],
    ),
    Layout(
        "question_answer",
        [_SYSTEM_TURN, Turn("user", "question"), Turn("assistant", "answer")],
    ),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (``role``, ``text``) to each JSON ``record``.

    A layout matches if the record has all of its required paths; extra fields are allowed. If
    several match, the one with the most paths is used, with ties broken by declaration order. Null
    roles and texts become empty strings, and texts are never truncated. If none matches, layout
    and turns are null; count those rows by fingerprint to find missing layouts. A null or invalid
    record also has a null fingerprint. Rows are processed independently, empty input gives empty
    output, and existing columns with the output names are replaced.
    """
    layout_paths = sorted(
        ((layout.name, layout.paths()) for layout in layouts),
        key=lambda pair: -len(pair[1]),
    )
    result_type = pa.struct({"fingerprint": pa.string(), "layout": pa.string()})

    @F.arrow_udf("fingerprint string, layout string")
    def detect_layouts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        layout_cache: dict[str, str | None] = {}

        def match_outline(outline: bytes) -> tuple[str, str | None]:
            paths = extract_field_paths(outline.decode(errors="replace"))
            fingerprint = blake2b(
                json.dumps(sorted(paths)).encode(), digest_size=8
            ).hexdigest()
            if fingerprint not in layout_cache:
                layout_cache[fingerprint] = next(
                    (name for name, required in layout_paths if required <= paths), None
                )
            return fingerprint, layout_cache[fingerprint]

        for batch in batches:
            if len(layout_cache) > _FINGERPRINT_CACHE_SIZE:
                layout_cache.clear()
            outlines = batch.cast(pa.large_binary()).dictionary_encode()
            matches = pa.array(
                map(match_outline, outlines.dictionary.to_pylist()), result_type
            )
            yield matches.take(outlines.indices)

    def extract_turns(record: Column) -> Column:
        turns_by_layout = {
            layout.name: F.concat(*(p.turns(record) for p in layout.parts))
            for layout in layouts
        }
        return case_when("layout", turns_by_layout)

    parsed_col = temp_column_name()
    outline = F.when(
        F.isnotnull(parsed_col),
        F.regexp_replace("record", _BETWEEN_BRACKETS_PATTERN, "$1"),
    )
    records = expand_struct(
        records.withColumn(parsed_col, _parse_json_strict("record")),
        detect_layouts(outline),
    )
    return records.withColumn("turns", extract_turns(F.col(parsed_col))).drop(
        parsed_col
    )


def extract_field_paths(outline: str) -> set[str]:
    """Return the path of every field in a JSON outline, such as ``messages[].role``."""
    paths, parent_stack, path = set(), [], ""
    for token in _OUTLINE_TOKEN_PATTERN.findall(outline):
        if token in ("[", "{"):
            parent_stack.append(path)
            path += "[]" if token == "[" else ""
        elif token in ("]", "}"):
            path = parent_stack.pop()
        else:
            name = json.loads(token)
            path = f"{parent_stack[-1]}.{name}" if parent_stack[-1] else name
            paths.add(path)
    return paths


def _parse_json_strict(column_name: str) -> Column:
    """Parse a column as a variant, returning null unless it holds exactly one JSON value.

    Spark's parser ignores trailing content, so the text is wrapped in an array with its own hash
    appended as a sentinel.
    """
    sentinel = F.xxhash64(column_name)
    wrapped = F.concat(
        F.lit("["), F.col(column_name), F.lit(","), sentinel.cast("string"), F.lit("]")
    )

    def unwrap(array: Column) -> Column:
        is_single_value = F.try_variant_get(array, "$[1]", "long") == sentinel
        return F.when(is_single_value, F.try_variant_get(array, "$[0]", "variant"))

    return bind_once(F.try_parse_json(wrapped), unwrap)


def _get_text_field(record: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(record, f"$.{path}", "string"), F.lit(""))
