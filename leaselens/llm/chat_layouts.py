"""Normalize chat records with different JSON layouts into canonical turns.

A record's *fingerprint* is a hash of its nested field paths, such as ``messages[].role``. A ``Layout``
declares which fields hold the turns. Both the fingerprints it matches and the Spark expression that
parses it are derived from that declaration, so a new layout needs no parsing code.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from leaselens.functions.columns import ColumnOrName, to_column
from leaselens.llm.columns import text_bytes
from leaselens.llm.memory import use_small_batches

_FINGERPRINT_DIGITS = 16
_JSON_OPTIONS = {"maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed ``role``. Its text is the values of ``fields``, joined by blank lines.

    The turn is omitted if all of its fields are optional and null.
    """

    role: str
    fields: tuple[str, ...]


@dataclass(frozen=True)
class Messages:
    """An array of messages at ``path``, one turn per element. ``role`` and ``text`` are paths within an element.

    ``user`` and ``assistant`` are the layout's names for those roles; other roles pass through unchanged. If ``text``
    traverses an array of content blocks, set ``plain`` to that array's field name to also accept a plain string there.
    """

    path: str
    role: str
    text: str
    user: str = "user"
    assistant: str = "assistant"
    plain: str | None = None

    @property
    def fields(self) -> tuple[str, ...]:
        return tuple(
            f"{self.path}[].{field}"
            for field in (self.role, self.text, self.plain)
            if field
        )


@dataclass(frozen=True)
class Exchanges:
    """Chat history as an array of arrays at ``path``. Each inner array alternates user and assistant turns."""

    path: str

    @property
    def fields(self) -> tuple[str, ...]:
        return (f"{self.path}[][]",)


@dataclass(frozen=True)
class Layout:
    """A chat record layout: the ordered ``parts`` that produce its turns, and its ``optional`` field paths."""

    name: str
    parts: tuple[Turn | Messages | Exchanges, ...]
    optional: tuple[str, ...] = ()

    @property
    def paths(self) -> set[str]:
        return {path for part in self.parts for path in part.fields} | set(
            self.optional
        )

    def fingerprints(self) -> list[str]:
        """Return one fingerprint for each subset of the optional fields."""
        subsets = (
            omitted
            for size in range(len(self.optional) + 1)
            for omitted in combinations(self.optional, size)
        )
        return [_hash_paths(self.paths - set(omitted)) for omitted in subsets]


_SYSTEM_TURN = Turn("system", ("system",))

LAYOUTS = (
    # A top-level prompt usually duplicates the first message, so it produces no turn.
    Layout(
        "messages",
        (_SYSTEM_TURN, Messages("messages", "role", "content")),
        ("system", "messages[].name", "prompt"),
    ),
    Layout(
        "mixed_content",
        (_SYSTEM_TURN, Messages("messages", "role", "content[].text", plain="content")),
        ("system", "messages[].content[].type"),
    ),
    Layout(
        "content_blocks",
        (_SYSTEM_TURN, Messages("messages", "role", "content[].text")),
        ("system", "messages[].content[].type"),
    ),
    Layout(
        "from_value",
        (_SYSTEM_TURN, Messages("conversations", "from", "value", "human", "gpt")),
        ("system",),
    ),
    Layout("parts", (Messages("contents", "role", "parts[].text", assistant="model"),)),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            Exchanges("history"),
            Turn("user", ("instruction", "input")),
            Turn("assistant", ("output",)),
        ),
        ("system", "input", "history[][]"),
    ),
    Layout(
        "instruction_response",
        (
            _SYSTEM_TURN,
            Turn("user", ("instruction", "context")),
            Turn("assistant", ("response",)),
        ),
        ("system", "context"),
    ),
    Layout(
        "prompt_completion",
        (_SYSTEM_TURN, Turn("user", ("prompt",)), Turn("assistant", ("completion",))),
        ("system",),
    ),
    Layout(
        "prompt_response",
        (_SYSTEM_TURN, Turn("user", ("prompt",)), Turn("assistant", ("response",))),
        ("system",),
    ),
    Layout(
        "question_answer",
        (Turn("user", ("context", "question")), Turn("assistant", ("answer",))),
        ("context",),
    ),
)


def canonical_turns(
    df: DataFrame,
    key_cols: Sequence[str],
    record_col: ColumnOrName = "record",
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Parse each JSON record and return its key columns, ``fingerprint``, ``layout`` and ``turns``.

    The fingerprint excludes top-level fields that no layout declares, and null ones that would prevent a match.
    ``unmapped_fields`` lists the non-null top-level fields that produce no turn. An unknown field nested in a
    known one could hold content, so such a record gets a null layout and null turns; group by fingerprint to
    find the records that need the same new layout. A record that is null or not a JSON object also gets a null
    fingerprint. Null roles and texts become empty strings, and rows are not deduplicated.

    Raises ValueError if two layouts share a fingerprint.
    """
    fingerprints = [
        fingerprint for layout in layouts for fingerprint in layout.fingerprints()
    ]
    if len(set(fingerprints)) < len(fingerprints):
        raise ValueError("two layouts have the same field paths")
    known_fields = {
        _top_level_field(path) for layout in layouts for path in layout.paths
    }
    mapped_fields = {
        fingerprint: {
            _top_level_field(path) for part in layout.parts for path in part.fields
        }
        for layout in layouts
        for fingerprint in layout.fingerprints()
    }

    @arrow_udf("fingerprint string, unmapped_fields array<string>")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            [("fingerprint", pa.string()), ("unmapped_fields", pa.list_(pa.string()))]
        )
        return pa.array(
            [
                _fingerprint_record(text.as_py(), known_fields, mapped_fields)
                for text in texts
            ],
            result_type,
        )

    use_small_batches(df.sparkSession)
    fingerprinted_df = df.select(
        struct(*key_cols).alias("keys"),
        to_column(record_col).alias("record"),
        fingerprint_udf(text_bytes(record_col)).alias("shape"),
    ).select("*", "shape.*")
    conditions = {
        layout: col("fingerprint").isin(layout.fingerprints()) for layout in layouts
    }
    layout_name = coalesce(
        *(when(cond, layout.name) for layout, cond in conditions.items())
    )
    turns = coalesce(
        *(
            when(cond, _parse_turns(col("record"), layout))
            for layout, cond in conditions.items()
        )
    )
    return fingerprinted_df.select(
        "keys.*",
        "fingerprint",
        layout_name.alias("layout"),
        turns.alias("turns"),
        "unmapped_fields",
    )


def _hash_paths(paths: Iterable[str]) -> str:
    return sha256(json.dumps(sorted(set(paths))).encode()).hexdigest()[
        :_FINGERPRINT_DIGITS
    ]


def _top_level_field(path: str) -> str:
    return path.split(".")[0].replace("[]", "")


def _fingerprint_record(
    raw: bytes, known_fields: set[str], mapped_fields: Mapping[str, set[str]]
) -> tuple[str | None, list[str] | None]:
    """Return a record's fingerprint and its non-null fields that are not in ``mapped_fields`` for that fingerprint."""
    try:
        record = json.loads(raw.decode())
        if not isinstance(record, dict):
            return None, None
        paths_by_field = {
            name: set(_paths(record[name], name))
            for name in known_fields & record.keys()
        }
    except (ValueError, RecursionError):
        return None, None
    non_null_fields = {name for name, value in record.items() if value is not None}
    fingerprint = _hash_paths(chain.from_iterable(paths_by_field.values()))
    if fingerprint not in mapped_fields:
        fingerprint = _hash_paths(
            path
            for name in non_null_fields & known_fields
            for path in paths_by_field[name]
        )
    unmapped_fields = sorted(non_null_fields - mapped_fields.get(fingerprint, set()))
    return fingerprint, [
        name.encode(errors="replace").decode() for name in unmapped_fields
    ]


def _paths(value: object, path: str) -> Iterator[str]:
    if isinstance(value, dict) and value:
        for name, child in value.items():
            yield from _paths(child, f"{path}.{name}")
    elif isinstance(value, list):
        for element in value:
            yield from _paths(element, f"{path}[]")
    else:
        yield path


def _schema_from_paths(paths: Iterable[str]) -> DataType:
    """Build a schema with a string leaf at each path. A field with conflicting types becomes a variant."""
    children: dict[str, list[str]] = {}
    for segment, _, rest in sorted(path.partition(".") for path in paths if path):
        children.setdefault(segment, []).append(rest)
    fields: dict[str, DataType] = {}
    for segment, rest in children.items():
        data_type = _schema_from_paths(rest)
        for _ in range(segment.count("[]")):
            data_type = ArrayType(data_type)
        fields[_top_level_field(segment)] = (
            VariantType() if _top_level_field(segment) in fields else data_type
        )
    return (
        StructType([StructField(*field) for field in fields.items()])
        if fields
        else StringType()
    )


def _extract_path(value: Column, path: str) -> Column:
    """Extract the value at a nested path. If the path traverses an array, concatenate its elements' strings."""
    if not path:
        return value
    segment, _, rest = path.partition(".")
    if segment.endswith("[]"):
        return array_join(
            transform(
                value[segment.removesuffix("[]")],
                lambda element: _extract_path(element, rest),
            ),
            "",
        )
    return _extract_path(value[segment], rest)


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


def _parse_turns(record: Column, layout: Layout) -> Column:
    def extract_turns(parsed: Column) -> Column:
        return concat(
            *(
                _extract_part_turns(parsed, part, layout.optional)
                for part in layout.parts
            )
        )

    # Wrap in a single-element array so the JSON is parsed once, regardless of how many fields are read.
    return transform(
        array(from_json(record, _schema_from_paths(layout.paths), _JSON_OPTIONS)),
        extract_turns,
    )[0]


def _extract_part_turns(
    parsed: Column, part: Turn | Messages | Exchanges, optional_paths: Sequence[str]
) -> Column:
    if isinstance(part, Exchanges):

        def assign_role(text: Column, index: Column) -> Column:
            return _turn_struct(
                when(index % 2 == 0, "user").otherwise("assistant"), text
            )

        exchanges = transform(
            array_compact(_extract_path(parsed, part.path)),
            lambda texts: transform(texts, assign_role),
        )
        return coalesce(flatten(exchanges), array())

    if isinstance(part, Messages):

        def message_to_turn(message: Column) -> Column:
            raw_role = _extract_path(message, part.role)
            role = (
                when(raw_role == part.user, "user")
                .when(raw_role == part.assistant, "assistant")
                .otherwise(raw_role)
            )
            if not part.plain:
                return _turn_struct(role, _extract_path(message, part.text))
            blocks = struct(
                message[part.plain]
                .try_cast(_schema_from_paths([part.text])[0].dataType)
                .alias(part.plain)
            )
            return _turn_struct(
                role,
                coalesce(
                    _extract_path(blocks, part.text),
                    message[part.plain].try_cast("string"),
                ),
            )

        return coalesce(
            transform(_extract_path(parsed, part.path), message_to_turn), array()
        )

    texts = [_extract_path(parsed, path) for path in part.fields]
    text = array_join(array_remove(array(*texts), ""), "\n\n")
    is_present = coalesce(*texts).isNotNull() | lit(
        not set(part.fields) <= set(optional_paths)
    )
    return when(is_present, array(_turn_struct(lit(part.role), text))).otherwise(
        array()
    )
