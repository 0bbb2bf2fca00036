"""Render canonical chat turns as training text with a loss mask, and parse rendered text back into turns."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    concat,
    create_map,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)

from leaselens.functions.columns import ColumnOrName, to_column
from leaselens.llm.chat_layouts import LAYOUTS, Layout, canonical_turns

# Opening and closing control strings for each role.
MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    r"""Renders each turn as its role's opening marker, its text, the closing marker and a newline.

    A role without markers is rendered as ``other[0] + role + other[1] + text + other[2]``.
    Text is escaped by doubling backslashes and inserting a backslash after the first character of every
    control string: ``</s>`` becomes ``<\/s>``. Escaping is lossless and prevents text from closing or injecting a turn.
    """

    markers: Mapping[str, tuple[str, str]] = field(default_factory=MARKERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self._controls()
        if len(set(controls)) < len(controls) or any(
            len(control) < 2 or "\\" in control for control in controls
        ):
            raise ValueError(
                "control strings must differ, have two characters or more, and hold no backslash"
            )

    def render(self, turns: ColumnOrName) -> Column:
        """Render an array of turns as a single string."""
        texts = transform(
            self._pieces(turns),
            lambda segment: concat(segment.head, segment.body, segment.tail),
        )
        return array_join(texts, "")

    def loss_spans(self, turns: ColumnOrName) -> Column:
        """Return the 0-based ``start`` and ``length``, in code points, of each trained turn's text in the rendered string."""

        def build_span(segment: Column, end: Column) -> Column:
            start = end - F.length(segment.tail) - F.length(segment.body)
            length = F.length(segment.body)
            return when(
                segment.is_trained, struct(start.alias("start"), length.alias("length"))
            )

        def build_spans(segments: Column) -> Column:
            lengths = transform(
                segments,
                lambda segment: F.length(
                    concat(segment.head, segment.body, segment.tail)
                ),
            )
            return array_compact(zip_with(segments, _prefix_sums(lengths), build_span))

        # Wrap in a single-element array so the segments are evaluated only once.
        return transform(array(self._pieces(turns)), build_spans)[0]

    def parse(self, text: ColumnOrName) -> Column:
        """Parse rendered text back into an array of turns."""
        opener_pattern = _alternation_pattern(
            [opener for opener, _ in self.markers.values()]
        )
        role_pattern = re.escape(self.other[0]) + _capture_until_pattern(
            [self.other[1]]
        )
        body_pattern = _capture_until_pattern(
            [f"{closer}\n" for *_, closer in [*self.markers.values(), self.other]]
        )
        pattern = lit(f"(?s)(?:({opener_pattern})|{role_pattern}){body_pattern}")
        indexed_names = enumerate(["head", "role", "body"], 1)
        groups = (
            regexp_extract_all(text, pattern, index).alias(name)
            for index, name in indexed_names
        )
        role_by_opener = _map_literal(
            {opener: role for role, (opener, _) in self.markers.items()}
        )

        def match_to_turn(match: Column) -> Column:
            role = coalesce(role_by_opener[match["head"]], self.unescape(match["role"]))
            return struct(
                role.alias("role"), self.unescape(match["body"]).alias("text")
            )

        return transform(arrays_zip(*groups), match_to_turn)

    def trained_text(self, text: ColumnOrName, spans: ColumnOrName) -> Column:
        """Unescape the text covered by the loss spans and concatenate it without separators."""
        span_texts = transform(
            spans,
            lambda span: to_column(text).substr(span["start"] + 1, span["length"]),
        )
        return array_join(
            transform(span_texts, lambda span_text: self.unescape(span_text)), ""
        )

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in the text."""
        reserved = ["\\", *self._controls()]
        return regexp_replace(
            text,
            f"(?s)(?=[{_first_chars(reserved)}])(?={_alternation_pattern(reserved)}).",
            r"$0\\",
        )

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def _controls(self) -> list[str]:
        return [
            control
            for group in [*self.markers.values(), self.other]
            for control in group
        ]

    def _pieces(self, turns: ColumnOrName) -> Column:
        openers, closers = (
            _map_literal({role: pair[i] for role, pair in self.markers.items()})
            for i in (0, 1)
        )
        role_prefix, text_prefix, text_suffix = map(lit, self.other)

        def build_segment(turn: Column) -> Column:
            role, text = (coalesce(turn[name], lit("")) for name in ("role", "text"))
            return struct(
                coalesce(
                    openers[role], concat(role_prefix, self.escape(role), text_prefix)
                ).alias("head"),
                self.escape(text).alias("body"),
                concat(coalesce(closers[role], text_suffix), lit("\n")).alias("tail"),
                role.isin(*self.trained_roles).alias("is_trained"),
            )

        return transform(turns, build_segment)


def format_chats(
    df: DataFrame,
    key_cols: Sequence[str],
    record_col: ColumnOrName = "record",
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Format each record for training and return its key columns, ``fingerprint``, ``layout``, ``text`` and ``loss_spans``.

    Records are parsed by ``canonical_turns``, which also provides ``unmapped_fields``. If the turns are null, so
    are the text and spans. Empty turns are rendered like any other, and empty input gives empty output. Each record
    is processed independently, regardless of length, with no shuffle. Other non-key columns are ignored.
    """
    return canonical_turns(df, key_cols, record_col, layouts).select(
        *key_cols,
        "fingerprint",
        "layout",
        template.render("turns").alias("text"),
        template.loss_spans("turns").alias("loss_spans"),
        "unmapped_fields",
    )


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan. Appending to an array would take quadratic time."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - stride), lit(0)))

    return aggregate(
        sequence(lit(0), F.length(F.bin(array_size(values))) - 1), values, scan_step
    )


def _alternation_pattern(strings: Sequence[str]) -> str:
    return "|".join(map(re.escape, strings))


def _first_chars(strings: Sequence[str]) -> str:
    """Return the strings' first characters for a regex character class, a much cheaper pre-check than the alternation."""
    return re.escape("".join(sorted({string[0] for string in strings})))


def _capture_until_pattern(delimiters: Sequence[str]) -> str:
    """Build a non-backtracking regex that captures everything up to the first delimiter, then consumes the delimiter."""
    return f"((?:[^{_first_chars(delimiters)}]++|(?!{_alternation_pattern(delimiters)}).)*+)(?:{_alternation_pattern(delimiters)})"


def _map_literal(mapping: Mapping[str, str]) -> Column:
    return create_map(*(lit(text) for pair in mapping.items() for text in pair))
