"""Format conversations as training text with a loss mask, using only Spark built-in functions."""

import re
from dataclasses import dataclass
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.values import prevent_inlining, let, or_blank, or_zero
from scorebook.llm.chat_layouts import LAYOUTS, Layouts, normalize_turns

LOSS_ROLE = "assistant"
ESCAPE_PREFIX = "&#"


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings used to render a conversation.

    The format is `begin`, then for each turn `role_start`, role, `role_end`, text, `turn_end`.

    In roles and texts, the first character of a control string or of `&#` is escaped as a numeric
    character reference. This prevents text from injecting a turn and keeps rendering reversible.
    """

    begin: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"

    def __post_init__(self):
        first_chars = {control[:1] for control in self._escaped}
        if "" in first_chars or first_chars & set(
            "".join(c[1:] for c in self._escaped) + "0123456789;"
        ):
            raise ValueError(
                "control strings must start with characters that occur only there"
            )
        if any(
            a.startswith(b)
            for a, b in permutations((ESCAPE_PREFIX, *vars(self).values()), 2)
        ):
            raise ValueError("of two control strings, neither may begin with the other")

    def escape(self, text: Column) -> Column:
        return _replace_all(text, self._escaped.items())

    def unescape(self, text: Column) -> Column:
        return _replace_all(
            text, [(new, old) for old, new in reversed(self._escaped.items())]
        )

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a struct of `formatted` text and its `loss_spans`."""

        def prepare_turn(turn: Column) -> Column:
            role, text = (
                self.escape(or_blank(turn[name])) for name in ("role", "text")
            )
            header = F.concat(F.lit(self.role_start), role, F.lit(self.role_end))
            is_loss_turn = turn.role == LOSS_ROLE
            return F.struct(
                header.alias("head"), text.alias("text"), is_loss_turn.alias("learned")
            )

        def render_turn(turn: Column) -> Column:
            return F.concat(turn.head, turn.text, F.lit(self.turn_end))

        def get_loss_span(turn: Column, end_offset: Column) -> Column:
            end = end_offset + (len(self.begin) - len(self.turn_end))
            start = end - F.length(turn.text)
            return F.when(
                turn.learned, F.struct(start.alias("start"), end.alias("end"))
            )

        def render_conversation(turns: Column) -> Column:
            formatted = F.concat(
                F.lit(self.begin), F.array_join(F.transform(turns, render_turn), "")
            )
            end_offsets = _prefix_sums(
                F.transform(turns, lambda turn: F.length(render_turn(turn)))
            )
            spans = F.array_compact(F.zip_with(turns, end_offsets, get_loss_span))
            return F.struct(formatted.alias("formatted"), spans.alias("loss_spans"))

        return let(F.transform(turns, prepare_turn), render_conversation)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of turns."""

        def parse_turn(segment: Column) -> Column:
            header = F.substring_index(segment, self.role_end, 1)
            role = F.substring_index(header, self.role_start, -1)
            text = F.substring_index(segment, self.role_end, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        segments = F.split(formatted, re.escape(self.turn_end))
        return F.transform(
            F.filter(segments, lambda segment: segment.contains(self.role_end)),
            parse_turn,
        )

    def loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return all text covered by the loss mask, unescaped and concatenated."""

        def extract_span(encoded: Column, span: Column) -> Column:
            # Include the last character of `role_end`, or a leading U+FEFF would be read as a BOM.
            span_bytes = F.substring(
                encoded, 4 * span.start - 3, 4 * (span.end - span.start + 1)
            )
            return self.unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

        def concat_spans(encoded: Column) -> Column:
            return F.array_join(
                F.transform(loss_spans, lambda span: extract_span(encoded, span)), ""
            )

        # UTF-32 gives constant-time access to a span; UTF-8 would scan from the start for each one.
        return let(F.encode(formatted, "UTF-32"), concat_spans)

    @property
    def _escaped(self) -> dict[str, str]:
        controls = (
            ESCAPE_PREFIX,
            self.begin,
            self.role_start,
            self.role_end,
            self.turn_end,
        )
        return {
            control: control and f"&#{ord(control[0])};{control[1:]}"
            for control in controls
        }


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Layouts = LAYOUTS,
) -> DataFrame:
    """Return the output of `normalize_turns` with added `formatted` and `loss_spans` columns.

    Each span is the `start, end` of an assistant text, as zero-based, end-exclusive code point
    offsets into `formatted`; an empty text has an empty span. Both columns are null for a record
    without turns. Each record is a single row, subject to Spark's 2 GB limit. Only fingerprints are
    shuffled, not records. Empty input produces empty output.
    """
    normalized = normalize_turns(records, layouts)
    rendered = prevent_inlining(template.render(F.col("turns"))).alias("rendered")
    return normalized.select("*", rendered).select(*normalized.columns, "rendered.*")


def _replace_all(text: Column, replacements) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by stride doubling, since appending would copy the array every time."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            sums, lambda total, i: total + or_zero(F.get(sums, i - stride))
        )

    def scan(values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(levels, values, scan_step)

    return let(numbers.cast("ARRAY<INT>"), scan)
