"""Format chat turns into training text and a loss mask using DataFrame operations."""

import operator
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    isnull,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from returnlens.llm.expressions import extract_spans, let, exclusive_scan, text_or_empty


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``begin``, the role, ``body``, the turn texts joined by ``separator``, then ``end``.

    These delimiters and ``reserved`` are control strings. Inside a role or text, each is escaped with a backslash
    after its first character. An already escaped string gets another backslash, so escaping is reversible.
    """

    begin: str = "<s>"
    body: str = "<|text|>"
    separator: str = "<|next|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        forbidden = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or forbidden & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "A control string needs an opening character that occurs inside none, and no backslash."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.begin, self.body, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._opening(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"{self._opening()}\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into its unmerged turns, as an array of ``role`` and ``text`` structs."""

        def to_turns(parts: Column) -> Column:
            role = self.unescape(substr(parts[0], lit(len(self.begin) + 1))).alias(
                "role"
            )
            texts = split(parts[1], re.escape(self.separator))
            return transform(
                texts, lambda text: struct(role, self.unescape(text).alias("text"))
            )

        messages = array_remove(split(formatted, re.escape(self.end)), "")
        return flatten(
            transform(
                messages,
                lambda message: let(split(message, re.escape(self.body)), to_turns),
            )
        )

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text covered by the loss mask, unescaped and concatenated."""
        return array_join(
            transform(
                extract_spans(formatted, loss_spans), lambda text: self.unescape(text)
            ),
            "",
        )

    def _opening(self) -> str:
        """Return a regex that captures the first character of a control string, escaped or not."""
        return (
            "("
            + "|".join(
                rf"{re.escape(text[0])}(?=\\*+{re.escape(text[1:])})"
                for text in self.controls
            )
            + ")"
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_example: int | None = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples, with a single shuffle.

    Returns ``conv_id``, ``example``, ``n_messages``, the ``formatted`` text and ``loss_spans``: the ``start``
    and ``end`` code point offsets of each text from the trained role. Consecutive turns with the same role merge
    into one message. Conversations are split into examples of ``turns_per_example`` turn numbers, which spreads
    very large ones across tasks without dropping turns; None keeps each conversation whole as example 0.

    A null role or text is treated as empty, and texts are never truncated. A null turn number sorts last in
    example 0. Ties are broken by role, then text, and duplicate rows are kept. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    example = (
        zeroifnull(floor(col("turn") / turns_per_example))
        if turns_per_example
        else lit(0)
    )
    turn = struct(
        isnull("turn"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    segments = col("segments")
    return (
        turns.select(
            "conv_id", example.cast("long").alias("example"), turn.alias("turn")
        )
        .groupBy("conv_id", "example")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .withColumn("messages", let(col("turns"), _merge_consecutive_turns))
        .withColumn(
            "segments",
            flatten(
                transform(
                    "messages", lambda message: _message_segments(message, template)
                )
            ),
        )
        .select(
            "conv_id",
            "example",
            size("messages").alias("n_messages"),
            array_join(segments.text, "").alias("formatted"),
            let(segments, _loss_spans).alias("loss_spans"),
        )
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge each run of turns with the same role into a message struct of ``role`` and ``texts``."""

    def build_messages(starts: Column) -> Column:
        def build_message(start: Column, index: Column) -> Column:
            length = coalesce(get(starts, index + 1), size(turns)) - start
            return struct(
                turns[start].role.alias("role"),
                F.slice(turns, start + 1, length).text.alias("texts"),
            )

        return transform(starts, build_message)

    indices = sequence(lit(0), size(turns) - 1)
    return let(
        F.filter(indices, lambda i: ~turns[i].role.eqNullSafe(get(turns, i - 1).role)),
        build_messages,
    )


def _message_segments(message: Column, template: ChatTemplate) -> Column:
    """Render a message as consecutive ``text`` segments, each with a ``trained`` flag for the loss mask."""

    def make_segment(text: Column, trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(trained).alias("trained"))

    def render_turn(text: Column, index: Column) -> Column:
        suffix = when(index == size(message.texts) - 1, template.end).otherwise(
            template.separator
        )
        return array(
            make_segment(template.escape(text), message.role == template.trained_role),
            make_segment(suffix),
        )

    header = concat(
        lit(template.begin), template.escape(message.role), lit(template.body)
    )
    return concat(
        array(make_segment(header)), flatten(transform(message.texts, render_turn))
    )


def _loss_spans(segments: Column) -> Column:
    def to_span(segment: Column, start: Column) -> Column:
        return when(
            segment.trained,
            struct(start.alias("start"), (start + F.length(segment.text)).alias("end")),
        )

    starts = exclusive_scan(
        transform(segments, lambda segment: F.length(segment.text)), operator.add
    )
    return F.filter(zip_with(segments, starts, to_span), lambda span: span.isNotNull())
