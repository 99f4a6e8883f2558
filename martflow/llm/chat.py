"""Format conversations as training texts with a loss mask, using only native Spark expressions.

The turns of a conversation are collected as structs and sorted, consecutive turns with the same role are merged into
a block, and the blocks are concatenated:

    <turn>user<text>Hello<text>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

A control string inside a role or text is escaped with a backslash after its `<`, even if it already has backslashes
there. This prevents turn injection, leaves all other content unchanged, and lets the turns be parsed back losslessly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    explode,
    flatten,
    floor,
    get,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from martflow.functions.names import column


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings that start a block, start each text in it, and end the block. Each has the form `<name>`."""

    begin: str = "<turn>"
    text: str = "<text>"
    end: str = "</turn>"

    def __post_init__(self) -> None:
        controls = {self.begin, self.text, self.end}
        if len(controls) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", control) for control in controls
        ):
            raise ValueError(
                "Control strings must differ, and be a name without backslashes between < and >"
            )

    @property
    def _tails(self) -> str:
        return "|".join(
            re.escape(control[1:]) for control in (self.begin, self.text, self.end)
        )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, rf"<(?=\\*+(?:{self._tails}))", r"<\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"<\\(?=\\*+(?:{self._tails}))", "<")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _exclusive_prefix_sums(
    values: Column, stride: Column, stride_sums: Column
) -> Column:
    """Return the exclusive prefix sums of `values`, using those precomputed at every `stride`-th index."""
    return transform(
        values,
        lambda _, i: stride_sums[(i / stride).cast("int")]
        + _array_sum(F.slice(values, i - i % stride + 1, i % stride)),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_row: int | None = None,
) -> DataFrame:
    """Aggregate (`conv_id`, `turn`, `role`, `text`) rows into one row per conversation with `formatted` and `loss_spans`.

    The spans cover each text whose role is in `trained_roles`, as zero-based character offsets [`start`, `end`).
    Each output row must fit in a task's memory. For unbounded conversations, `turns_per_row` splits them by turn
    number into several rows indexed by `segment`; concatenated in order, their texts parse back to the same turns.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are preserved. Rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    role, text = (
        coalesce(column(name).cast("string"), lit("")) for name in ("role", "text")
    )
    turn_num = column("turn")
    turn_struct = struct(
        turn_num.isNull().alias("last"),
        turn_num.alias("turn"),
        role.alias("role"),
        text.alias("text"),
    )
    segment = floor(turn_num / turns_per_row) if turns_per_row else lit(0).cast("long")
    conversations = turns.groupBy(column("conv_id"), segment.alias("segment")).agg(
        sort_array(collect_list(turn_struct)).alias("turns")
    )

    sorted_turns = col("turns")
    role_changes = transform(
        sorted_turns,
        lambda turn, i: when(
            ~turn["role"].eqNullSafe(get(sorted_turns, i - 1)["role"]), i
        ),
    )
    conversations = conversations.withColumn("starts", array_compact(role_changes))
    ends = array_append(F.slice("starts", 2, size("starts")), size(sorted_turns))

    def build_block(start: Column, end: Column) -> Column:
        """Return the parts for a run of turns with the same role, each with its loss mask flag."""

        def make_part(content: Column, is_trained: Column = lit(False)) -> Column:
            return struct(content.alias("content"), is_trained.alias("trained"))

        block_role = sorted_turns[start]["role"]
        is_trained = block_role.isin(list(trained_roles))
        body = flatten(
            transform(
                F.slice(sorted_turns, start + 1, end - start),
                lambda turn: array(
                    make_part(lit(template.text)),
                    make_part(template.escape(turn["text"]), is_trained),
                ),
            )
        )
        header = make_part(concat(lit(template.begin), template.escape(block_role)))
        return concat(array(header), body, array(make_part(lit(f"{template.end}\n"))))

    # Each explode below yields a single row and ensures that its array is evaluated only once.
    parts = col("parts")
    lengths = col("lengths")
    stride = ceil(sqrt(size("lengths"))).cast("int")
    stride_sums = transform(
        sequence(lit(0), stride),
        lambda step: _array_sum(F.slice(lengths, 1, step * stride)),
    )
    blocks = zip_with("starts", ends, build_block)
    parts_df = (
        conversations.select(
            "conv_id", "segment", explode(array(flatten(blocks))).alias("parts")
        )
        .withColumn(
            "lengths",
            explode(array(transform(parts, lambda part: length(part["content"])))),
        )
        .withColumn("stride_sums", explode(array(stride_sums)))
    )
    spans = transform(
        _exclusive_prefix_sums(lengths, stride, col("stride_sums")),
        lambda start, i: when(
            parts[i]["trained"],
            struct(start.alias("start"), (start + lengths[i]).alias("end")),
        ),
    )
    formatted = array_join(parts["content"], "")
    return parts_df.select(
        "conv_id",
        "segment",
        formatted.alias("formatted"),
        array_compact(spans).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into an array of (`role`, `text`) structs."""
    blocks = F.filter(
        split(formatted, re.escape(f"{template.end}\n")), lambda block: block != ""
    )
    fields = transform(
        blocks,
        lambda block: split(
            substr(block, lit(len(template.begin) + 1)), re.escape(template.text)
        ),
    )

    def parse_block(block: Column) -> Column:
        role = template.unescape(block[0]).alias("role")
        texts = F.slice(block, 2, size(block))
        return transform(
            texts, lambda text: struct(role, template.unescape(text).alias("text"))
        )

    return flatten(transform(fields, parse_block))


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""

    # UTF-32 is fixed-width, so a span can be located without scanning the preceding text. The character before the
    # span is decoded along with it, so that a leading U+FEFF is not mistaken for a byte-order mark.
    def extract_spans(utf32_bytes: Column) -> Column:
        def decode_span(span: Column) -> Column:
            start = span["start"].cast("int")
            end = span["end"].cast("int")
            return substr(
                decode(
                    substring(utf32_bytes, 4 * start - 3, 4 * (end - start + 1)),
                    "UTF-32",
                ),
                lit(2),
            )

        return transform(loss_spans, lambda span: template.unescape(decode_span(span)))

    return transform(array(encode(formatted, "UTF-32")), extract_spans)[0]
