"""Chat formatting with a loss mask, as Spark expressions only.

Each run of adjacent turns of one role becomes a block::

    <|turn|>role<|text|>first text<|next|>second text<|end|>

Control strings start with ``<`` or ``[``. In roles and texts a backslash follows each
``<``, ``[`` and backslash, so no text can form a control string (``</s>`` becomes
``<\\/s>``, ``[INST]`` becomes ``[\\INST]``) and the change can be undone exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
_BLOCK = 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once and not for every element of an inner array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _totals(values: Column, first: Column) -> Column:
    """``first`` and the running totals after it, one more than there are values."""
    return F.aggregate(values, F.array(first),
                       lambda sums, value: F.concat(sums, F.array(F.element_at(sums, -1) + value)))


def starts_of(lengths: Column) -> Column:
    """Where each of some adjoining strings starts, from their lengths.

    Totals are taken over blocks first, so long conversations don't copy one growing
    array for every turn.
    """
    blocks = once(lengths, lambda all_of: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_of) - 1) / _BLOCK).cast("int")),
        lambda block: F.slice(all_of, block * _BLOCK + 1, _BLOCK)))
    sums = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0).cast("long"), lambda a, b: a + b))
    return F.flatten(F.zip_with(
        blocks, F.slice(_totals(sums, F.lit(0).cast("long")), 1, F.size(sums)),
        lambda block, first: F.slice(_totals(block, first), 1, F.size(block))))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    ``formatted`` is the text to train on and ``loss_mask`` lists the UTF-8 byte ranges
    (start from 0, length) of the trained role's texts in it, escaped as they stand.
    Turns follow their number, nulls first, and repeated numbers are ordered by role and
    text. Null roles and texts are empty, every row counts as a turn, rows without a
    conv_id form one conversation, and other columns are ignored. A conversation has to
    fit into one row.
    """
    text_of = lambda name: F.coalesce(F.col(name), F.lit(""))
    collected = (turns
                 .select("conv_id", "turn", text_of("role").alias("role"), text_of("text").alias("text"))
                 .groupBy("conv_id")
                 .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))
    same_role = lambda roles, i, other: F.get(roles, i) == F.get(roles, other)
    pieces = collected.withColumn("pieces", once(F.col("turns.role"), lambda roles: F.transform(
        "turns", lambda turn, i: F.struct(
            F.when((i > 0) & same_role(roles, i, i - 1), F.lit(NEXT))
            .otherwise(F.concat(F.lit(TURN), escape(turn.role), F.lit(TEXT))).alias("opening"),
            escape(turn.text).alias("text"),
            F.when((i < F.size(roles) - 1) & same_role(roles, i, i + 1), F.lit("")).otherwise(F.lit(END)).alias("closing"),
            (turn.role == trained_role).alias("trained")))))
    placed = pieces.withColumn("starts", starts_of(F.transform(
        "pieces", lambda p: F.octet_length(F.concat(p.opening, p.text, p.closing)).cast("long"))))
    spans = F.zip_with("pieces", "starts", lambda p, start: F.struct(
        (start + F.octet_length(p.opening)).alias("start"),
        F.octet_length(p.text).cast("long").alias("length"), p.trained.alias("trained")))
    return placed.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p.opening, p.text, p.closing)), "").alias("formatted"),
        F.transform(F.filter(spans, lambda s: s.trained),
                    lambda s: F.struct(s.start.alias("start"), s.length.alias("length"))).alias("loss_mask"))


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made from."""
    blocks = F.split(formatted, r"<\|end\|>")
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), lambda block: F.transform(
        F.split(F.substring_index(block, TEXT, -1), r"<\|next\|>"),
        lambda text: F.struct(
            unescape(F.substring_index(F.substring_index(block, TEXT, 1), TURN, -1)).alias("role"),
            unescape(text).alias("text")))))


def masked_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the mask, unescaped, with nothing between."""
    return F.array_join(once(F.encode(formatted, "UTF-8"), lambda as_bytes: F.transform(
        loss_mask, lambda span: unescape(F.decode(F.substring(
            as_bytes, (span.start + 1).cast("int"), span.length.cast("int")), "UTF-8")))), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, what reading ``formatted`` and ``loss_mask`` back gives."""
    read = formatted.select("conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"),
                            masked_text(F.col("formatted"), F.col("loss_mask")).alias("loss_text"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(told, "UTF-8"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.encode("loss_text", "UTF-8"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
