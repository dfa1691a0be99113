"""Deduplicate logged conversation snapshots and format the conversations for training.

A chat service logs the full history with every request, so a conversation appears once per turn, each time longer.
A rolling hash gives every prefix a key, and a conversation is dropped if its key matches a proper prefix of another.
Deduplication shuffles only digests, splitting oversized conversations into slices. Text is shuffled once, to render it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whistlebook.functions.nested import struct_of, bind_once
from whistlebook.llm.frames import text_or_empty
from whistlebook.llm.spans import prefix_sums
from whistlebook.operators.generic.sequences import running_totals
from whistlebook.operators.generic.skew import broadcast_if_small, lookup_join
from whistlebook.sources.scratch import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around each turn's role and text. Defaults to ChatML.

    Any `reserved` string in a role or text is escaped by inserting a space after its first character, so that a
    message cannot inject a fake turn.
    """

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def escaped(self, text: Column) -> Column:
        """Escape the reserved strings in a role or text."""
        for marker in self.reserved:
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def format_chats(
    log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 10_000,
    bytes_per_row: int = 16 << 20,
) -> DataFrame:
    """Render each conversation that is not a prefix of a longer one. Reads only `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `part`, `n_parts`, `n_turns`, `n_copies`, `text` and `assistant_spans`, the code point ranges of
    the assistant's messages including their closing markers. Of `n_copies` duplicates, the smallest id is kept.

    Each conversation is one row unless it is too large, in which case it is split into `n_parts` rows, numbered from 0,
    whose texts concatenate to the full conversation. Each part has at most `turns_per_row` turns and, excluding its
    last turn, fewer than `bytes_per_row` bytes.

    Turn numbers are used only for ordering. Nulls sort last, and ties are broken by role and text digest. Duplicate
    rows count once, a null role becomes "unknown", null text is treated as empty, and rows with a null id form one
    conversation. An empty log returns no rows.
    """
    role = F.coalesce("role", F.lit("unknown"))
    turns = log.select(
        "conv_id", "turn", role.alias("role"), text_or_empty("text").alias("text")
    )
    turns = turns.withColumn("digest", F.unhex(F.substring(F.sha2("text", 256), 1, 32)))
    turn_key = ["conv_id", "turn", "role", "digest"]
    order = [F.isnull("turn"), "turn", "role", "digest"]
    size = (F.octet_length("role").cast("bigint") + F.octet_length("text")).alias(
        "size"
    )
    prefixes = materialize(
        _compute_prefix_keys(turns.select(*turn_key, size), order, turns_per_row),
        "turns",
    )

    # Start a new part whenever the turn count or byte count crosses a multiple of its limit.
    limits_crossed = F.expr(
        f"(position - 1) DIV {turns_per_row} + (bytes_so_far - size) DIV {bytes_per_row}"
    )
    overflow = prefixes.select(*turn_key, limits_crossed.alias("passed")).filter(
        "passed > 0"
    )
    part = (
        F.row_number()
        .over(Window.partitionBy("conv_id").orderBy("passed"))
        .cast("bigint")
    )
    parts = materialize(
        overflow.select("conv_id", "passed").distinct().withColumn("part", part),
        "parts",
    )
    overflow = lookup_join(overflow, parts, ["conv_id", "passed"]).drop("passed")
    n_parts = parts.groupBy("conv_id").agg((F.count("*") + 1).alias("n_parts"))
    maximal = lookup_join(
        _find_maximal_conversations(prefixes), n_parts, ["conv_id"], "left"
    ).fillna({"n_parts": 1})

    deduped = lookup_join(turns, broadcast_if_small(maximal, "maximal"), ["conv_id"])
    with_parts = lookup_join(
        deduped, broadcast_if_small(overflow, "overflow"), turn_key, "left"
    ).fillna({"part": 0})
    sorted_turns = F.sort_array(
        F.collect_set(F.struct(*order[:-1], F.hex("digest"), "text"))
    )
    grouped = with_parts.groupBy("conv_id", "part", "n_parts", "n_copies").agg(
        sorted_turns.alias("turns")
    )
    n_turns = F.size("turns").cast("bigint").alias("n_turns")
    rendered = F.inline(F.array(_render_turns("turns", template)))
    return grouped.select("conv_id", "part", "n_parts", n_turns, "n_copies", rendered)


def _compute_prefix_keys(
    turns: DataFrame, order: Sequence[Column | str], turns_per_task: int
) -> DataFrame:
    """Return each distinct turn with `position`, `bytes_so_far` and the key (`high`, `low`) of the prefix ending there.

    Conversations of up to `turns_per_task` rows are hashed in one task, longer ones in slices. Both give the same keys.
    """

    def add_rolling_hash(
        rows: DataFrame, cumsum: Callable[..., DataFrame]
    ) -> DataFrame:
        numbered = cumsum(
            rows.distinct(),
            ["conv_id"],
            order,
            {"position": F.lit(1), "bytes_so_far": F.col("size")},
        )
        # A prefix key is the sum of its turns' position-dependent hashes, stored as two sums of 60-bit values.
        turn_hash = F.sha2(F.concat_ws(":", "position", F.hex("digest"), "role"), 256)
        halves = {
            "high": F.substring(turn_hash, 1, 15),
            "low": F.substring(turn_hash, 16, 15),
        }
        increments = {
            name: F.conv(half, 16, 10).cast("decimal(20, 0)")
            for name, half in halves.items()
        }
        return cumsum(numbered, ["conv_id"], ["position"], increments)

    sizes = turns.groupBy("conv_id").count()
    oversized = broadcast_if_small(
        sizes.filter(F.col("count") > turns_per_task).select("conv_id"), "overlong"
    )
    regular = add_rolling_hash(
        lookup_join(turns, oversized, ["conv_id"], "anti").repartition("conv_id"),
        _simple_running_totals,
    )
    if oversized.isEmpty():
        return regular
    return regular.unionByName(
        add_rolling_hash(
            lookup_join(turns, oversized, ["conv_id"], "semi"), running_totals
        )
    )


def _simple_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Compute `running_totals` for groups of bounded size. Needs no shuffle if the rows are partitioned by group."""
    window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumns(
        {name: F.sum(amount).over(window) for name, amount in amounts.items()}
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return `conv_id` and `n_copies` for conversations that are not a prefix of a longer one."""
    key = ["position", "high", "low"]
    # Every key column is non-decreasing, so the maxima form the key of the full conversation.
    full_keys = prefixes.groupBy("conv_id").agg(
        *(F.max(name).alias(name) for name in key)
    )
    deduped = full_keys.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    prefix_counts = prefixes.groupBy(
        *(F.col(name).alias(f"reached_{name}") for name in key)
    ).count()
    is_proper_prefix = [
        *(F.col(name) == F.col(f"reached_{name}") for name in key),
        F.col("count") > F.col("n_copies"),
    ]
    return deduped.join(prefix_counts, is_proper_prefix, "left_anti").select(
        "conv_id", "n_copies"
    )


def _render_turns(turns: Column | str, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.before_role),
            template.escaped(turn.role),
            F.lit(template.before_text),
        )
        body = F.concat(template.escaped(turn.text), F.lit(template.after_text))
        return struct_of(
            role=turn.role, whole=F.concat(header, body), body_chars=F.length(body)
        )

    def get_assistant_span(turn: Column, end: Column) -> Column:
        return F.when(
            turn.role == "assistant", struct_of(start=end - turn.body_chars, end=end)
        )

    def concat_turns(rendered: Column) -> Column:
        end_offsets = prefix_sums(
            F.transform(rendered.whole, lambda text: F.length(text))
        )
        spans = F.array_compact(F.zip_with(rendered, end_offsets, get_assistant_span))
        return struct_of(text=F.array_join(rendered.whole, ""), assistant_spans=spans)

    return bind_once(F.transform(turns, render_turn), concat_turns)
