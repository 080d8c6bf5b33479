"""Format preference pairs for training: one prompt, and two completions with loss masks.

Uses only built-in Spark functions, with a single shuffle to group both sides of each pair. The
input is either two tables, or one log of branching conversations that stores shared turns once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    get,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from scoreloom.runtime import union_all

_SIDES = ("chosen", "rejected")
_MASK_ACCUMULATOR_SCHEMA = (
    "STRUCT<length: INT, spans: ARRAY<STRUCT<start: INT, end: INT>>>"
)
# Each append copies the array, so the spans of a long completion are accumulated in chunks.
_TURNS_PER_CHUNK = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``before_role``, role, ``after_role``, text, ``end``, ``separator``.

    The loss covers the text and the ``end`` marker of the ``trained_roles``. The default is ChatML.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return array_join(transform(turns, self._turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask of ``render(turns)`` as end-exclusive spans of code points."""

        def merge_turn(acc: Column, turn: Column) -> Column:
            end = acc["length"] + length(self._turn(turn))
            span = struct(
                (acc["length"] + length(self._header(turn))).alias("start"),
                (end - len(self.separator)).alias("end"),
            )
            is_trained = turn["role"].isin(*self.trained_roles)
            spans = when(is_trained, array_append(acc["spans"], span))
            return struct(
                end.alias("length"), spans.otherwise(acc["spans"]).alias("spans")
            )

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            initial_chunk_acc = struct(acc["length"], array()).cast(
                _MASK_ACCUMULATOR_SCHEMA
            )
            chunk = F.slice(turns, chunk_start + 1, _TURNS_PER_CHUNK)

            def concat_spans(chunk_acc: Column) -> Column:
                return chunk_acc.withField(
                    "spans", concat(acc["spans"], chunk_acc["spans"])
                )

            return aggregate(chunk, initial_chunk_acc, merge_turn, concat_spans)

        chunk_starts = sequence(lit(0), size(turns), lit(_TURNS_PER_CHUNK))
        initial_acc = struct(lit(0), array()).cast(_MASK_ACCUMULATOR_SCHEMA)
        return aggregate(chunk_starts, initial_acc, merge_chunk)["spans"]

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.after_role))

    def _turn(self, turn: Column) -> Column:
        return concat(self._header(turn), turn["text"], lit(self.end + self.separator))


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Split each conversation pair into a prompt (the longest common prefix) and two completions.

    Both tables need ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turn
    numbers are only used to sort each side, and the sides are compared by position. The result has
    one row per pair: ``conv_id``, ``n_prompt_turns``, ``prompt``, ``chosen``, ``rejected``,
    ``chosen_mask``, ``rejected_mask`` and ``trainable``, which is true if both masks are non-empty.
    A pair may have any number of turns; a task holds only the data that goes into its output row.

    Duplicate rows are dropped. Ties on turn number are broken by role and text, and null turn
    numbers sort first. A null text defaults to the empty string and a null role to
    ``missing_role``. Rows with a null ``conv_id`` are dropped. Identical conversations have empty
    completions; a conversation with no counterpart has an empty prompt.
    """
    side_dfs = (
        df.select("conv_id", "turn", "role", "text", lit(side).alias("side"))
        for side, df in zip(_SIDES, (chosen, rejected))
    )
    return format_branches(union_all(side_dfs), template)


def format_branches(
    log_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Like ``format_preferences``, for a single table whose ``side`` column gives the branch.

    A row whose side is neither ``chosen`` nor ``rejected``, including null, belongs to both
    conversations. The prompt still ends at the first difference, even if shared turns follow it.
    """
    n_prompt = col("n_prompt_turns")
    completions = {
        f"{side}_rest": F.slice(side, n_prompt + 1, size(side)) for side in _SIDES
    }
    return (
        _pairs(_prepare_turns(log_df, template))
        .withColumns(completions)
        .select(
            "conv_id",
            n_prompt,
            template.render(F.slice("chosen", 1, n_prompt)).alias("prompt"),
            *(template.render(col(f"{side}_rest")).alias(side) for side in _SIDES),
            *(
                template.mask(col(f"{side}_rest")).alias(f"{side}_mask")
                for side in _SIDES
            ),
        )
        .withColumn(
            "trainable", expr("size(chosen_mask) > 0 AND size(rejected_mask) > 0")
        )
    )


def _prepare_turns(log_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Normalise the turns and encode ``side`` as a 1-based index, with 0 for shared turns."""
    return log_df.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        zeroifnull(array_position(lit(list(_SIDES)), col("side"))).alias("side"),
        col("turn").cast("long"),
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )


def _pairs(turns_df: DataFrame) -> DataFrame:
    """Collect both sides of each pair, with their common prefix length as ``n_prompt_turns``."""
    return (
        turns_df.groupBy("conv_id")
        .agg(
            sort_array(collect_set(struct("turn", "role", "text", "side"))).alias(
                "turns"
            )
        )
        .withColumns({side: _collect_side_turns(side) for side in _SIDES})
        .select(
            "conv_id", *(_deduplicate_turns(col(side)).alias(side) for side in _SIDES)
        )
        .withColumn(
            "n_prompt_turns", _common_prefix_length(col("chosen"), col("rejected"))
        )
    )


def _collect_side_turns(side: str) -> Column:
    """Filter the sorted ``turns`` to those that are shared or belong to ``side``."""
    side_turns = F.filter(
        "turns", lambda turn: turn["side"].isin(0, _SIDES.index(side) + 1)
    )
    return transform(side_turns, lambda turn: turn.dropFields("side"))


def _deduplicate_turns(sorted_turns: Column) -> Column:
    """Deduplicate turns logged as both shared and side-specific, then drop the turn numbers."""
    distinct = F.filter(
        sorted_turns, lambda turn, i: ~turn.eqNullSafe(get(sorted_turns, i - 1))
    )
    return transform(distinct, lambda turn: turn.dropFields("turn"))


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    matches = array_append(zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False)
    return (array_position(matches, False) - 1).cast("int")
