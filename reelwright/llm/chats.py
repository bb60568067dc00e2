"""Logged conversations as training texts, without the snapshots that a longer log repeats. Built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.llm.frames import with_exclusive_prefix_sums, integer_divide
from reelwright.runtime import scratch_table

# Other names under which logs record the usual roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

_TURN_ORDER = ["turn", "role", "digest"]
_HASH_LANES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """What stands before a turn's role, between role and text, and after the text. The default is ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"

    def defused(self, text: Column) -> Column:
        """The text with a space inside each of the template's markers, so that it can't forge a turn."""
        for marker in (self.opening.strip(), self.closing.strip()):
            if len(marker) > 1:
                text = F.replace(
                    text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        return text


def _normalize_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    role = F.coalesce(F.nullif(F.lower(F.trim("role")), F.lit("")), F.lit("unknown"))
    aliases = F.map_from_arrays(
        F.lit(list(ROLE_ALIASES)), F.lit(list(ROLE_ALIASES.values()))
    )
    return turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.greatest(integer_divide("turn", part_turns), F.lit(0)).alias("part"),
        "turn",
        F.coalesce(F.try_element_at(aliases, role), role).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def _with_digest(turns: DataFrame) -> DataFrame:
    return turns.withColumn("digest", F.unhex(F.substring(F.sha2("text", 256), 1, 32)))


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Per turn, the rolling hash of its conversation `before` it and `after` it, and its `position` from 0.

    The hash adds up one term per turn, which depends on the turn's place, role and text.
    """
    outlines = scratch_table(_with_digest(turns).drop("text").distinct())
    placed = with_exclusive_prefix_sums(
        outlines, ["conv_id"], F.col("part"), _TURN_ORDER, {"position": F.lit(1)}
    )
    terms = {
        lane: F.xxhash64(F.lit(lane), "position", "role", "digest").cast(
            "decimal(19, 0)"
        )
        for lane in _HASH_LANES
    }
    rolled = with_exclusive_prefix_sums(
        placed, ["conv_id"], F.col("part"), _TURN_ORDER, terms
    )
    before = F.struct(
        *(F.col(lane).cast("decimal(38, 0)").alias(lane) for lane in _HASH_LANES)
    )
    after = F.struct(
        *(
            (F.col(lane) + terms[lane]).cast("decimal(38, 0)").alias(lane)
            for lane in _HASH_LANES
        )
    )
    return rolled.select(
        "conv_id", "part", "position", before.alias("before"), after.alias("after")
    )


def _find_maximal_conversation_parts(turns: DataFrame) -> DataFrame:
    """The `conv_id` and `part`s of the conversations that no other one continues, with their `n_copies`."""
    hashes = scratch_table(_with_prefix_hashes(turns))
    whole = hashes.groupBy("conv_id").agg(
        F.max_by("after", "position").alias("prefix"),
        F.collect_set("part").alias("parts"),
    )
    distinct = whole.groupBy("prefix").agg(
        F.min(F.struct("conv_id", "parts")).alias("first"),
        F.count("*").alias("n_copies"),
    )
    continued = (
        hashes.filter(F.col("position") > 0)
        .select(F.col("before").alias("prefix"))
        .distinct()
    )
    maximal = distinct.join(continued, "prefix", "left_anti")
    return maximal.select(
        "first.conv_id", F.explode("first.parts").alias("part"), "n_copies"
    )


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 4096
) -> DataFrame:
    """Render the maximal conversations among `conv_id, turn, role, text`.

    A service that logs the whole history at every request leaves each conversation once per
    length. Those whose turns begin a longer one are dropped, and of equal ones the smallest id stays.
    The result has `conv_id, part, n_turns, n_copies, text` and `assistant_spans`: the code points
    to train on, each from a reply's start to the end of its closing marker. Every `part_turns` turn
    numbers begin a new `part`, so an endless conversation spreads over tasks and loses nothing.

    Only the order of turn numbers matters when comparing. A turn without a number comes first, and
    different turns with one number are ordered by role and then by a hash of the text. Repeated rows
    count once, a null text is empty, a null or blank role is `unknown`, and rows without a `conv_id`
    belong to no conversation. An empty table gives no rows.
    """
    turns = _normalize_turns(turns, part_turns)
    # Texts are shuffled only here: every later step works within a part.
    gathered = turns.repartition("conv_id", "part").distinct()
    kept = _with_digest(
        gathered.join(_find_maximal_conversation_parts(turns), ["conv_id", "part"])
    )

    head = F.concat(
        F.lit(template.opening),
        template.defused(F.col("role")),
        F.lit(template.after_role),
    )
    body = F.concat(template.defused(F.col("text")), F.lit(template.closing))
    so_far = (
        Window.partitionBy("conv_id", "part")
        .orderBy(*_TURN_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rendered = kept.withColumns(
        {"text": F.concat(head, body), "body_chars": F.length(body)}
    )
    placed = rendered.withColumn("end", F.sum(F.length("text")).over(so_far))
    span = F.struct((F.col("end") - F.col("body_chars")).alias("start"), "end")
    return placed.groupBy("conv_id", "part").agg(
        F.count("*").alias("n_turns"),
        F.max("n_copies").alias("n_copies"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "text")))["text"], ""
        ).alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("role") == "assistant", span))).alias(
            "assistant_spans"
        ),
    )
