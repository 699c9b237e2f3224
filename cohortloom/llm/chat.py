"""Convert chat logs to training text using only built-in DataFrame functions.

A service that logs a conversation after every reply produces many cumulative snapshots of it. To deduplicate
them, each turn is hashed with its position, and the rolling XOR of those hashes identifies every prefix. A
conversation whose full hash matches a prefix hash of a longer one is a snapshot and is removed by an anti-join.
Only the remaining conversations are rendered.

For hashing, turns are collected without their text into parts of bounded size. A part boundary depends only on
the turns before it, so a snapshot is split the same way as its continuation and the split never affects results.

Logs have `conv_id`, `turn`, `role` and `text` columns. Turns are sorted by `turn`, nulls last; only their order
matters. Ties are broken by role (system, user, assistant, then others) and then by hash. Duplicate rows count
once. A null role is treated as "unknown", a null text as empty, and a null id as a regular id.
Other columns are ignored, and empty input produces empty output.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_position,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    element_at,
    explode_outer,
    floor,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from cohortloom.functions.columns import nulls_last, sort_key
from cohortloom.llm.arrays import let, prefix_scan
from cohortloom.llm.frames import join_lookup, text_or_empty
from cohortloom.operators.ordered import OrderedGroups
from cohortloom.scratch import checkpoint

ROLE_ORDER = ("system", "user", "assistant")
PART_BYTES = 8 * 2**20
# Per-turn overhead added to the text size, so that empty turns also count towards the part size.
BYTES_PER_TURN = 64
_HASH_HALVES = ("low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering chat turns. Defaults to ChatML.

    A turn is rendered as `opening`, role, `after_role`, text, `closing` and `after_turn`. If a role or text
    contains the opening or closing marker, a space is inserted after the marker's first character to prevent
    turn injection.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def heading(self, role: Column) -> Column:
        """Return the header that precedes a turn's text."""
        return concat(lit(self.opening), self._defused(role), lit(self.after_role))

    def body(self, text: Column) -> Column:
        """Return the training target for a turn: its text followed by the closing marker."""
        return concat(self._defused(text), lit(self.closing))

    def _defused(self, value: Column) -> Column:
        markers = [marker for marker in (self.opening, self.closing) if len(marker) > 1]
        pattern = "|".join(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
        )
        return regexp_replace(value, pattern, "$0 ") if markers else value


def maximal_conversations(logs: DataFrame) -> DataFrame:
    """Return `conv_id`, `n_turns` and `n_copies` for each conversation that is not a prefix of a longer one.

    Among `n_copies` conversations with identical roles and texts, the one with the smallest id is kept.
    """
    maximal = _filter_maximal(_hash_prefixes(_assign_parts(logs, PART_BYTES)))
    return maximal.select(col("chat.k1").alias("conv_id"), "n_turns", "n_copies")


def format_conversations(
    logs: DataFrame, template: ChatTemplate | None = None, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Render each maximal conversation in full as one row: `conv_id`, `n_turns`, `n_copies`, `text` and `loss_spans`.

    `loss_spans` holds the `start` and exclusive `end`, in code points, of each body that is trained on. The text
    is shuffled once. Use `format_turns` if a conversation may be too large to fit in a single row.
    """
    template = template or ChatTemplate()
    maximal = _filter_maximal(_hash_prefixes(_assign_parts(logs, part_bytes)))
    # Spark neither folds nor casts a single string key, so the join reuses the aggregate's partitioning.
    join_key = to_json("chat")
    return (
        _prepare_turns(logs)
        .groupBy(join_key.alias("key"))
        .agg(collect_set("turn").alias("turns"))
        .join(maximal.withColumn("key", join_key).hint("shuffle_hash"), "key")
        .withColumn(
            "entries",
            sort_array(transform("turns", lambda turn: _render_turn(turn, template))),
        )
        .select(
            col("chat.k1").alias("conv_id"),
            "n_turns",
            "n_copies",
            array_join("entries.text", "").alias("text"),
            _loss_spans(col("entries"), template).alias("loss_spans"),
        )
    )


def format_turns(
    logs: DataFrame, template: ChatTemplate | None = None, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Render like `format_conversations`, but with one row per turn: `conv_id`, `start`, `text` and `loss_span`.

    `start` and `loss_span` are offsets into the full rendered conversation; `loss_span` is null for turns that are
    not trained on. No task collects a whole conversation, so conversation sizes can be arbitrarily skewed.
    """
    template = template or ChatTemplate()
    maximal = checkpoint(
        _filter_maximal(_hash_prefixes(_assign_parts(logs, part_bytes))).select("chat")
    )
    entries = join_lookup(
        _prepare_turns(logs), maximal, ["chat"], "left_semi"
    ).distinct()
    entries = entries.withColumn("entry", _render_turn(col("turn"), template))
    entries = checkpoint(
        entries.select("chat", "entry", length("entry.text").alias("length"))
    )
    end = col("length_so_far")
    return (
        OrderedGroups(entries, ["chat"], ["entry.place"])
        .running_totals(entries, ["length"])
        .withColumns(
            {
                "start": end - col("length"),
                "loss_span": _loss_span(col("entry"), end, template),
            }
        )
        .select(col("chat.k1").alias("conv_id"), "start", "entry.text", "loss_span")
    )


def _prepare_turns(logs: DataFrame) -> DataFrame:
    """Convert each row to a `turn` struct and a `chat` key that sorts (nulls last) and joins like `conv_id`."""
    role = coalesce(col("role").cast("string"), lit("unknown"))
    turn = struct(
        col("turn").alias("number"), role.alias("role"), text_or_empty().alias("text")
    )
    return logs.select(
        sort_key(nulls_last("conv_id")).alias("chat"), turn.alias("turn")
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    """Return a turn's sort key (`place`), rendered `text` and body length (`trained`, null if not trained on)."""

    def build_entry(body: Column) -> Column:
        return struct(
            _place(turn).alias("place"),
            concat(
                template.heading(turn["role"]), body, lit(template.after_turn)
            ).alias("text"),
            when(turn["role"].isin(*template.trained_roles), length(body)).alias(
                "trained"
            ),
        )

    return let(template.body(turn["text"]), build_entry)


def _place(turn: Column) -> Column:
    """Build a key that sorts and identifies a turn without its text. The last two fields are a 120-bit content hash."""
    role = turn["role"]
    precedence = -array_position(lit(list(reversed(ROLE_ORDER))), role)
    order = sort_key([*nulls_last(turn["number"]), precedence]).alias("order")

    def build_key(content_hash: Column) -> Column:
        halves = [
            conv(substring(content_hash, start, 15), 16, 10).cast("long")
            for start in (1, 16)
        ]
        return struct(
            order,
            *[
                half.alias(name)
                for half, name in zip(halves, _HASH_HALVES, strict=True)
            ],
        )

    return let(sha2(concat_ws(":", length(role), role, turn["text"]), 256), build_key)


def _assign_parts(logs: DataFrame, part_bytes: int) -> DataFrame:
    """Return the output of `_prepare_turns` with a `part` index for each turn."""
    turns = _prepare_turns(logs)
    n_bytes = octet_length("turn.text") + BYTES_PER_TURN
    first_part = lit(0).cast("long")

    sizes = turns.groupBy("chat").agg(F.sum(n_bytes).alias("bytes"))
    long_chats = checkpoint(sizes.filter(col("bytes") > part_bytes).select("chat"))
    if long_chats.isEmpty():
        return turns.withColumn("part", first_part)

    long_turns = join_lookup(turns, long_chats, ["chat"], "left_semi").withColumn(
        "place", _place(col("turn"))
    )
    turn_sizes = checkpoint(
        long_turns.select("chat", "place", n_bytes.alias("bytes")).distinct()
    )
    totals = OrderedGroups(turn_sizes, ["chat"], ["place"]).running_totals(
        turn_sizes, ["bytes"]
    )
    part = floor((col("bytes_so_far") - col("bytes")) / part_bytes)
    split = join_lookup(
        long_turns,
        checkpoint(totals.select("chat", "place", part.alias("part"))),
        ["chat", "place"],
        "inner",
    )
    unsplit = join_lookup(turns, long_chats, ["chat"], "left_anti").withColumn(
        "part", first_part
    )
    return unsplit.unionByName(split.drop("place"))


def _hash_prefixes(turns: DataFrame) -> DataFrame:
    """Return one row per part: a prefix hash per turn (`prefixes`), the conversation's `n_turns` and `is_last`."""

    def rolling_hashes(half: str) -> Column:
        return prefix_scan(
            transform(
                "places", lambda turn_key, i: xxhash64("part", i, turn_key[half])
            ),
            _xor_hashes,
        )

    def xor_with_earlier_parts(half: str) -> Column:
        return transform(
            half,
            lambda local_hash: _xor_hashes(local_hash, zeroifnull(f"earlier_{half}")),
        ).alias(half)

    parts = checkpoint(
        turns.groupBy("chat", "part")
        .agg(sort_array(collect_set(_place(col("turn")))).alias("places"))
        .select(
            "chat",
            "part",
            size("places").alias("own_turns"),
            *[rolling_hashes(half).alias(half) for half in _HASH_HALVES],
        )
    )
    return join_lookup(parts, _cross_part_context(parts), ["chat", "part"]).select(
        "chat",
        "part",
        arrays_zip(*map(xor_with_earlier_parts, _HASH_HALVES)).alias("prefixes"),
        coalesce("n_turns", "own_turns").alias("n_turns"),
        (col("part") == zeroifnull("last_part")).alias("is_last"),
    )


def _cross_part_context(parts: DataFrame) -> DataFrame:
    """Return the turn count, last part index and hash of earlier parts for each part of a multi-part conversation.

    Per-turn hashes are not shuffled.
    """
    chat_window = Window.partitionBy("chat")
    preceding_window = chat_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    context = parts.select(
        "chat",
        "part",
        F.sum("own_turns").over(chat_window).alias("n_turns"),
        F.max("part").over(chat_window).alias("last_part"),
        *[
            bit_xor(element_at(half, -1))
            .over(preceding_window)
            .alias(f"earlier_{half}")
            for half in _HASH_HALVES
        ],
    )
    return checkpoint(context.filter("last_part > 0"))


def _xor_hashes(one: Column, other: Column) -> Column:
    return one.bitwiseXOR(other)


def _filter_maximal(parts: DataFrame) -> DataFrame:
    """Deduplicate conversations and drop those that are a prefix of a longer one.

    Both sides are aggregated before the join, so a common conversation or first turn contributes only one row.
    """
    by_full_hash = parts.filter("is_last").groupBy(
        element_at("prefixes", -1).alias("whole")
    )
    min_aggs = [F.min(name).alias(name) for name in ("chat", "n_turns")]
    unique_chats = by_full_hash.agg(*min_aggs, count("*").alias("n_copies"))
    prefixes = parts.select(explode_outer("prefixes").alias("prefix"), "n_turns")
    unique_prefixes = prefixes.groupBy("prefix").agg(F.max("n_turns").alias("longest"))
    is_proper_prefix = (col("whole") == col("prefix")) & (
        col("n_turns") < col("longest")
    )
    return unique_chats.join(
        unique_prefixes.hint("merge"), is_proper_prefix, "left_anti"
    ).drop("whole")


def _loss_spans(entries: Column, template: ChatTemplate) -> Column:
    ends = prefix_scan(
        transform(entries, lambda entry: length(entry["text"])), lambda a, b: a + b
    )
    return array_compact(
        zip_with(entries, ends, lambda entry, end: _loss_span(entry, end, template))
    )


def _loss_span(entry: Column, text_end: Column, template: ChatTemplate) -> Column:
    end = text_end - len(template.after_turn)
    return when(
        entry["trained"].isNotNull(),
        struct((end - entry["trained"]).alias("start"), end.alias("end")),
    )
