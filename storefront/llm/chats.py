"""Deduplicate chat logs by prefix and format them as training text.

Services often log the whole conversation again after every turn, which would overrepresent early
turns in training. Each turn therefore gets a rolling 128-bit hash of the conversation up to that
point. A log whose final hash occurs inside another log is a prefix of it, and is removed with an
anti-join. The remaining logs are rendered with a chat template.

Only built-in expressions are used. Hashes and text are processed in parts of ``TURNS_PER_PART``
turn numbers, so a conversation need not fit in a single task, and the text is shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    greatest,
    length,
    lit,
    max_by,
    md5,
    replace,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from storefront.llm.corpus import read_table
from storefront.session import checkpoint_to_table

TURNS_PER_PART = 1_024
# Tie-break order for turns with the same turn number. Unlisted roles sort first.
ROLES = ("system", "user", "assistant")

_PART_KEYS = ["conv_id", "part"]
_ORDER_COLUMNS = ["turn", "role_rank", "digest"]
_HASH_COLUMNS = ["hash_low", "hash_high"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``after_role``, text, ``closing``, ``after_turn``.

    ``markers`` are the tokenizer's special tokens. Within a role or text they are escaped with a
    space after the first character, so a message can't inject another turn.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def defused(self, text: Column) -> Column:
        for marker in self.markers:
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def deduplicate_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the logs in ``turns`` (conv_id, turn, role, text) that aren't a prefix of a longer log.

    The output columns are conv_id, ``n_turns`` and ``n_copies``. Among identical logs, the smallest
    id is kept. Logs are compared by role and text in turn order, ignoring the actual turn numbers.

    Null roles become ``unknown`` and null text becomes empty; long text is not truncated. Null turn
    numbers sort first. Duplicate rows count once, while distinct rows with the same turn number are
    all kept, ordered by ``ROLES`` and then by hash. Rows with a null conv_id are dropped and extra
    columns are ignored. Empty input produces empty output.
    """
    return _drop_prefix_duplicates(
        checkpoint_to_table(_prefix_hashes(_numbered(turns, turns_per_part)))
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the logs kept by `deduplicate_conversations` as ``text``, one row per ``part``.

    A conversation is the concatenation of its parts, and usually has only part 0.
    ``trained_spans`` lists the character ranges to compute the loss on, from ``start`` (0-based) to
    ``end`` (exclusive). Each covers the text and closing marker of a turn in ``trained_roles``.
    """
    numbered_turns = _numbered(turns, turns_per_part)
    prefixes = checkpoint_to_table(_prefix_hashes(numbered_turns))
    deduplicated_parts = (
        prefixes.select(_PART_KEYS)
        .distinct()
        .join(_drop_prefix_duplicates(prefixes), "conv_id")
    )

    role = template.defused(col("role"))
    text = template.defused(col("text"))
    turn_struct = struct(
        *_ORDER_COLUMNS,
        concat(lit(template.opening), role, lit(template.after_role)).alias("head"),
        concat(text, lit(template.closing)).alias("body"),
        col("role").isin(list(template.trained_roles)).alias("trained"),
    )
    rendered_turns = transform(
        "pieces",
        lambda turn: concat(turn["head"], turn["body"], lit(template.after_turn)),
    )
    return (
        _with_tiebreakers(numbered_turns.join(deduplicated_parts, _PART_KEYS))
        .groupBy(*_PART_KEYS, "n_turns", "n_copies")
        .agg(sort_array(collect_set(turn_struct)).alias("pieces"))
        .select(
            *_PART_KEYS,
            "n_turns",
            "n_copies",
            array_join(rendered_turns, "").alias("text"),
            _training_spans(col("pieces"), len(template.after_turn)).alias(
                "trained_spans"
            ),
        )
    )


def run_formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate conversations by prefix and render them as ChatML."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def _numbered(turns: DataFrame, turns_per_part: int) -> DataFrame:
    return turns.where(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(floor(greatest("turn", lit(0)) / turns_per_part), lit(0)).alias(
            "part"
        ),
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )


def _with_tiebreakers(numbered_turns: DataFrame) -> DataFrame:
    """Add tie-breaker columns for ordering turns. They are cheaper to recompute than to shuffle."""
    return numbered_turns.withColumns(
        {
            "role_rank": array_position(lit(list(ROLES)), col("role")),
            "digest": unhex(md5(concat_ws(":", length("role"), "role", "text"))),
        }
    )


def _prefix_hashes(numbered_turns: DataFrame) -> DataFrame:
    """Compute each turn's ``position`` and the log's prefix hashes ``before`` and ``through`` it.

    The rolling hash is the XOR of per-turn hashes of content and position, so parts can be hashed
    independently and then combined.
    """
    turns = (
        _with_tiebreakers(numbered_turns)
        .select(*_PART_KEYS, *_ORDER_COLUMNS)
        .repartition(*_PART_KEYS)
        .distinct()
    )
    indexed_turns = _with_running_aggregates(
        turns, {"position": lit(1)}, F.sum, lambda a, b: a + b
    )
    turn_hashes = {
        name: xxhash64(lit(name), "position", "digest") for name in _HASH_COLUMNS
    }
    previous_hashes = (
        col(name).bitwiseXOR(turn_hash).alias(name)
        for name, turn_hash in turn_hashes.items()
    )
    return _with_running_aggregates(
        indexed_turns, turn_hashes, bit_xor, lambda a, b: a.bitwiseXOR(b)
    ).select(
        *_PART_KEYS,
        "position",
        struct(*previous_hashes).alias("before"),
        struct(_HASH_COLUMNS).alias("through"),
    )


def _with_running_aggregates(
    turns: DataFrame,
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add running aggregates starting from 0. Only one summary row per part is shuffled."""
    running_window = (
        Window.partitionBy(_PART_KEYS)
        .orderBy(_ORDER_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    conversation_window = Window.partitionBy("conv_id").orderBy("part")
    prior_parts_window = conversation_window.rowsBetween(Window.unboundedPreceding, -1)
    offset_columns = [
        coalesce(aggregate(col(name)).over(prior_parts_window), lit(0)).alias(name)
        for name in values
    ]
    part_offsets = (
        turns.groupBy(_PART_KEYS)
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .select(*_PART_KEYS, struct(offset_columns).alias("carried"))
    )
    running_columns = {
        name: combine(aggregate(value).over(running_window), col("carried")[name])
        for name, value in values.items()
    }
    return (
        turns.join(part_offsets, _PART_KEYS)
        .withColumns(running_columns)
        .drop("carried")
    )


def _drop_prefix_duplicates(prefixes: DataFrame) -> DataFrame:
    """Deduplicate identical logs and drop those that are a prefix of a longer log.

    Both sides of the anti-join are unique by hash, so a common greeting doesn't create a hot key.
    """
    unique_logs = (
        prefixes.groupBy("conv_id")
        .agg(
            F.max("position").alias("n_turns"),
            max_by("through", "position").alias("hash"),
        )
        .groupBy("hash")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.max("n_turns").alias("n_turns"),
            count("*").alias("n_copies"),
        )
    )
    proper_prefixes = prefixes.where(col("position") > 1).select(
        col("before").alias("hash")
    )
    return unique_logs.join(proper_prefixes.distinct(), "hash", "anti").drop("hash")


def _training_spans(turns: Column, separator_length: int) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        end = start + length(turn["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["trained"], extended_spans).otherwise(acc["spans"])
        return struct((end + separator_length).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_state = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial_state, accumulate_spans)["spans"]


# DuckDB reference query for `run_formatted_chats`. It compares whole logs instead of hashes.
FORMATTED_CHATS_SQL = r"""
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
    WHERE conv_id IS NOT NULL
), placed AS (
    SELECT *,
        greatest(turn, 0) // 1024 AS part,
        row_number() OVER (
            PARTITION BY conv_id
            ORDER BY turn NULLS FIRST,
                coalesce(list_position(['system', 'user', 'assistant'], role), 0),
                md5(length(role) || ':' || role || ':' || text)
        ) AS place,
        '<|im_start|>' || regexp_replace(role, '<(\|(im_start|im_end|endoftext)\|>)', '< \1', 'g')
            || chr(10) AS head,
        regexp_replace(text, '<(\|(im_start|im_end|endoftext)\|>)', '< \1', 'g')
            || '<|im_end|>' AS body
    FROM turns
), logs AS (
    SELECT conv_id, count(*) AS n_turns, list([role, text] ORDER BY place) AS said
    FROM placed
    GROUP BY conv_id
), maximal AS (
    SELECT min(conv_id) AS conv_id, n_turns, count(*) AS n_copies
    FROM logs AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM logs AS other
        WHERE other.said[1] = own.said[1]
            AND other.n_turns > own.n_turns AND other.said[1:own.n_turns] = own.said
    )
    GROUP BY said, n_turns
), measured AS (
    SELECT *,
        sum(length(head || body) + 1) OVER (PARTITION BY conv_id, part ORDER BY place) - 1 AS stop
    FROM placed
)
SELECT conv_id, part, n_turns, n_copies,
    string_agg(head || body || chr(10), '' ORDER BY place) AS text,
    coalesce(
        list({'start': (stop - length(body))::INT, 'end': stop::INT} ORDER BY place)
            FILTER (role = 'assistant'),
        []
    ) AS trained_spans
FROM measured JOIN maximal USING (conv_id)
GROUP BY conv_id, part, n_turns, n_copies
"""
