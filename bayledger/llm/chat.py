"""Format conversations for fine-tuning, with per-turn spans and a loss mask.

By default, each conversation is one training example. However, rendering every prefix is quadratic
in the number of turns, and thousands of turns exceed any model's context. An optional window
therefore splits long conversations into several examples that are rendered by separate tasks.
"""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, floor, lit, when

from bayledger.llm.chat_templates import (
    DelimitedTurnTemplate,
    Message,
    TurnSpan,
    Template,
    render,
)
from bayledger.llm.tasks import map_rows
from bayledger.llm.turns import split_by_turn_count, select_turns
from bayledger.operators.sequences import with_running_extremes
from bayledger.workspace import materialise

_TURN = {
    "turn": pa.int64(),
    "role": pa.string(),
    "trained": pa.bool_(),
    "repeated": pa.bool_(),
}
_EXAMPLE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "turns": pa.list_(
            pa.struct(_TURN | dict.fromkeys(TurnSpan._fields, pa.int64()))
        ),
        "rewrites_history": pa.bool_(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "rewrites_history": pa.bool_(),
    }
)
_DIGEST_OR_EXAMPLE_SCHEMA = pa.schema(
    {"digest": pa.struct(_DIGEST_SCHEMA), "example": pa.struct(_EXAMPLE_SCHEMA)}
)


def format_conversations(
    conversations: DataFrame,
    template: Template = DelimitedTurnTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    window: int | None = None,
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` into one row per training example.

    Each example has the formatted ``text``, its ``turns`` with their spans, and a
    ``rewrites_history`` flag. The loss mask consists of the text spans of turns marked ``trained``.

    If ``window`` is set, conversations with more turns than that are split by ``part`` and have
    ``is_whole`` set to false. Each part holds the exchanges (prompts and their answers) that start
    within one window. Later parts are prefixed with a copy of the leading system turn, marked
    ``repeated``. An exchange is split only if it is longer than the window. Turns are counted by
    position, so turn numbers only determine ordering.

    A null text or role is treated as empty. Rows with a null ``turn`` sort last, ties are broken by
    role and then text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input produces no examples.
    """
    turns = select_turns(conversations)
    sort_cols = [asc_nulls_last("turn"), "role", "text"]
    short_df, long_df = (
        (turns, None)
        if window is None
        else split_by_turn_count(turns, window, sort_cols)
    )
    df = short_df.withColumns(
        {"part": lit(0), "is_whole": lit(True), "repeated": lit(False)}
    )
    if long_df is not None:
        df = df.unionByName(
            _split_long_conversations(long_df, window, trained_roles).select(
                *df.columns
            )
        )

    def build_examples(rows: Iterable[dict]) -> Iterator[dict]:
        key_cols = ("conv_id", "part", "is_whole")
        for key, group in groupby(rows, itemgetter(*key_cols)):
            yield dict(zip(key_cols, key)) | _build_example(
                list(group), template, trained_roles
            )

    df = df.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", *sort_cols
    )
    return map_rows(df, build_examples, _EXAMPLE_SCHEMA)


def compute_conversation_digests(
    examples: DataFrame, template: DelimitedTurnTemplate = DelimitedTurnTemplate()
) -> DataFrame:
    """Parse and hash each formatted conversation so it can be validated against the source.

    ``turns_sha256`` covers the role and text of each parsed turn, each followed by a newline; a
    repeated system turn counts once. ``loss_chars`` and ``loss_sha256`` cover the unescaped text
    under the loss mask. Single-example conversations are hashed before the shuffle. Longer ones are
    hashed incrementally in part order, so their examples are never all in memory at once.
    """

    def digest_unsplit_conversations(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            yield (
                {"digest": _compute_digest([row], template)}
                if row["is_whole"]
                else {"example": row}
            )

    def digest_split_conversations(rows: Iterable[dict]) -> Iterator[dict]:
        for (_, has_digest), group in groupby(
            rows, lambda row: (row["conv_id"], bool(row["digest"]))
        ):
            if has_digest:
                yield from map(itemgetter("digest"), group)
            else:
                yield _compute_digest(map(itemgetter("example"), group), template)

    sorted_df = (
        map_rows(examples, digest_unsplit_conversations, _DIGEST_OR_EXAMPLE_SCHEMA)
        .withColumn("conv_id", coalesce("digest.conv_id", "example.conv_id"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "example.part")
    )
    return map_rows(sorted_df, digest_split_conversations, _DIGEST_SCHEMA)


def _split_long_conversations(
    long_df: DataFrame, window: int, trained_roles: Collection[str]
) -> DataFrame:
    """Assign turns to even-numbered parts, reserving odd numbers for overflow of a split exchange."""
    position = col("position")
    is_answer = col("role").isin(list(trained_roles))

    def forward_fill_position(
        df: DataFrame, col_name: str, condition: Column
    ) -> DataFrame:
        marked_df = df.withColumn(col_name, when(condition, position))
        extremes_df = with_running_extremes(
            marked_df, ["conversation"], floor(position / 4096), "position", col_name
        )
        filled_df = extremes_df.withColumn(col_name, coalesce(col_name, "before")).drop(
            "before", "after"
        )
        return materialise(filled_df, "turns")

    df = forward_fill_position(long_df, "answer_at", is_answer)
    is_exchange_start = (position == 0) | (col("answer_at") == position - 1)
    df = forward_fill_position(df, "exchange_at", is_exchange_start)
    overflow = floor((position - col("exchange_at")) / window)
    part = 2 * (floor(col("exchange_at") / window) + overflow) - (overflow > 0).cast(
        "int"
    )
    df = df.withColumn("repeated", lit(False))
    later_parts = (
        df.select("conversation", part.alias("part")).filter("part > 0").distinct()
    )
    system_turns = df.filter((position == 0) & (col("role") == "system"))
    repeated_turns = system_turns.join(later_parts, "conversation").withColumn(
        "repeated", lit(True)
    )
    return (
        df.withColumn("part", part)
        .unionByName(repeated_turns)
        .withColumn("is_whole", lit(False))
    )


def _build_example(
    turns: Collection[dict], template: Template, trained_roles: Collection[str]
) -> dict:
    rendered = render(template, [Message(row["role"], row["text"]) for row in turns])
    annotated_turns = [
        row
        | {"trained": row["role"] in trained_roles and not row["repeated"]}
        | span._asdict()
        for row, span in zip(turns, rendered.spans)
    ]
    return {
        "text": rendered.text,
        "turns": annotated_turns,
        "rewrites_history": rendered.rewrites_history,
    }


def _compute_digest(examples: Iterable[dict], template: DelimitedTurnTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for example in examples:
        formatted = example["text"]
        totals["conv_id"] = example["conv_id"]
        totals["formatted_chars"] += len(formatted)
        totals["rewrites_history"] |= example["rewrites_history"]
        for (role, text), turn in zip(
            template.parse(formatted), example["turns"], strict=True
        ):
            if not turn["repeated"]:
                totals["n_turns"] += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
        for turn in filter(itemgetter("trained"), example["turns"]):
            text = template.unescape(formatted[turn["text_start"] : turn["text_end"]])
            totals["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
