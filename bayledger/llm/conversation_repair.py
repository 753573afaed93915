"""Repair conversation structure with minimum-cost edits and record an audit trail.

Each row is assigned the first fault that applies: *blank* if it contains only ASCII whitespace,
*duplicate* if its role and text appeared earlier, or *truncated* if its last non-whitespace
character is not one of ``.!?``. Blank and duplicate rows are always deleted. The edits are found
as a shortest path; see ``repair_lattice``.

Conversations are repaired in *segments* of bounded size. Most fit in one segment, so their texts
are shuffled only once. For a long conversation, each segment's cost is computed in parallel for
every pair of entry and exit states of the grammar. The auction algorithm runs on this small set of
costs to choose the boundary states, and each segment is then repaired independently. The result is
the same as running one auction over the whole conversation.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    floor,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from bayledger.llm import repair_lattice as lattice
from bayledger.llm.auction import Arc, Auction
from bayledger.llm.repair_lattice import ENDED, DELETE_MARKER, START, STATES, EditCosts
from bayledger.llm.tasks import map_rows
from bayledger.llm.turns import split_by_turn_count, select_turns
from bayledger.operators.groups import with_salted_totals
from bayledger.workspace import materialise

FAULT_TYPES = BLANK, DUPLICATE, TRUNCATED = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_MAX_INT64 = 2**63 - 1

_SEGMENT_KEY_FIELDS = {"conv_id": pa.int64(), "segment": pa.int64()}
_AUDIT_FIELDS = dict.fromkeys(COUNT_COLUMNS, pa.int64()) | {"audit": pa.string()}
_ADJACENT_TURN_TYPE = pa.struct({"turn": pa.int64(), "role": pa.string()})
_TRANSITION_TYPE = pa.struct(
    dict.fromkeys(["entry", "exit", "cost", "n_turns"], pa.int64())
)
_SEGMENT_COST_SCHEMA = pa.schema(
    _SEGMENT_KEY_FIELDS
    | {"crossings": pa.list_(_TRANSITION_TYPE), "last": _ADJACENT_TURN_TYPE}
)
_SEGMENT_PLAN_SCHEMA = pa.schema(
    _SEGMENT_KEY_FIELDS
    | dict.fromkeys(["entry", "exit", "first_turn"], pa.int64())
    | {"previous": _ADJACENT_TURN_TYPE}
)
_REPAIR_SCHEMA = pa.schema(
    _SEGMENT_KEY_FIELDS
    | {"is_whole": pa.bool_(), "first_turn": pa.int64()}
    | _AUDIT_FIELDS
    | {"turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))}
)
_REPORT_SCHEMA = pa.schema(
    {"conv_id": pa.int64()} | _AUDIT_FIELDS | {"repaired_sha256": pa.string()}
)


def repair_conversations(
    conversations: DataFrame, costs: EditCosts = EditCosts(), segment_rows: int = 256
) -> DataFrame:
    """Repair rows of ``conv_id, turn, role, text``, returning one row per conversation segment.

    Each row has the repaired ``turns``, an ``audit`` string with one letter per edit, the total
    ``cost``, and counts of each fault type, ``illegal`` adjacent role pairs and ``gaps`` in the
    turn numbers. Cost ties are broken by the ASCII order of the audit string. ``segment_rows`` does
    not affect the repair chosen.

    Roles are compared by their first letter, and a null role or text is treated as empty. Rows are
    sorted by turn (nulls first), role and text; identical rows count as duplicates. Rows with a
    null ``conv_id`` form one conversation. Texts may be any length, other columns are ignored, and
    empty input produces empty output.
    """
    short_df, long_df = split_by_turn_count(
        select_turns(conversations), segment_rows, ["turn", "role", "text"]
    )
    segments = _collect_sorted_rows(short_df.withColumn("seen", lit(False)), "conv_id")
    default_plan = {
        "segment": 0,
        "entry": START,
        "exit": ENDED,
        "first_turn": 0,
        "previous": None,
    }
    segments = segments.withColumns(
        {name: lit(value) for name, value in default_plan.items()}
    )
    if long_df is not None:
        segments = segments.unionByName(_plan_segments(long_df, costs, segment_rows))
    return map_rows(segments, partial(_repair_segments, costs=costs), _REPAIR_SCHEMA)


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Explode repairs into rows of ``conv_id, turn, role, text``, with turns numbered from 0."""
    return repairs.select("conv_id", "first_turn", posexplode("turns")).select(
        "conv_id",
        (col("first_turn") + col("pos")).alias("turn"),
        "col.role",
        "col.text",
    )


def build_repair_reports(
    repairs: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return one row per conversation with its counts, full ``audit`` and ``repaired_sha256``.

    The digest covers each repaired turn as ``role:text``, joined by newlines. Single-segment
    conversations are hashed before the shuffle; longer ones are hashed incrementally by segment.
    Every ``conv_id`` in ``expected`` is reported; those without rows get zero counts and the digest
    of the empty string. The gap count is capped at the maximum 64-bit signed integer.
    """
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    text = array_join(lines, "\n")
    is_whole = col("is_whole")
    parts = repairs.select(
        *_SEGMENT_KEY_FIELDS,
        *_AUDIT_FIELDS,
        when(is_whole, sha2(text, 256)).alias("digest"),
        when(~is_whole & (size("turns") > 0), text).alias("text"),
    )
    if expected is not None:
        expected_ids = expected.select(col("conv_id").cast("long")).distinct()
        parts = parts.unionByName(expected_ids, allowMissingColumns=True)
    return map_rows(
        _partition_by_conversation(parts), _aggregate_reports, _REPORT_SCHEMA
    )


def _collect_sorted_rows(df: DataFrame, *keys: str) -> DataFrame:
    sorted_rows = sort_array(collect_list(struct("turn", "role", "text", "seen")))
    return df.repartition(*keys).groupBy(*keys).agg(sorted_rows.alias("rows"))


def _partition_by_conversation(segments: DataFrame) -> DataFrame:
    return segments.repartition("conv_id").sortWithinPartitions(*_SEGMENT_KEY_FIELDS)


def _plan_segments(
    long_df: DataFrame, costs: EditCosts, segment_rows: int
) -> DataFrame:
    """Split long conversations into segments with the context needed to repair each separately."""
    position = col("position")
    dedup_key = struct("role", sha2("text", 256))
    turns_df = with_salted_totals(
        long_df.withColumn("content", dedup_key),
        ["conversation", "content"],
        {"first_seen": (F.min, position)},
        spread_by=["position"],
    ).withColumns(
        {
            "segment": floor(position / segment_rows),
            "seen": position > col("first_seen"),
        }
    )
    segments = materialise(
        _collect_sorted_rows(turns_df, *_SEGMENT_KEY_FIELDS), "segments"
    )
    costs_df = map_rows(
        segments, partial(_compute_transition_costs, costs=costs), _SEGMENT_COST_SCHEMA
    )
    plan_df = map_rows(
        _partition_by_conversation(costs_df),
        _select_cheapest_path,
        _SEGMENT_PLAN_SCHEMA,
    )
    join_key = struct(*_SEGMENT_KEY_FIELDS).alias("place")
    return (
        segments.select(join_key, "rows")
        .join(plan_df.select(join_key, "*"), "place")
        .drop("place")
    )


def _detect_faults(rows: list[dict]) -> list[str | None]:
    faults, seen_keys = [], set()
    for row in rows:
        dedup_key = (row["role"], row["text"])
        stripped_text = row["text"].rstrip(_WHITE_SPACE)
        if not stripped_text:
            faults.append(BLANK)
        elif row["seen"] or dedup_key in seen_keys:
            faults.append(DUPLICATE)
        else:
            faults.append(None if stripped_text.endswith(_SENTENCE_ENDS) else TRUNCATED)
        seen_keys.add(dedup_key)
    return faults


def _encode_row_pattern(rows: list[dict], faults: list[str | None]) -> str:
    return "".join(
        (
            DELETE_MARKER
            if fault in (BLANK, DUPLICATE)
            else lattice.get_row_marker(row["role"], bool(fault))
        )
        for row, fault in zip(rows, faults)
    )


def _compute_transition_costs(
    segments: Iterable[dict], costs: EditCosts
) -> Iterator[dict]:
    """Yield each segment's minimum-cost state transitions, sorted by audit string.

    Every audit string for a segment ends at its last row, so none is a prefix of another. The first
    segment in which two repairs differ therefore determines their sort order.
    """
    for segment in segments:
        rows = segment.pop("rows")
        pattern = _encode_row_pattern(rows, _detect_faults(rows))
        scripts = sorted(
            (script, entry_state, exit_state)
            for exit_state in STATES
            for entry_state, script in lattice.cheapest_scripts(
                pattern, exit_state, costs
            ).items()
        )
        transitions = [
            (entry_state, exit_state, cost, len(edits) - edits.count("D"))
            for (edits, cost), entry_state, exit_state in scripts
        ]
        yield segment | {"crossings": transitions, "last": rows[-1]}


def _select_cheapest_path(priced: Iterable[dict]) -> Iterator[dict]:
    """Yield each segment's transition on the minimum-cost path through its conversation."""
    width = len(STATES)
    for conv_id, segments in groupby(priced, itemgetter("conv_id")):
        arcs, prev_turns = [[] for _ in STATES], [None]
        for segment in segments:
            next_layer_start = len(arcs)
            for entry_state, exit_state, cost, n_turns in map(
                dict.values, segment["crossings"]
            ):
                arcs[next_layer_start - width + entry_state].append(
                    Arc(next_layer_start + exit_state, cost, n_turns)
                )
            arcs += [[] for _ in STATES]
            prev_turns.append(segment["last"])

        state, n_turns = START, 0
        path = Auction(arcs, width, len(arcs) - width + ENDED).path_from(START)
        for segment_idx, (arc, prev_turn) in enumerate(zip(path, prev_turns)):
            values = conv_id, segment_idx, state, arc.head % width, n_turns, prev_turn
            yield dict(zip(_SEGMENT_PLAN_SCHEMA.names, values))
            state = arc.head % width
            n_turns = n_turns + arc.label


def _repair_segments(segments: Iterable[dict], costs: EditCosts) -> Iterator[dict]:
    # Cache the edit scripts, since short conversations have few distinct row patterns.
    get_scripts = lru_cache(maxsize=1 << 14)(
        partial(lattice.cheapest_scripts, costs=costs)
    )
    for segment in segments:
        rows = segment.pop("rows")
        entry_state = segment["entry"]
        exit_state = segment["exit"]
        faults = _detect_faults(rows)
        edits, cost = get_scripts(_encode_row_pattern(rows, faults), exit_state)[
            entry_state
        ]
        pairs = list(pairwise(filter(None, [segment["previous"], *rows])))
        gaps = sum(
            max(b["turn"] - a["turn"] - 1, 0) for a, b in pairs if a["turn"] is not None
        )
        yield {
            **segment,
            **{fault: faults.count(fault) for fault in FAULT_TYPES},
            "is_whole": segment["segment"] == 0 and exit_state == ENDED,
            "gaps": min(gaps, _MAX_INT64),
            "illegal": sum(
                a["role"][:1] + b["role"][:1] not in _VALID_ROLE_PAIRS for a, b in pairs
            ),
            "cost": cost,
            "audit": edits,
            "turns": list(_apply_edits(rows, edits, entry_state)),
        }


def _apply_edits(rows: list[dict], edits: str, state: int) -> Iterator[tuple[str, str]]:
    row_iter = iter(rows)
    for edit in edits:
        row = {"text": ""} if edit == "I" else next(row_iter)
        if edit != "D":
            role = row["role"] if edit == "K" else lattice.get_expected_role(state)
            state = lattice.get_next_state(state, role)
            yield role, row["text"]


def _aggregate_reports(parts: Iterable[dict]) -> Iterator[dict]:
    for conv_id, group in groupby(parts, itemgetter("conv_id")):
        totals, audits = dict.fromkeys(COUNT_COLUMNS, 0), []
        hasher = hashlib.sha256()
        separator = ""
        digest = None
        for part in (part for part in group if part["segment"] is not None):
            totals = {
                name: min(totals[name] + part[name], _MAX_INT64)
                for name in COUNT_COLUMNS
            }
            audits.append(part["audit"])
            digest = part["digest"]
            if part["text"] is not None:
                hasher.update((separator + part["text"]).encode())
                separator = "\n"
        summary = {
            "audit": "".join(audits),
            "repaired_sha256": digest or hasher.hexdigest(),
        }
        yield {"conv_id": conv_id} | totals | summary
