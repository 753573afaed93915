"""Tests for conversation repair against brute-force search. All conversations are synthetic."""

import math
import random
from itertools import product

import pytest

from bayledger.llm.auction import Arc, Auction
from bayledger.llm.conversation_repair import (
    repair_conversations,
    build_repair_reports,
    explode_repaired_turns,
)
from bayledger.llm.repair_lattice import ENDED, START, EditCosts, cheapest_scripts
from tests.builders import collect_sorted_rows
from tests.llm.plain_repair import VALID_ROLE_PATTERN, build_reference_report
from tests.llm.samples import (
    inject_task_failures,
    get_executed_plan,
    add_conflicting_columns,
)

ROLES = (
    ["user"] * 4
    + ["assistant"] * 4
    + ["system", "agent", "tool", "User", " ", "", None]
)


def make_conversations_df(spark, rows: list[tuple]):
    schema = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    return add_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(3))


def random_rows(rng: random.Random, n_rows: int) -> list[tuple]:
    def generate_text() -> str | None:
        suffix = rng.choice([".", ".", "?\n", "! ", "", ".\xa0"])
        return rng.choice(
            [f"said {rng.randrange(4 * n_rows)}{suffix}"] * 12 + [None, " \t"]
        )

    turns = [rng.choice([turn, turn, turn, turn + 3, None]) for turn in range(n_rows)]
    return [(turn, rng.choice(ROLES), generate_text()) for turn in turns]


def enumerate_edit_scripts(shape: str, costs: EditCosts):
    """Yield (cost, audit) for each script with a valid role sequence and at most two insertions."""

    def get_edit_options(symbol: str) -> list[tuple]:
        penalty = costs.truncated * symbol.isupper()
        keep_options = [
            ("K", symbol.lower(), penalty),
            *(("R", x, costs.rerole + penalty) for x in "ua"),
        ]
        return [("D", "", costs.delete), *(keep_options if symbol != "-" else [])]

    def with_insertion(scripts: set) -> set:
        insertions = [("I", role, costs.insert) for role in "ua"]
        return {
            (*s[:i], x, *s[i:])
            for s in scripts
            for i in range(len(s) + 1)
            for x in insertions
        }

    base_scripts = set(product(*map(get_edit_options, shape)))
    for script in base_scripts | with_insertion(
        base_scripts | with_insertion(base_scripts)
    ):
        if VALID_ROLE_PATTERN.fullmatch("".join(role for _, role, _ in script)):
            yield sum(cost for *_, cost in script), "".join(edit for edit, *_ in script)


def test_auction_finds_lexicographically_first_shortest_path_in_random_lattices():
    rng, width, n_nodes = random.Random(0), 3, 60
    for _ in range(100):
        arcs = [
            [
                Arc(head, rng.randint(head // width == node // width, 3), label)
                for label, head in enumerate(
                    range(node - node % width, n_nodes)[: 2 * width]
                )
                if head != node and rng.random() < 0.7
            ]
            for node in range(n_nodes)
        ]
        best = [(math.inf, [])] * (n_nodes - 1) + [(0, [])]
        for node in [*reversed(range(n_nodes - 1))] * n_nodes:
            for head, length, label in arcs[node]:
                best[node] = min(
                    best[node], (length + best[head][0], [label, *best[head][1]])
                )

        auction = Auction(arcs, width, n_nodes - 1)

        labels = [arc.label for arc in auction.path_from(0) or []]
        assert (auction.prices[0], labels) == best[0]
        for price, out_arcs in zip(auction.prices, arcs):
            assert all(
                price <= arc.length + auction.prices[arc.head] for arc in out_arcs
            )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=3, delete=3, insert=2, truncated=1)]
)
def test_short_shapes_get_lexicographically_first_min_cost_script(costs):
    for shape in (
        "".join(symbols) for n in range(4) for symbols in product("suaoA-", repeat=n)
    ):
        edits, cost = cheapest_scripts(shape, ENDED, costs)[START]
        assert (cost, edits) == min(enumerate_edit_scripts(shape, costs)), shape


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (2, "user", "Hi."),
        (5, "user", " "),
        (6, "user", "And th"),
        (7, "user", "Why?"),
        (8, "assistant", "So."),
    ]
    repairs_df = repair_conversations(
        make_conversations_df(spark, [(1, *row) for row in rows])
    )

    assert get_executed_plan(repairs_df).count("Exchange") == 1
    assert collect_sorted_rows(build_repair_reports(repairs_df))[0][:-1] == (
        1,
        2,
        1,
        1,
        1,
        5,
        7,
        "KKDRDDKK",
    )
    assert collect_sorted_rows(
        explode_repaired_turns(repairs_df), "turn", "role", "text"
    ) == [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (2, "assistant", "Hi."),
        (3, "user", "Why?"),
        (4, "assistant", "So."),
    ]


@pytest.mark.parametrize("segment_rows", [1, 7, 1000])
def test_reports_match_reference_for_any_segment_size(spark, segment_rows):
    rng = random.Random(1)
    alternating = [
        (turn, ("user", "assistant")[turn % 2], f"{turn}.") for turn in range(60)
    ]
    conversations = {None: random_rows(rng, 20)} | {
        i: random_rows(rng, i % 25) for i in range(100)
    }
    conversations |= {
        100: random_rows(rng, 700),
        101: [(None, "user", "One row, again and again.")] * 300,
        102: alternating[:30] + alternating[31:],
        103: [(0, "user", "very long " * 100_000 + "?"), (1, "assistant", "Yes.")],
    }
    rows = [
        (conv_id, *row)
        for conv_id, conv_rows in conversations.items()
        for row in conv_rows
    ]
    rng.shuffle(rows)
    expected_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id INT"
    )

    repairs_df = repair_conversations(
        make_conversations_df(spark, rows), segment_rows=segment_rows
    ).cache()

    expected_reports = [
        (conv_id, *build_reference_report(conv_rows))
        for conv_id, conv_rows in conversations.items()
    ]
    assert (
        collect_sorted_rows(
            build_repair_reports(inject_task_failures(repairs_df), expected_ids_df)
        )
        == expected_reports
    )
    assert (
        repairs_df.selectExpr("max(length(replace(audit, 'I')))").first()[0]
        <= segment_rows
    )
    turn_numbers = collect_sorted_rows(
        explode_repaired_turns(repairs_df).filter("conv_id = 100"), "turn"
    )
    assert turn_numbers == [(turn,) for turn in range(len(turn_numbers))] != []


def test_empty_input_max_turn_gap_and_invalid_costs(spark):
    assert (
        build_repair_reports(
            repair_conversations(make_conversations_df(spark, []))
        ).collect()
        == []
    )
    max_gap_df = make_conversations_df(
        spark, [(1, -(2**63), "user", "A?"), (1, 2**63 - 1, "user", "B.")]
    )
    assert collect_sorted_rows(
        build_repair_reports(repair_conversations(max_gap_df)), "gaps"
    ) == [(2**63 - 1,)]
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)
