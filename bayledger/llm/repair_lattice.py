"""Minimum-cost repair of a conversation's role sequence, as a shortest path through a lattice.

A valid conversation is either empty, or user/assistant pairs after an optional system turn. Each
node pairs the number of rows consumed with a state of that grammar. Each arc is an edit, labelled
by its initial: Delete, Insert, Keep or Rerole (change the role).

Rows are encoded as a *shape* string with one marker per row: the initial of the role (``o`` for any
other role), in upper case if the row is truncated, or ``-`` if the row must be deleted.
"""

from dataclasses import dataclass
from typing import NamedTuple

from bayledger.llm.auction import Arc, Auction

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, ENDED = range(5)
DELETE_MARKER = "-"

_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free, but any retained truncated row adds ``truncated``."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "every edit must cost at least 1, and a truncated row at least 0"
            )


class EditScript(NamedTuple):
    edits: str
    cost: int


def get_row_marker(role: str, truncated: bool) -> str:
    """Return the shape marker for a row that may be retained."""
    initial = role[0] if role.startswith(("s", "u", "a")) else "o"
    return initial.upper() if truncated else initial


def get_expected_role(state: int) -> str:
    """Return the role assigned to a turn that is inserted or reroled in ``state``."""
    return "assistant" if state == AFTER_USER else "user"


def get_next_state(state: int, role: str) -> int:
    return _TRANSITIONS[state, role[0]]


def cheapest_scripts(
    shape: str, exit_state: int, costs: EditCosts
) -> dict[int, EditScript]:
    """Return the minimum-cost edit script for each entry state that can reach ``exit_state``.

    Ties are broken by ASCII order of the script. Unless ``exit_state`` is ``ENDED``, a script
    stops at its last row and defers any trailing insertion to the rows that follow.
    """
    n_states = len(STATES)
    final_offset = len(STATES) * len(shape)
    arcs = [
        _build_row_arcs(n_states * row, state, marker, costs)
        for row, marker in enumerate(shape)
        for state in STATES
    ]
    arcs += [
        _build_final_arcs(final_offset, state, costs) if exit_state == ENDED else []
        for state in STATES
    ]
    auction = Auction(arcs, n_states, final_offset + exit_state)
    return {
        state: EditScript("".join(arc.label for arc in path), auction.prices[state])
        for state in STATES
        if (path := auction.path_from(state)) is not None
    }


def _build_row_arcs(
    layer_offset: int, state: int, marker: str, costs: EditCosts
) -> list[Arc]:
    if state == ENDED:
        return []
    next_offset = layer_offset + len(STATES)
    expected_state = get_next_state(state, get_expected_role(state))
    arcs = [
        Arc(next_offset + state, costs.delete, "D"),
        Arc(layer_offset + expected_state, costs.insert, "I"),
    ]
    if marker != DELETE_MARKER:
        penalty = costs.truncated * marker.isupper()
        if (state_if_kept := _TRANSITIONS.get((state, marker.lower()))) is not None:
            arcs.append(Arc(next_offset + state_if_kept, penalty, "K"))
        if state_if_kept != expected_state:
            arcs.append(Arc(next_offset + expected_state, costs.rerole + penalty, "R"))
    return arcs


def _build_final_arcs(layer_offset: int, state: int, costs: EditCosts) -> list[Arc]:
    if state in (AFTER_SYSTEM, AFTER_USER):
        return [
            Arc(
                layer_offset + get_next_state(state, get_expected_role(state)),
                costs.insert,
                "I",
            )
        ]
    return [] if state == ENDED else [Arc(layer_offset + ENDED, 0, "")]
