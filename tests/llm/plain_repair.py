"""Reference implementation of conversation repair, using dynamic programming over full edit scripts."""

import hashlib
import re
from itertools import pairwise

VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")


def find_min_cost_repair(
    rows: list[tuple], defects: list[str]
) -> tuple[int, str, list[str]]:
    """Return the cost, audit string and ``role:text`` lines of the optimal repair of (role, text) rows."""
    best = {"": (0, "", [])}

    def relax(
        states: dict, prev_role: str, role: str, text: str, edit_cost: int, edit: str
    ) -> None:
        if prev_role + role[:1] in ("s", "u", "su", "ua", "au") and role:
            cost, audit, lines = best[prev_role]
            candidate = cost + edit_cost, audit + edit, [*lines, f"{role}:{text}"]
            states[role[0]] = min(candidate, states.get(role[0], candidate))

    for row, defect in [*zip(rows, defects), (None, None)]:
        for role in ("user", "assistant", "user"):
            for prev_role in list(best):
                relax(best, prev_role, role, "", 5, "I")
        if row:
            next_best = {
                prev_role: (cost + 2, f"{audit}D", x)
                for prev_role, (cost, audit, x) in best.items()
            }
            for prev_role in best if defect in ("", "truncated") else ():
                relax(next_best, prev_role, *row, 5 * bool(defect), "K")
                for role in ("user", "assistant"):
                    relax(next_best, prev_role, role, row[1], 1 + 5 * bool(defect), "R")
            best = next_best
    return min(best[prev_role] for prev_role in ("", "a"))


def build_reference_report(rows: list[tuple]) -> tuple:
    """Build the expected report for one conversation's (turn, role, text) rows, excluding its ID."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns = {row[0] for row in rows} - {None}
    messages = [row[1:] for row in rows]

    def classify_defect(index: int) -> str:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", messages[index][1])
        if not non_whitespace:
            return "blank"
        if messages[index] in messages[:index]:
            return "duplicate"
        return "" if non_whitespace[-1] in ".!?" else "truncated"

    defects = [*map(classify_defect, range(len(rows)))]
    cost, audit, lines = find_min_cost_repair(messages, defects)
    assert VALID_ROLE_PATTERN.fullmatch("".join(line[0] for line in lines))
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(defects.count, ("blank", "duplicate", "truncated")),
        sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )
