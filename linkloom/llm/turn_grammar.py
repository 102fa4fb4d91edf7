"""The grammar of a well-formed conversation, and the edit operations and costs for repairing one.

A well-formed conversation is either empty, or an optional system turn followed by user/assistant turn pairs.
Roles are identified by their first letter.
"""

from collections.abc import Iterator
from typing import NamedTuple

from linkloom.llm.trails import Transition, Step

OPEN_STATES = START, PROMPTED, ASKED, ANSWERED = range(4)
CLOSED = 4

BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"
VALID_ROLE_PAIRS = "su", "ua", "au"

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_TERMINATORS = ".!?"


class EditCosts(NamedTuple):
    """The cost of each edit, and the penalty for retaining a truncated turn. Keeping a turn otherwise costs 0."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def detect_fault(text: str, is_duplicate: bool) -> str | None:
    """Return the first of `FAULTS` that applies to a turn, or None."""
    last_char = text.rstrip(_WHITESPACE)[-1:]
    if not last_char:
        return BLANK
    if is_duplicate:
        return DUPLICATE
    return None if last_char in _SENTENCE_TERMINATORS else TRUNCATED


def expected_role(state: int) -> str:
    """Return the role that an inserted or relabelled turn must have in `state`."""
    return "assistant" if state == ASKED else "user"


def state_after(role: str) -> int:
    return {"s": PROMPTED, "u": ASKED, "a": ANSWERED}[role[0]]


def turn_step(initial: str, fault: str | None, costs: EditCosts) -> Step:
    """Return the transitions that consume one turn: Delete, or Keep or Rerole preceded by at most one Insert.

    No other Inserts are needed here. Two consecutive Inserts add a whole exchange, and an Insert before a Delete
    can be moved after it, which gives a lexicographically smaller audit string.
    """
    penalty = costs.truncated if fault == TRUNCATED else 0

    def iter_transitions(start: int) -> Iterator[Transition]:
        yield Transition(start, costs.delete, "D")
        if fault in (BLANK, DUPLICATE):
            return
        for state, insert_cost, edits in (
            (start, 0, ""),
            (state_after(expected_role(start)), costs.insert, "I"),
        ):
            if initial == expected_role(state)[0] or (initial, state) == ("s", START):
                yield Transition(
                    state_after(initial), insert_cost + penalty, edits + "K"
                )
            if initial != expected_role(state)[0]:
                yield Transition(
                    state_after(expected_role(state)),
                    insert_cost + penalty + costs.rerole,
                    edits + "R",
                )

    return {state: list(iter_transitions(state)) for state in OPEN_STATES}


def closing_step(costs: EditCosts) -> Step:
    """Return the Insert transitions that complete the last exchange."""
    missing_turns = {START: 0, PROMPTED: 2, ASKED: 1, ANSWERED: 0}
    return {
        state: [Transition(CLOSED, count * costs.insert, "I" * count)]
        for state, count in missing_turns.items()
    }
