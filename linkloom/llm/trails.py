"""Minimum-cost (Viterbi) paths through a small state machine, with ties broken lexicographically by output.

Each path's output string is stored as a `Trail`, a persistent data structure: appending a letter creates one node
and shares the rest. Both a step and a tie-break therefore take time logarithmic in the length of the output.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

BASE, MODULUS = 1_000_003, 2**61 - 1


class Transition(NamedTuple):
    target: int
    cost: int
    letters: str


Step = Mapping[int, Sequence[Transition]]
"""The outgoing transitions of each state. The outputs of one state's transitions must be prefix-free."""


class Trail:
    """A persistent string node: its last `letter`, rolling hash, and links to prefixes 1, 2, 4, ... letters shorter."""

    __slots__ = ("ancestors", "digest", "length", "letter")

    def __init__(self, parent: "Trail | None" = None, letter: str = ""):
        self.letter = letter
        self.length = 0
        self.digest = 0
        self.ancestors = []
        if parent:
            self.length = parent.length + 1
            self.digest = (parent.digest * BASE + ord(letter)) % MODULUS
            self.ancestors.append(parent)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def __str__(self) -> str:
        letters, node = [], self
        while node.length:
            letters.append(node.letter)
            node = node.ancestors[0]
        return "".join(reversed(letters))

    def __add__(self, letters: str) -> "Trail":
        node = self
        for letter in letters:
            node = Trail(node, letter)
        return node

    def __lt__(self, other: "Trail") -> bool:
        """Compare lexicographically, using the hashes to find the longest common prefix. Both must share a root."""
        min_length = min(self.length, other.length)
        left = self.prefix(min_length)
        right = other.prefix(min_length)
        for level in reversed(range(len(left.ancestors))):
            if (
                level < len(left.ancestors)
                and left.ancestors[level].digest != right.ancestors[level].digest
            ):
                left = left.ancestors[level]
                right = right.ancestors[level]

        # Equal hashes may be a collision, so compare letters back to the common ancestor, which is usually close.
        is_less = self.length < other.length
        while left is not right:
            if left.letter != right.letter:
                is_less = left.letter < right.letter
            left = left.ancestors[0]
            right = right.ancestors[0]
        return is_less

    def prefix(self, length: int) -> "Trail":
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node


def cheapest_ways(start: int, steps: Iterable[Step]) -> list[Transition]:
    """Return the minimum-cost path to each state reachable from `start` through `steps`, sorted by output."""
    best = {start: (0, Trail())}
    for step in steps:
        previous, best = best, {}
        for state, (path_cost, trail) in previous.items():
            for target, cost, letters in step.get(state, ()):
                if target not in best:
                    best[target] = path_cost + cost, trail + letters
                elif path_cost + cost <= best[target][0]:
                    best[target] = min(
                        best[target], (path_cost + cost, trail + letters)
                    )
    paths = (
        Transition(state, cost, str(trail)) for state, (cost, trail) in best.items()
    )
    return sorted(paths, key=lambda path: path.letters)
