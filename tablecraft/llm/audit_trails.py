"""Minimum-cost edit scripts, computed by dynamic programming over persistent linked lists.

An edit script is a path with one transition per step. Paths share the nodes of their common prefix, so
extending one requires no copying. Cost ties are broken by lexicographic label order, using rolling hashes
and binary lifting (ancestors 1, 2, 4, ... steps back) to find where two paths diverge in logarithmic time.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

# The modulus is a Mersenne prime, and the base exceeds every label's integer value.
HASH_MODULUS = (1 << 61) - 1
_HASH_BASE = 1_000_003


class Transition(NamedTuple):
    """A weighted state transition. Within a step, labels with the same ``source`` must be prefix-free."""

    source: int
    target: int
    cost: int
    label: str


Step = Sequence[Transition]


class Trail:
    """A path stored as its last transition (``move``) and links to its prefixes. Equal-length paths sort by labels."""

    __slots__ = ("ancestors", "cost", "hash", "move")

    def __init__(
        self, parent: "Trail | None" = None, transition: Transition | None = None
    ):
        self.move = transition
        self.cost = 0
        self.hash = 0
        self.ancestors = []
        if parent is not None:
            self.cost = parent.cost + transition.cost
            self.hash = (
                parent.hash * _HASH_BASE + int.from_bytes(transition.label.encode())
            ) % HASH_MODULUS
            self.ancestors.append(parent)
            while len(self.ancestors) <= len(
                next_ancestors := self.ancestors[-1].ancestors
            ):
                self.ancestors.append(next_ancestors[len(self.ancestors) - 1])

    def __lt__(self, other: "Trail") -> bool:
        left, right = _find_divergent_nodes(self, other)
        return left.move.label < right.move.label

    def moves(self) -> list[Transition]:
        """Return the path's transitions from first to last."""
        transitions, node = [], self
        while node.ancestors:
            transitions.append(node.move)
            node = node.ancestors[0]
        return transitions[::-1]


def find_min_cost_paths(steps: Iterable[Step], source: int) -> dict[int, Trail]:
    """Return the minimum-cost path from ``source`` to each reachable final state."""
    best_paths = {source: Trail()}
    for step in steps:
        next_paths = {}
        for transition in step:
            prefix = best_paths.get(transition.source)
            current_best = next_paths.get(transition.target)
            if prefix is not None and (
                current_best is None
                or prefix.cost + transition.cost <= current_best.cost
            ):
                candidate = Trail(prefix, transition)
                if (
                    current_best is None
                    or candidate.cost < current_best.cost
                    or candidate < current_best
                ):
                    next_paths[transition.target] = candidate
        best_paths = next_paths
    return best_paths


def compose_steps(steps: Sequence[Step]) -> list[Transition]:
    """Collapse consecutive steps into one equivalent step, preserving costs and tie-breaking in any longer path."""
    return [
        Transition(source, path.move.target, path.cost, chr(ord("0") + rank))
        for source in sorted({transition.source for transition in steps[0]})
        for rank, path in enumerate(sorted(find_min_cost_paths(steps, source).values()))
    ]


def _find_divergent_nodes(node: Trail, other: Trail) -> tuple[Trail, Trail]:
    """Return the first pair of nodes at which two equal-length paths differ.

    Different hashes guarantee different prefixes. Matching hashes are verified by identity: equal prefixes
    share a node, so distinct nodes with the same hash are a collision and the search continues towards the root.
    """
    while node.ancestors[0] is not other.ancestors[0]:
        node = node.ancestors[0]
        other = other.ancestors[0]
        for level in reversed(range(len(node.ancestors))):
            if (
                level < len(node.ancestors)
                and node.ancestors[level].hash != other.ancestors[level].hash
            ):
                node = node.ancestors[level]
                other = other.ancestors[level]
    return node, other
