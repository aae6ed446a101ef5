"""An in-memory ordered decision diagram over bitmasks, with counts stored on each node."""

from collections.abc import Iterator, Mapping, Sequence
from operator import add

Counts = tuple[int, ...]


class Node:
    """A node with two children and the total ``counts`` of its masks. None is an empty branch."""

    __slots__ = ("counts", "passed", "failed")

    def __init__(
        self, counts: Counts, passed: "Node | None" = None, failed: "Node | None" = None
    ):
        self.counts = counts
        self.passed = passed
        self.failed = failed


class DecisionDiagram:
    """A decision diagram in which level ``n`` tests bit ``order[n]`` and a set bit means failure.

    Identical nodes are shared, no path skips a level, and empty branches are omitted. As a result,
    there is at most one node per level and distinct mask, and a node's counts are valid for every
    path that reaches it.
    """

    def __init__(self, counts_by_mask: Mapping[int, Counts], n_bits: int):
        self.order = list(range(n_bits))
        self._levels: list[dict[tuple, Node]] = [{} for _ in self.order]
        leaves = {counts: Node(counts) for counts in counts_by_mask.values()}
        nodes = {mask: leaves[counts] for mask, counts in counts_by_mask.items()}
        for bit in reversed(self.order):
            nodes = {
                mask: self._node(bit, nodes.get(mask), nodes.get(mask | 1 << bit))
                for mask in {mask & ~(1 << bit) for mask in nodes}
            }
        self.root = nodes.get(0)

    def reorder(self, order: Sequence[int]) -> None:
        """Reorder the bits to match ``order`` using the fewest adjacent-level swaps."""
        for level, bit in enumerate(order):
            for upper_level in reversed(range(level, self.order.index(bit))):
                self.swap(upper_level)

    def swap(self, level: int) -> None:
        """Swap a level with the one below it (Rudell, 1993).

        The upper nodes are updated in place and keep their counts, so other levels are unaffected.
        """
        nodes = self._levels[level].values()
        self._levels[level : level + 2] = {}, {}
        for node in nodes:
            grandchild_pairs = zip(
                _get_children(node.passed), _get_children(node.failed)
            )
            node.passed, node.failed = (
                self._node(level + 1, *pair) for pair in grandchild_pairs
            )
            self._levels[level][node.passed, node.failed] = node
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def all_pass_path(self) -> Iterator[tuple[Node | None, Node | None, Node | None]]:
        """Yield the (passed so far, first failed here, failed only here) nodes for each level."""
        node = self.root
        for level in range(len(self.order)):
            node, failed = _get_children(node)
            failed_only_here = failed
            for _ in self.order[level + 1 :]:
                failed_only_here, _ = _get_children(failed_only_here)
            yield node, failed, failed_only_here

    def _node(
        self, level: int, passed: Node | None, failed: Node | None
    ) -> Node | None:
        node_cache = self._levels[level]
        if (passed or failed) and (passed, failed) not in node_cache:
            summed_counts = (
                passed and failed and tuple(map(add, passed.counts, failed.counts))
            )
            node_cache[passed, failed] = Node(
                summed_counts or (passed or failed).counts, passed, failed
            )
        return node_cache.get((passed, failed))


def adjacent_swap_permutations(n_bits: int) -> list[list[int]]:
    """Return all bit permutations, ordered so that consecutive ones differ by one adjacent swap."""
    orders = [[]]
    for bit in range(n_bits):
        orders = [
            [*order[:position], bit, *order[position:]]
            for index, order in enumerate(orders)
            for position in range(bit + 1)[:: 1 if index % 2 else -1]
        ]
    return orders


def _get_children(node: Node | None) -> tuple[Node | None, Node | None]:
    return (node.passed, node.failed) if node else (None, None)
