"""Task-local computation of the Octopus multiproof (Aumasson and Endignoux, 2018) for one partition of leaves.

The paths from the partition's leaves to the root form a subtree. Its nodes can be derived from their children, so only
siblings outside the subtree need to be fetched, once each. This set of nodes is minimal.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa

# Id of the tree over the subroots. Each per-source tree uses the source's rank as its id.
TOP_TREE = -1

_HASH_HEX_LENGTH = 64
_NODE_KEY_TYPE = pa.struct(
    {"tree": pa.int64(), "level": pa.int32(), "index": pa.int64()}
)
_PROOF_TYPE = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))

# Tree, level and index.
Node = tuple[int, int, int]
ProofStep = tuple[str, str]


def _iter_rows(table: pa.Table | pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in columns))


class Multiproof:
    """The union of the Merkle paths of ``leaves``, which must have ``tree``, ``index`` and ``width`` columns."""

    def __init__(self, leaves: pa.Table, n_sources: int, fan_out: int):
        self._fan_out = fan_out
        self._children: dict[Node, list[Node]] = {}
        self._subroots: dict[int, Node] = {}
        self._on_paths: set[Node] = set()
        self._hashes: dict[Node, str] = {}
        self._proofs: dict[Node, list[ProofStep]] = {}

        indices_by_tree: dict[tuple[int, int], set[int]] = {}
        for tree, index, width in _iter_rows(leaves, "tree", "index", "width"):
            indices_by_tree.setdefault((tree, width), set()).add(index)
        for (tree, width), indices in indices_by_tree.items():
            self._subroots[tree] = self._climb(tree, width, indices)
        self._root = self._climb(TOP_TREE, n_sources, set(self._subroots))

    def _node(self, tree: int, level: int, index: int) -> Node:
        """Return the canonical node key. A locally derived subroot uses its key in the per-source tree."""
        node = tree, level, index
        return (
            self._subroots.get(index, node) if (tree, level) == (TOP_TREE, 0) else node
        )

    def _climb(self, tree: int, width: int, indices: set[int]) -> Node:
        """Record the paths from the given level-0 nodes, children before parents, and return the tree's root."""
        level = 0
        self._on_paths.update(self._node(tree, level, index) for index in indices)
        while width > 1:
            indices = {index // self._fan_out for index in indices}
            for parent in indices:
                child_indices = range(
                    parent * self._fan_out, min((parent + 1) * self._fan_out, width)
                )
                self._children[tree, level + 1, parent] = [
                    self._node(tree, level, index) for index in child_indices
                ]
                self._on_paths.add((tree, level + 1, parent))
            level, width = level + 1, -(-width // self._fan_out)
        return self._node(tree, level, 0)

    def missing(self) -> pa.RecordBatch:
        """Return the ``tree, level, index`` keys of the sibling nodes to fetch."""
        siblings = [
            child
            for children in self._children.values()
            for child in children
            if child not in self._on_paths
        ]
        return pa.RecordBatch.from_struct_array(pa.array(siblings, _NODE_KEY_TYPE))

    def derive(self, leaves: pa.Table, siblings: pa.Table) -> None:
        """Hash each path node once from the ``leaf`` and sibling ``hash`` columns, then build the proofs top-down."""
        hashes = self._hashes
        hashes.update(
            ((tree, 0, index), leaf)
            for tree, index, leaf in _iter_rows(leaves, "tree", "index", "leaf")
        )
        hashes.update(
            zip(
                _iter_rows(siblings, "tree", "level", "index"),
                siblings["hash"].to_pylist(),
            )
        )
        preimages = {}
        for parent, children in self._children.items():
            preimages[parent] = "".join(hashes[child] for child in children)
            hashes[parent] = hashlib.sha256(preimages[parent].encode()).hexdigest()

        self._proofs[self._root] = []
        for parent, preimage in reversed(preimages.items()):
            for start, child in zip(
                range(0, len(preimage), _HASH_HEX_LENGTH), self._children[parent]
            ):
                if child in self._on_paths:
                    self._proofs[child] = [
                        (preimage[:start], preimage[start + _HASH_HEX_LENGTH :]),
                        *self._proofs[parent],
                    ]

    def expand(self, leaves: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
        """Return the subroot and full proof of each leaf in the batch. ``derive`` must be called first."""
        leaf_keys = list(_iter_rows(leaves, "tree", "index"))
        subroots = pa.array(
            [self._hashes[self._subroots[tree]] for tree, _ in leaf_keys], pa.string()
        )
        return subroots, pa.array(
            [self._proofs[tree, 0, index] for tree, index in leaf_keys], _PROOF_TYPE
        )
