"""Best-fit-decreasing bin packing over a histogram of sizes.

The best-fit bin for an item remains the best fit for items of that size until it is full. Equal-sized items are
therefore assigned in batches, so runtime scales with the number of distinct sizes and bins, not the item count.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

# (size, item count) pairs, sorted by size descending.
Histogram = Iterable[tuple[int, int]]

_Key = tuple[int, int]
# An AVL tree is None or (left, key, right, height). Keys are (remaining capacity, bin id).
_Tree = tuple | None


def _height(tree: _Tree) -> int:
    return tree[3] if tree else 0


def _make_node(left: _Tree, key: _Key, right: _Tree) -> _Tree:
    return left, key, right, 1 + max(_height(left), _height(right))


def _rebalance(left: _Tree, key: _Key, right: _Tree) -> _Tree:
    """Join two subtrees whose heights differ by at most two, rotating to restore AVL balance."""
    balance_factor = _height(left) - _height(right)
    if balance_factor > 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot, inner[0]),
            inner[1],
            _make_node(inner[2], key, right),
        )
    if balance_factor < -1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot, outer)
        return _make_node(
            _make_node(left, key, inner[0]),
            inner[1],
            _make_node(inner[2], pivot, outer),
        )
    return _make_node(left, key, right)


def _insert(tree: _Tree, new_key: _Key) -> _Tree:
    if not tree:
        return _make_node(None, new_key, None)
    left, key, right, _ = tree
    return (
        _rebalance(_insert(left, new_key), key, right)
        if new_key < key
        else _rebalance(left, key, _insert(right, new_key))
    )


def _remove(tree: _Tree, target: _Key) -> _Tree:
    left, key, right, _ = tree
    if target != key:
        return (
            _rebalance(_remove(left, target), key, right)
            if target < key
            else _rebalance(left, key, _remove(right, target))
        )
    if not (left and right):
        return left or right
    successor = _find_best_fit(right, key[0])
    return _rebalance(left, successor, _remove(right, successor))


def _find_best_fit(tree: _Tree, size: int) -> _Key | None:
    """Find the bin with the least remaining capacity that fits ``size``, breaking ties by lowest bin id."""
    best_key = None
    while tree:
        left, key, right, _ = tree
        best_key, tree = (key, left) if key[0] >= size else (best_key, right)
    return best_key


def _find_max_key(tree: _Tree) -> _Key:
    while tree[2]:
        tree = tree[2]
    return tree[1]


class BinAssignment(NamedTuple):
    """Assignment of ``count`` consecutive items to ``bin``, starting at rank ``first`` in descending size order."""

    first: int
    count: int
    bin: int


def best_fit_decreasing(
    histogram: Histogram, capacity: int, max_bins: int | None = None
) -> Iterator[BinAssignment]:
    """Assign items, largest first, to the tightest-fitting bin, breaking ties by lowest bin id.

    An item that fits in no bin opens a new one, even if it exceeds ``capacity``. Once ``max_bins`` are open, it is
    assigned to the least loaded bin instead, breaking ties by highest bin id.
    """
    tree, num_bins, rank = None, 0, 0
    for size, remaining in histogram:
        while remaining:
            bin_key = _find_best_fit(tree, size) or (
                _find_max_key(tree) if num_bins == max_bins else None
            )
            if bin_key:
                tree = _remove(tree, bin_key)
            else:
                bin_key = (capacity, num_bins)
                num_bins = num_bins + 1
            free_space, bin_id = bin_key
            count = min(max(free_space // size, 1), remaining) if size else remaining
            yield BinAssignment(rank, count, bin_id)
            tree = _insert(tree, (free_space - count * size, bin_id))
            rank = rank + count
            remaining = remaining - count


def fill_evenly(histogram: Histogram, total: int, bins: int) -> Iterator[BinAssignment]:
    """Balance items across ``bins`` bins. Capacity is the mean load, excluding items that need a dedicated bin."""
    entries = iter(histogram)
    largest = list(islice(entries, bins))
    shared_bins = bins
    for size, count in largest:
        if size * shared_bins > total:
            total = total - size * count
            shared_bins = shared_bins - count
    return best_fit_decreasing(chain(largest, entries), total // shared_bins, bins)
