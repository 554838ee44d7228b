"""An AVL tree with the two operations that best-fit packing needs."""

from __future__ import annotations

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: _Node | None
    key: Any
    right: _Node | None
    height: int


class BalancedTree:
    """A sorted collection of keys with O(log n) insertion and removal."""

    def __init__(self):
        self._root = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key) -> None:
        self._root = _add(self._root, key)

    def pop_ceiling(self, lower_bound):
        """Remove and return the smallest key >= ``lower_bound``, or None if there is none."""
        self._root, key = _pop_ceiling(self._root, lower_bound)
        return key


def _add(node: _Node | None, key) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_add(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _add(node.right, key))


def _pop_ceiling(node: _Node | None, lower_bound) -> tuple[_Node | None, Any]:
    if node is None:
        return None, None
    if node.key < lower_bound:
        right, ceiling = _pop_ceiling(node.right, lower_bound)
        return (
            node if ceiling is None else _rebalance(node.left, node.key, right)
        ), ceiling
    left, ceiling = _pop_ceiling(node.left, lower_bound)
    if ceiling is not None:
        return _rebalance(left, node.key, node.right), ceiling
    right, successor = _pop_ceiling(node.right, lower_bound)
    return (left if successor is None else _rebalance(left, successor, right)), node.key


def _rebalance(left: _Node | None, key, right: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most two, rotating if necessary."""
    if _height(left) > _height(right) + 1:
        outer, pivot_key, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot_key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot_key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot_key, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot_key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, pivot_key, outer),
        )
    return _make_node(left, key, right)


def _make_node(left: _Node | None, key, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
