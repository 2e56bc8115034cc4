"""Deep-shallow sorting of strings that share long prefixes.

Multikey quicksort orders strings eight bytes at a time, but looks at the same
bytes again and again where prefixes are long. It therefore stops at a shallow
depth. Strings still equal there go into a blind trie, which stores only the
positions at which strings branch: each new string is read once against one
string already present.
"""

from __future__ import annotations

SHALLOW_BYTES = 32


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    difference = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (difference.bit_length() + 7) // 8


class _Branch:
    """Strings below share ``depth`` bytes and differ in the next; -1 marks a string's end."""

    __slots__ = ("depth", "children")

    def __init__(self, depth: int, children: dict):
        self.depth = depth
        self.children = children


def _byte_at(text: bytes, depth: int) -> int:
    return text[depth] if depth < len(text) else -1


def _blind_trie(strings: list[bytes], members: list[int]) -> object:
    """A trie whose leaves are lists of equal strings."""
    root: object = [members[0]]
    for new in members[1:]:
        text = strings[new]
        node = root
        while isinstance(node, _Branch):  # guided by the branching bytes alone
            node = node.children.get(_byte_at(text, node.depth)) or next(iter(node.children.values()))
        known = strings[node[0]]
        shared = common_prefix(text, known)
        if shared == len(text) == len(known):
            node.append(new)
            continue
        above, node = None, root
        while isinstance(node, _Branch) and node.depth < shared:
            above, node = node, node.children[_byte_at(text, node.depth)]
        if isinstance(node, _Branch) and node.depth == shared:
            node.children[_byte_at(text, shared)] = [new]
            continue
        branch = _Branch(shared, {_byte_at(known, shared): node, _byte_at(text, shared): [new]})
        if above is None:
            root = branch
        else:
            above.children[_byte_at(text, above.depth)] = branch
    return root


def _in_order(root: object, order: list[int]) -> None:
    waiting = [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, _Branch):
            waiting.extend(node.children[c] for c in sorted(node.children, reverse=True))
        else:
            order.extend(node)


def deep_shallow_order(strings: list[bytes], shallow: int = SHALLOW_BYTES) -> tuple[list[int], list[int]]:
    """Sorted order of the strings, and each one's common prefix with its predecessor (0 for the first).

    A string sorts before its own extensions; equal strings are neighbours.
    """
    order: list[int] = []
    waiting = [(list(range(len(strings))), 0)]
    while waiting:
        members, depth = waiting.pop()
        if len(members) < 2:
            order.extend(members)
        elif depth >= shallow:
            _in_order(_blind_trie(strings, members), order)
        else:
            key = strings[members[len(members) // 2]][depth:depth + 8]
            less, same, more = [], [], []
            for i in members:
                other = strings[i][depth:depth + 8]
                (same if other == key else less if other < key else more).append(i)
            waiting.append((more, depth))
            waiting.append((same, depth + 8) if len(key) == 8 else (same, shallow))
            waiting.append((less, depth))
    prefixes = [0] * len(order)
    for at in range(1, len(order)):
        prefixes[at] = common_prefix(strings[order[at - 1]], strings[order[at]])
    return order, prefixes
