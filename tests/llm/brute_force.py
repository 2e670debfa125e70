"""Simple, unoptimized reference implementations of the operators."""

import re
from collections.abc import Iterable
from itertools import groupby

_BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each match of the base patterns, which are always reported."""
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in _BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def assert_contiguous_packing(pieces: Iterable, capacity: int) -> None:
    """Assert that each sequence's pieces are contiguous from offset 0 and fit within `capacity`."""
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for _, sequence_pieces in groupby(sorted_pieces, lambda piece: piece.sequence_id):
        next_offset = 0
        for piece in sequence_pieces:
            assert piece.offset == next_offset
            next_offset += piece.length
        assert next_offset <= capacity
