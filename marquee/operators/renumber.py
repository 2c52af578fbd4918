"""Cluster numbers that stay the same from one clustering run to the next."""

from __future__ import annotations

from collections.abc import Mapping


def best_matches(gains: list[list[int]]) -> list[int]:
    """The column of each row in a one-to-one matching of the largest total gain.

    There must be at least as many columns as rows. Rows are added one at a time
    along the cheapest chain of reassignments, with prices that keep every
    remaining loss at zero or more (the Hungarian method).
    """
    rows, columns = len(gains), len(gains[0]) if gains else 0
    row_price, column_price = [0] * rows, [0] * columns
    owner: list[int | None] = [None] * columns
    for start in range(rows):
        slack: list[int | None] = [None] * columns
        came_from: list[int | None] = [None] * columns
        visited: list[int] = []
        free, row, last = set(range(columns)), start, None
        while True:
            for c in free:
                loss = -gains[row][c] - row_price[row] - column_price[c]
                if slack[c] is None or loss < slack[c]:
                    slack[c], came_from[c] = loss, last
            nearest = min(free, key=lambda c: (slack[c], c))
            step = slack[nearest]
            row_price[start] += step
            for c in visited:
                row_price[owner[c]] += step
                column_price[c] -= step
            for c in free:
                slack[c] -= step
            free.discard(nearest)
            visited.append(nearest)
            last = nearest
            if owner[nearest] is None:
                break
            row = owner[nearest]
        while last is not None:
            before = came_from[last]
            owner[last] = start if before is None else owner[before]
            last = before
    found = [0] * rows
    for column, row in enumerate(owner):
        if row is not None:
            found[row] = column
    return found


def continued_numbers(shared: Mapping[tuple[int, int], int], fresh: set[int], stored: set[int]) -> dict[int, int]:
    """A number for each fresh cluster: that of the stored cluster it continues.

    `shared` counts the titles of pairs (fresh, stored). Clusters are matched one
    to one, only where they share titles, so that matched clusters share as many
    titles as possible. Among equally good matchings the lowest fresh cluster
    gets the lowest number it can have, then the next one. Unmatched
    clusters get the smallest numbers that no stored cluster has.
    """
    rows, columns = sorted(fresh), sorted(stored)
    base = len(columns) + 1
    # Shared titles come first; below them, one digit for each row prefers low numbers.
    gains = [
        [
            n * base ** len(rows) + (len(columns) - j) * base ** (len(rows) - 1 - i) if (n := shared.get((f, s), 0)) else 0
            for j, s in enumerate(columns)
        ] + [0] * len(rows)
        for i, f in enumerate(rows)
    ]
    numbers = {}
    for f, j in zip(rows, best_matches(gains), strict=True):
        if j < len(columns) and shared.get((f, columns[j]), 0):
            numbers[f] = columns[j]
    unused = (n for n in range(len(rows) + len(columns) + 1) if n not in stored)
    return {f: numbers[f] if f in numbers else next(unused) for f in rows}
