"""Joining token sequences of overlapping pieces of one text.

Byte-pair encoding is local: a token sequence is the encoding of its text when
every two neighbours are what their own text encodes to.  So two encodings may
be joined at a token that both have at the same place, as long as neither was
cut there.
"""

from __future__ import annotations

from typing import NamedTuple


class Tokens(NamedTuple):
    """Token ids with the characters [start, end) of the text that each covers."""

    ids: list[int]
    starts: list[int]
    ends: list[int]

    def moved(self, by: int) -> "Tokens":
        return Tokens(self.ids, [s + by for s in self.starts], [e + by for e in self.ends])

    def part(self, start: int | None, stop: int | None) -> "Tokens":
        return Tokens(self.ids[start:stop], self.starts[start:stop], self.ends[start:stop])

    def __add__(self, other: "Tokens") -> "Tokens":
        return Tokens(self.ids + other.ids, self.starts + other.starts, self.ends + other.ends)


def meeting(left: Tokens, right: Tokens) -> tuple[int, int] | None:
    """Where ``left`` can be left for ``right``: left up to i, then right from j.

    Two tokens in a row must be the same in both.  The last token of ``left``
    and the first of ``right`` touch a cut and prove nothing.
    """
    if not right.ids:
        return None
    at = {}
    for i in range(len(left.ids) - 1, -1, -1):
        if left.ends[i] < right.starts[0]:
            break
        at[left.ids[i], left.starts[i], left.ends[i]] = i
    last = len(left.ids) - 1
    for j in range(1, len(right.ids) - 1):
        if right.starts[j] > (left.ends[last] if last >= 0 else -1):
            break
        i = at.get((right.ids[j], right.starts[j], right.ends[j]), last)
        if i + 1 < last and (left.ids[i + 1], left.starts[i + 1], left.ends[i + 1]) == (
                right.ids[j + 1], right.starts[j + 1], right.ends[j + 1]):
            return i + 1, j + 1
    return None
