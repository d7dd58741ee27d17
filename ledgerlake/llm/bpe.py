"""Byte-pair encoding by last tokens.

The encoding of a text ends in exactly one token, and without that token it is the encoding of
the shorter prefix.  So one table of last tokens, filled from the left, describes the encodings
of every prefix: the token ending at ``i`` is the one piece that merging would keep apart from the
token before it.  Nothing is encoded twice, and each position costs a few dictionary look-ups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

Piece = TypeVar("Piece", str, bytes)


class LastTokens:
    """Finds the last token of each prefix of a word for one merge vocabulary.

    ``pieces`` holds every piece that merging can make, ``rank(left, right)`` gives the priority
    of merging two neighbours (smaller goes first, None: never).  Symbols outside ``pieces``
    stay single, and ``cost`` says how many tokens such a symbol takes.
    """

    def __init__(
        self,
        pieces,
        rank: Callable[[Piece, Piece], float | None],
        cost: Callable[[Piece], int] = len,
        max_pairs: int = 200_000,
    ):
        self._cost = cost
        self._rank = rank
        self._longest = max(map(len, pieces))
        # Only pieces that merging really produces from their own symbols can end an encoding.
        made = ((p, self._merge(p)) for p in pieces)
        self._halves = {p: halves for p, (parts, halves) in made if len(parts) == 1}
        self._edges: tuple[dict, dict] = ({}, {})
        self._apart: dict[tuple[Piece, Piece], bool] = {}
        self._max_pairs = max_pairs

    def _merge(self, text: Piece) -> tuple[list[Piece], tuple[Piece, Piece] | None]:
        """Plain merging, best rank first and leftmost on ties: the tokens and the last merge."""
        parts = [text[i : i + 1] for i in range(len(text))]
        rank, merged = self._rank, None
        ranks = [rank(a, b) for a, b in zip(parts, parts[1:])]
        while best := [r for r in ranks if r is not None]:
            i = ranks.index(min(best))
            merged = parts[i], parts[i + 1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1], parts[i])
            if i < len(ranks):
                ranks[i] = rank(parts[i], parts[i + 1])
        return parts, merged

    def _edge(self, piece: Piece, side: int) -> list[tuple[Piece, float]] | None:
        """What stands at the left (0) or right (1) edge of a piece while it is being merged.

        Each entry has the rank of the merge that ends it.  None if those ranks don't rise.
        """
        known = self._edges[side].get(piece, 0)
        if known == 0:
            steps, end, inner = [], float("inf"), piece
            while inner is not None:
                steps.append((inner, end))
                halves = self._halves.get(inner)
                before, end = end, self._rank(*halves) if halves else 0
                if halves and end >= before:
                    steps = None
                    break
                inner = halves[side] if halves else None
            known = self._edges[side][piece] = steps and steps[::-1]
        return known

    def _stay_apart(self, left: Piece, right: Piece) -> bool:
        """Whether merging the two pieces' symbols together gives these two tokens again."""
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) >= self._max_pairs:
                self._apart.clear()
            known = self._apart[left, right] = self._compare(left, right)
        return known

    def _compare(self, left: Piece, right: Piece) -> bool:
        ends, starts = self._edge(left, 1), self._edge(right, 0)
        if ends is None or starts is None:
            return self._merge(left + right)[0] == [left, right]
        i = j = 0
        while True:
            (a, a_end), (b, b_end) = ends[i], starts[j]
            across = self._rank(a, b)
            if across is not None and across < a_end and across <= b_end:
                return False
            if a_end == b_end == float("inf"):
                return True
            if a_end <= b_end:
                i += 1
            else:
                j += 1

    def tables(self, words: Iterable[Piece]) -> Iterator[tuple[Piece, list[Piece], list[int]]]:
        """The last token and the token count of every prefix, for each distinct word.

        Sorted words are their trie in depth-first order.  The tables hold the path from its root
        to the current word: what a word shares with the one before is kept, so every shared
        prefix is worked out once.  The lists change with the next word.
        """
        halves, longest, apart, cost = self._halves, self._longest, self._stay_apart, self._cost
        last, counts, previous = [], [0], None
        for word in sorted(set(words)):
            if previous is None:
                last.append(word[:0])
            shared = 0
            for a, b in zip(word, previous or word[:0]):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - longest), end):
                    piece = word[start:end]
                    if (piece in halves or end - start == 1) and (not start or apart(last[start], piece)):
                        last.append(piece)
                        counts.append(counts[start] + (1 if piece in halves else cost(piece)))
                        break
            yield word, last, counts
            previous = word


def tokens_of(last: list[Piece]) -> list[Piece]:
    """The encoding of the whole word, read backwards from its last tokens."""
    out, end = [], len(last) - 1
    while end:
        out.append(last[end])
        end -= len(last[end])
    return out[::-1]


def in_slices(texts: Iterable[str], chars: int = 4_000_000) -> Iterator[list[str]]:
    """Consecutive texts together, up to ``chars`` characters at a time but never less than one text."""
    group: list[str] = []
    size = 0
    for text in texts:
        if group and size + len(text) > chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group
