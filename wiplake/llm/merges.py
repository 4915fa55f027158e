"""Byte-pair segmentations as paths of tokens that may follow each other.

Byte-pair encoding of a text is the only way to cut it into tokens in which every token may follow
the one before it: encoding the two tokens' joined text gives back these two tokens. This turns a
greedy procedure over the whole text into local steps, so segmentations can be built from the left,
prefix by prefix, or from chunks.
"""

from __future__ import annotations

from collections.abc import Callable

CACHED_PAIRS = 1_000_000
NEVER = float("inf")


class Merges:
    """A vocabulary and the rank of each pair of neighbours: lower merges first, ``NEVER`` not at all."""

    def __init__(self, vocabulary: set[str], rank: Callable[[str, str], float]):
        self.vocabulary = vocabulary
        self._rank = rank
        self._follows: dict[tuple[str, str], bool] = {}

    def segment(self, text: str) -> list[str]:
        """Merge the lowest-ranked pair, the leftmost on ties, until none is left. For short texts."""
        rank, parts = self._rank, list(text)
        ranks = [rank(a, b) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < NEVER:
            i = ranks.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1], parts[i])
            if i < len(ranks):
                ranks[i] = rank(parts[i], parts[i + 1])
        return parts

    def follows(self, left: str, right: str) -> bool:
        """Whether encoding the joined text gives these two tokens."""
        pair = (left, right)
        found = self._follows.get(pair)
        if found is None:
            if len(self._follows) >= CACHED_PAIRS:
                self._follows.clear()
            found = self._follows[pair] = self.segment(left + right) == [left, right]
        return found

    def prefix_counts(self, text: str) -> list[int]:
        """The number of tokens of every prefix of the text, the empty one included.

        The last token of a prefix is the one that may follow the last token of the shorter prefix
        before it, so each prefix takes its count from an earlier one.
        """
        vocabulary, known = self.vocabulary, self._follows
        counts, last = [0], [""]
        for end in range(1, len(text) + 1):
            start = end
            while True:
                start -= 1
                token = text[start:end]
                if token in vocabulary or end - start == 1:
                    if not start:
                        break
                    follows = known.get((last[start], token))
                    if follows or follows is None and self.follows(last[start], token):
                        break
            counts.append(counts[start] + 1)
            last.append(token)
        return counts
