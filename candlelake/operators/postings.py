"""An inverted index for finding the first wildcard matches in sorted texts without a full scan."""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import cycle, islice, pairwise


def intersection(postings: Sequence[list[int]]) -> Iterator[int]:
    """Yield the IDs common to all sorted posting lists, in order, using a leapfrog join."""
    target, match_count = 0, 0
    for text_ids in cycle(sorted(postings, key=len)):
        if (idx := bisect_left(text_ids, target)) == len(text_ids):
            return
        target, match_count = text_ids[idx], (
            match_count + 1 if text_ids[idx] == target else 1
        )
        if match_count == len(postings):
            yield target
            target, match_count = target + 1, 0


class PostingLists:
    """An inverted index that maps each feature to the IDs of the texts that have it.

    A feature is a minimum length, a single character, a bigram, or a skip-bigram (a tuple of two
    characters in order, any distance apart).
    """

    def __init__(self):
        self._texts = []
        self._postings = defaultdict(list)

    def add(self, text: str) -> None:
        """Index a text under the next sequential ID."""
        chars = set(text)
        skip_bigrams = (
            (first, second)
            for first in chars
            for second in text[text.index(first) + 1 :]
        )
        for feature in {
            *range(len(text) + 1),
            *chars,
            *map("".join, pairwise(text)),
            *skip_bigrams,
        }:
            self._postings[feature].append(len(self._texts))
        self._texts.append(text)

    def candidates(self, term: str) -> Iterator[int]:
        """Return the IDs of the texts that have every feature of ``term``.

        As in SQL ``LIKE``, ``%`` matches any sequence of characters and ``_`` exactly one.
        """
        literals = re.findall("[^%_]+", term)
        chars = "".join(literals)
        bigrams = (
            first + second
            for literal in literals
            for first, second in pairwise(literal)
        )
        features = {len(term.replace("%", "")), *chars, *bigrams, *pairwise(chars)}
        return intersection([self._postings.get(feature, []) for feature in features])

    def first_matches(self, term: str, limit: int) -> Iterator[int]:
        """Return the IDs of the first ``limit`` texts that contain ``term``, stopping early."""
        # Atomic groups commit each segment to its first match, avoiding catastrophic backtracking.
        segments = (
            f"(?>.*?{re.escape(segment).replace('_', '.')})"
            for segment in term.split("%")
        )
        pattern = "(?s)" + "".join(segments)
        matches = (
            text_id
            for text_id in self.candidates(term)
            if re.match(pattern, self._texts[text_id])
        )
        return islice(matches, limit)
