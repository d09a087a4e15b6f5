"""A word-level suffix array for finding exact matches within one shard.

Words are encoded as positive integer IDs. The ``STOP`` sentinel terminates a suffix and matches
nothing, not even itself, so it acts as a document separator. Every sequence must end with it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lendlens.llm.arrays import ranges, find_runs, find_segments

STOP = 0


class Matches(NamedTuple):
    """Exact matches, as start offsets in the probe and the shard, and lengths in words."""

    probe_start: np.ndarray
    shard_start: np.ndarray
    length: np.ndarray


class _PrecedingWords:
    """A run-length encoding of the word preceding each suffix in the suffix array.

    Each query is a suffix array range and a word. ``STOP`` never matches as a preceding word.
    """

    def __init__(self, words: np.ndarray):
        starts = find_runs(words)[0]
        self._words = words[starts]
        self._bounds = np.append(starts, len(words))

    def all_follow(
        self, low: np.ndarray, high: np.ndarray, word: np.ndarray
    ) -> np.ndarray:
        """Return whether ``word`` precedes every suffix in each range. Ranges must be non-empty."""
        run = find_segments(low, self._bounds)
        return (
            (word != STOP)
            & (self._words[run] == word)
            & (self._bounds[run + 1] >= high)
        )

    def not_following(
        self, low: np.ndarray, high: np.ndarray, word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and suffix array indices of in-range suffixes not preceded by ``word``.

        Other suffixes are skipped a run at a time, so the cost is proportional to the output size.
        """
        first_run = find_segments(low, self._bounds)
        n_runs = find_segments(high - 1, self._bounds) - first_run + 1
        query = np.repeat(np.arange(len(low)), n_runs)
        run = ranges(first_run, n_runs)
        is_mismatch = (word[query] == STOP) | (self._words[run] != word[query])
        starts = np.maximum(self._bounds[run], low[query])
        sizes = (np.minimum(self._bounds[run + 1], high[query]) - starts) * is_mismatch
        return np.repeat(query, sizes), ranges(starts, sizes)


class WordSuffixArray:
    """A suffix array over a sequence of word IDs, built by prefix doubling."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.suffixes = np.flatnonzero(words != STOP)
        stops = np.flatnonzero(words == STOP)
        suffix_lengths = np.repeat(stops, np.diff(stops, prepend=-1)) - np.arange(
            len(words)
        )
        rank = words.astype(np.int64)
        tied, depth = np.arange(len(self.suffixes)), 1
        while len(tied):
            suffixes = self.suffixes[tied]
            keys = (rank[suffixes] << 32) | rank[suffixes + depth]
            sort_order = np.argsort(keys)
            self.suffixes[tied] = suffixes = suffixes[sort_order]
            starts, sizes = find_runs(keys[sort_order])
            rank[suffixes] = np.repeat(tied[starts] + 1, sizes)
            depth *= 2
            tied = tied[
                np.repeat(sizes > 1, sizes) & (suffix_lengths[suffixes] >= depth)
            ]

    def longest_matches(self, probe: np.ndarray, min_length: np.ndarray) -> Matches:
        """Find maximal exact matches by binary-searching for every suffix of ``probe``.

        A match starting at ``probe[i]`` is returned if it has at least ``min_length[i]`` words.
        Each search narrows its suffix array range one word at a time. Suffixes that drop out at a
        given depth share a prefix of exactly that length with the probe suffix. A search stops
        early once every suffix in its range has the same preceding word as the probe suffix,
        because another search reports the enclosing match. A long match is therefore traversed
        once rather than once per word.
        """
        preceding_words = _PrecedingWords(self.words[self.suffixes - 1])
        starts = np.flatnonzero(probe != STOP)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.suffixes))
        results = [np.zeros((3, 0), dtype=np.int64)]
        depth = 0
        while len(starts):
            targets = probe[starts + depth]
            prev_words = probe[starts - 1]
            next_low = self._bisect(low, high, depth, targets)
            next_high = self._bisect(next_low, high, depth, targets + (targets != STOP))
            meets_min_length = depth >= min_length[starts]
            for begin, end in ((low, next_low), (next_high, high)):
                if len(emit_idx := np.flatnonzero(meets_min_length & (begin < end))):
                    bounds = begin[emit_idx], end[emit_idx]
                    query, indices = preceding_words.not_following(
                        *bounds, prev_words[emit_idx]
                    )
                    lengths = np.full_like(indices, depth)
                    results.append(
                        np.stack(
                            [starts[emit_idx[query]], self.suffixes[indices], lengths]
                        )
                    )
            active = np.flatnonzero(next_low < next_high)
            is_contained = preceding_words.all_follow(
                next_low[active], next_high[active], prev_words[active]
            )
            active = active[~is_contained]
            starts = starts[active]
            low = next_low[active]
            high = next_high[active]
            depth += 1
        matches = np.hstack(results)
        return Matches(*matches[:, np.lexsort(matches[:2])])

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Return the first index in each range whose word at ``depth`` is at least its target."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self.words[self.suffixes[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low
