"""A weighted automaton with failure arcs for the subset of an n-gram model that one shard uses.

See Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language
Models" (2003). A state is a context seen in training. It has an arc for each word seen after it,
and a failure arc, weighted by its backoff, to the context without its oldest word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from lendlens.llm.arrays import sizes_to_offsets, splitmix64_mix
from lendlens.llm.words import split_words

# End-of-text token, which is also the context for the first word of the next text.
END = 0
ROOT = 0

# A context seen c times is expected to have about c ** 0.75 distinct successors (Heaps' law).
HEAPS_EXPONENT = 0.75

_LANE_TOKENS = 64


class NgramTrie:
    """A trie of the n-grams in a batch of texts. IDs ascend by length; 0 is the empty n-gram.

    ``arcs[n]`` packs the context ID and last token of n-gram ``n`` into one integer, so ``arcs``
    is sorted. ``shorter[n]`` is its suffix link (the n-gram without its first token), and
    ``counts[n]`` is its count in the training texts. ``tape`` is the token sequence: an ``END``
    followed by the tokens of every text.
    """

    def __init__(self, texts: pa.Array, is_training: np.ndarray, order: int):
        words = split_words(texts)
        word_ids, self.vocabulary = words.numbered()
        self.tape = np.insert(word_ids + 1, words.offsets, END)
        self.offsets = sizes_to_offsets(words.counts + 1)
        train_mask = np.append(False, np.repeat(is_training, words.counts + 1))
        vocab_size = len(self.vocabulary) + 1
        arcs = [np.array([-1]), np.arange(vocab_size)]
        suffix_links = [np.full(1 + vocab_size, ROOT, dtype=np.int32)]
        counts = [[0], np.bincount(self.tape[train_mask], minlength=vocab_size)]
        ngram_ids = self.tape + 1
        positions = np.arange(1, len(self.tape), dtype=np.int32)
        for _ in range(1, order):
            keys = arc_keys(ngram_ids[positions - 1], self.tape[positions])
            distinct, inverse = np.unique(keys, return_inverse=True)
            suffix_links.append(np.empty(len(distinct), dtype=np.int32))
            suffix_links[-1][inverse] = ngram_ids[positions]
            counts.append(
                np.bincount(inverse[train_mask[positions]], minlength=len(distinct))
            )
            ngram_ids[positions] = inverse + sum(map(len, arcs))
            arcs.append(distinct)
            positions = positions[self.tape[positions] != END] + 1
        self.levels = [
            slice(*bounds)
            for bounds in pairwise(sizes_to_offsets(list(map(len, arcs)))[1:])
        ]
        self.arcs = np.concatenate(arcs)
        self.shorter = np.concatenate(suffix_links)
        self.counts = np.concatenate(counts, dtype=np.int32, casting="same_kind")

    def hashes(self) -> Iterator[np.ndarray]:
        """Yield the 64-bit n-gram hashes for each order. Hashes are stable across batches."""
        words = [b"", *self.vocabulary.to_numpy(zero_copy_only=False)]
        hashes = token_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64
        )
        yield hashes
        for prev_level, level in pairwise(self.levels):
            contexts, tokens = split_arcs(self.arcs[level])
            hashes = splitmix64_mix(
                splitmix64_mix(hashes[contexts - prev_level.start])
                + token_hashes[tokens]
            )
            yield hashes


class BackoffAutomaton:
    """An interpolated n-gram model over a trie, given each n-gram's count in all training texts.

    The unigram probability is ``(c + 1) / denominator``. Given a context ``h``, the probability is
    ``(c(hw) + a * P(w | shorter h)) / (c(h) + a)``, where ``a = smoothing * c(h) ** 0.75``. This is
    Witten-Bell smoothing with the number of distinct successors estimated from the count.
    """

    def __init__(
        self, trie: NgramTrie, counts: np.ndarray, denominator: int, smoothing: float
    ):
        unigrams = trie.levels[0]
        highest_order = trie.levels[-1]
        prior = (
            smoothing * np.maximum(counts[: highest_order.start], 1) ** HEAPS_EXPONENT
        )
        normalizer = counts[: highest_order.start] + prior
        probability = np.ones(len(counts))
        probability[unigrams] = (counts[unigrams] + 1) / denominator
        for level in trie.levels[1:]:
            context = split_arcs(trie.arcs[level])[0]
            backoff_mass = prior[context] * probability[trie.shorter[level]]
            probability[level] = (counts[level] + backoff_mass) / normalizer[context]
        self.arcs = trie.arcs
        self.arc_weight = np.log10(probability, out=probability)
        self.failure = trie.shorter
        self.failure_weight = np.log10(prior / normalizer)
        self.has_arc = counts > 0
        self.target = np.where(
            self.has_arc, np.arange(len(counts), dtype=np.int32), ROOT
        )
        self.target[highest_order] = trie.shorter[highest_order]
        self.target[split_arcs(trie.arcs)[1] == END] = self.target[unigrams][END]
        self.has_arc[unigrams] = True
        self.memory = len(trie.levels) - 1

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token after the first, given its left context.

        Tokens are split into chunks that are scored in lockstep. A state depends only on the last
        ``memory`` tokens, so each chunk starts that many tokens early to warm up its state.
        """
        log_probs = np.zeros(len(tokens))
        chunk_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(chunk_starts), ROOT, dtype=np.int32)
        for step in range(-self.memory, _LANE_TOKENS):
            active = slice(*np.searchsorted(chunk_starts + step, [0, len(tokens)]))
            positions = chunk_starts[active] + step
            step_log_probs = self._advance(states[active], tokens[positions])
            if step >= 0:
                log_probs[positions] = step_log_probs
        return log_probs[1:]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance states in place, following failure arcs as needed; return log10 probabilities."""
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            keys = arc_keys(states[pending], tokens[pending])
            sort_order = np.argsort(keys)
            pending = pending[sort_order]
            keys = keys[sort_order]
            arcs = np.searchsorted(self.arcs, keys, side="right") - 1
            found = (self.arcs[arcs] == keys) & self.has_arc[arcs]
            matched = pending[found]
            arcs = arcs[found]
            pending = pending[~found]
            log_probs[matched] += self.arc_weight[arcs]
            states[matched] = self.target[arcs]
            log_probs[pending] += self.failure_weight[states[pending]]
            states[pending] = self.failure[states[pending]]
        return log_probs


def arc_keys(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Pack each context ID and next token into a single 64-bit key."""
    return contexts.astype(np.int64) << 32 | tokens


def split_arcs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack keys built by ``arc_keys`` into context IDs and tokens."""
    return (keys >> 32).astype(np.int32), keys.astype(np.int32)
