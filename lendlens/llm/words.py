"""Vectorized word tokenization that avoids creating a Python object per word."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlens.llm.batches import binary_array, text_bytes

# Sets of ASCII word separators. Any other character is treated as part of a word.
WHITE_SPACE = " \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = "".join(c for c in map(chr, range(128)) if not c.isalnum())
NON_ALPHABETIC = NON_ALPHANUMERIC + string.digits


class Words(NamedTuple):
    """A flat array of words from many texts; text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    values: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def split_words(
    texts: pa.Array, separators: str = WHITE_SPACE, lower: bool = True
) -> Words:
    """Split texts into UTF-8 encoded words, optionally lowercasing A-Z. Nulls yield no words."""
    data, offsets = text_bytes(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    is_word_byte = bytes(chr(byte) not in separators for byte in range(256))
    in_word = np.frombuffer(raw.translate(is_word_byte), dtype=bool)
    follows_boundary = np.append(True, ~in_word)
    follows_boundary[offsets] = True
    is_start = in_word & follows_boundary[:-1]
    values = binary_array(
        np.frombuffer(raw, np.uint8)[in_word], np.flatnonzero(is_start[in_word])
    )
    return Words(values, np.searchsorted(np.flatnonzero(is_start), offsets))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # ``lower`` is much faster than ``translate``, but also changes non-ASCII letters.
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)
