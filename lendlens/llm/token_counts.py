"""Count tokens with an Arrow UDF that encodes texts in batches balanced by byte size."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.names import column
from lendlens.llm.arrays import segment_sums
from lendlens.llm.batches import balanced_batches, binary_array, text_bytes

MAX_TOKENIZER_BYTES = 64 * 2**20

# Texts are split into chunks in batches of this many bytes. The chunks are encoded in much smaller
# batches because the tokenizer needs about 100 bytes of memory per token.
_CUT_BYTES = 16 * 2**20
_ENCODE_BYTES = 128 * 2**10

# Possible final bytes of a UTF-8 encoded whitespace character.
_WHITE_SPACE_LAST_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}

# Longer runs without spaces are also split where one of these letters (ASCII, kana, Han, Hangul) or
# digits is followed by one of these punctuation marks.
_RUN_CHARS = 1024
_LETTERS = r"0-9A-Za-z\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3"
_PUNCTUATION = string.punctuation + "、。，：；！？"


class _Encoder(NamedTuple):
    """A token-counting function and the delimiters that are safe split points after a word."""

    lengths: Callable[[list[str]], list[int]]
    stops_at_spaces: bool = False
    stops_at_marks: str = ""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to every row, without a shuffle.

    ``tokenizer_file`` is a ``tokenizers`` .json or a ``sentencepiece`` .model file. It is read on
    the driver and broadcast to the executors. No special tokens, truncation or padding are applied.

    When the tokenizer config guarantees it is safe, texts are split before each space or newline
    that follows a word. Long runs without either, such as Chinese prose or minified code, are split
    before punctuation. This avoids encoding a very long text in one call, and duplicate chunks in
    a batch are encoded once. Other tokenizers receive whole texts. Splitting never changes counts.

    Null and empty texts have zero bytes and tokens, and invalid UTF-8 is tokenized as U+FFFD.
    Duplicate rows get the same counts, existing ``n_bytes`` and ``n_tokens`` columns are
    overwritten, and empty input returns no rows.
    """
    path = Path(tokenizer_file)
    spark = docs.sparkSession
    loaders = {".json": _load_json, ".model": _load_sentencepiece}
    if path.suffix not in loaders:
        raise ValueError(
            f"Expected a {' or '.join(loaders)} tokenizer file, not {path.name}"
        )
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path.name} is too large to send to every executor")
    load_encoder = loaders[path.suffix]
    tokenizer_broadcast = spark.sparkContext.broadcast(path.read_bytes())

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder(tokenizer_broadcast.value)
        for texts in batches:
            counts = [
                _count_batch_tokens(batch, encoder)
                for batch in balanced_batches(texts, _CUT_BYTES)
            ]
            yield pa.array(np.concatenate(counts))

    text = F.coalesce(column(text_col), F.lit(""))
    n_tokens = count_tokens_udf(F.make_valid_utf8(text))
    return docs.withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": n_tokens}
    )


def _count_batch_tokens(texts: pa.Array, encoder: _Encoder) -> np.ndarray:
    data, bounds = text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    if encoder.stops_at_spaces:
        lookup_table = bytes(byte not in _WHITE_SPACE_LAST_BYTES for byte in range(256))
        can_end_word = np.frombuffer(data.tobytes().translate(lookup_table), dtype=bool)
        is_boundary[1:-1] = can_end_word[:-1] & (
            (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
        )
    is_boundary[bounds] = True
    if encoder.stops_at_marks:
        is_boundary[
            list(
                _punctuation_split_points(
                    data, np.flatnonzero(is_boundary), encoder.stops_at_marks
                )
            )
        ] = True
    starts = np.flatnonzero(is_boundary[:-1])
    chunks = binary_array(data, starts).dictionary_encode()
    token_counts = []
    for batch in balanced_batches(
        chunks.dictionary.cast(pa.large_string()), _ENCODE_BYTES
    ):
        token_counts += encoder.lengths(batch.to_pylist())
    tokens_per_chunk = np.array(token_counts, dtype=np.int64)[chunks.indices.to_numpy()]
    return segment_sums(tokens_per_chunk, np.searchsorted(starts, bounds))


def _punctuation_split_points(
    data: np.ndarray, split_points: np.ndarray, punctuation: str
) -> Iterator[int]:
    """Yield extra split offsets within long chunks, where a letter is followed by punctuation."""
    word_end_pattern = re.compile(f"[{_LETTERS}](?=[{re.escape(punctuation)}])")
    for i in np.flatnonzero(np.diff(split_points) > _RUN_CHARS):
        byte_offset, char_offset = split_points[i], 0
        chunk = data[byte_offset : split_points[i + 1]].tobytes().decode()
        while match := word_end_pattern.search(chunk, char_offset + _RUN_CHARS):
            byte_offset += len(chunk[char_offset : match.end()].encode())
            char_offset = match.end()
            yield byte_offset


def _load_json(content: bytes) -> _Encoder:
    # Each Spark task has one core; by default the library starts a thread per core on the host.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def get_token_counts(texts: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    config = json.loads(content)
    if not _splits_on_white_space(config):
        return _Encoder(get_token_counts)
    added_token_chars = "".join(
        token["content"] for token in config.get("added_tokens", [])
    )
    return _Encoder(
        get_token_counts,
        True,
        "".join(char for char in _PUNCTUATION if char not in added_token_chars),
    )


def _load_sentencepiece(content: bytes) -> _Encoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return _Encoder(lambda texts: list(map(len, model.encode(texts, num_threads=1))))


def _splits_on_white_space(config: dict) -> bool:
    """Return whether the ByteLevel split regex is used and no other setting spans whitespace."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            token["rstrip"]
            or token["single_word"]
            or any(map(str.isspace, token["content"]))
            for token in config.get("added_tokens", [])
        )
    )
