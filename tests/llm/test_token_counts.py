"""Test token counts against a reference that encodes each text without chunking."""

import json
import random
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lendlens.llm import queries, token_counts
from lendlens.llm.batches import balanced_batches
from lendlens.llm.token_counts import count_tokens, tokenizer_path
from tests.helpers import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, documents, with_conflicting_columns
from tests.odd_tables import read_rows

TEXT_FRAGMENTS = (
    *" \n\t\r\xa0\x85\u3000\u2009\x1c",
    "  ",
    " ",
    "a",
    "the",
    "'s",
    "'",
    "é",
    "à",
    "語",
    "7",
)


def make_tokenizer_edge_case_rows():
    rng = random.Random(3)
    fragments = (*TEXT_FRAGMENTS, ".", "<|endoftext|>")
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    return [*enumerate(texts, 10_000), *make_edge_case_rows()]


def make_reference_token_counter(path):
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def assert_token_counts_match_reference(spark, path):
    rows = make_tokenizer_edge_case_rows()
    counter = make_reference_token_counter(path)
    counts_df = count_tokens(with_conflicting_columns(documents(spark, rows)), path)
    expected = [(i, len((text or "").encode()), counter(text)) for i, text in rows]
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens").collect(), expected
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunking_preserves_token_counts(spark, name):
    assert_token_counts_match_reference(spark, tokenizer_path(name))


def test_rstrip_token_disables_chunking_and_truncation_is_ignored(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    tokenizer.enable_truncation(4)
    config = json.loads(tokenizer.to_str())
    config["added_tokens"][0]["rstrip"] = True
    (tmp_path / "greedy.json").write_text(json.dumps(config))
    assert_token_counts_match_reference(spark, str(tmp_path / "greedy.json"))


@pytest.mark.parametrize(
    "parts",
    [
        ("語", "文", "の", "テ", "한", "。", "，", "」", "々", "é"),
        ("key", "7", "'s", "'", "l", '":', "{", ",", "_", "|>", "<|endoftext|>", "\t"),
    ],
)
def test_long_text_without_spaces_is_encoded_in_small_chunks(parts):
    path = tokenizer_path(queries.TOKENIZER_FILE)
    texts = ["".join(random.Random(seed).choices(parts, k=60_000)) for seed in range(3)]
    encoder = token_counts._load_json(Path(path).read_bytes())
    lengths_spy = Mock(wraps=encoder.lengths)
    counts = token_counts._count_batch_tokens(
        pa.array(texts), encoder._replace(lengths=lengths_spy)
    )
    assert counts.tolist() == list(map(make_reference_token_counter(path), texts))
    assert (
        max(len(chunk) for call in lengths_spy.call_args_list for chunk in call.args[0])
        < 2000
    )


def test_batches_are_balanced_by_bytes_and_preserve_all_texts():
    texts = ["x" * 5000] * 20 + ["x" * 50] * 1000 + [None] * 1000
    batches = [batch.to_pylist() for batch in balanced_batches(pa.array(texts), 20_000)]
    assert sum(batches, []) == texts
    sizes = [sum(len(text or "") + 32 for text in batch) for batch in batches]
    assert 14_000 < min(sizes) and max(sizes) < 25_100


def test_handles_empty_input_and_rejects_unsupported_tokenizer_file(spark):
    assert count_tokens(
        documents(spark, []), tokenizer_path(queries.TOKENIZER_FILE)
    ).isEmpty()
    with pytest.raises(ValueError, match="vocabulary.txt"):
        count_tokens(documents(spark, []), "vocabulary.txt")


def test_token_lengths_query_flags_documents_over_limit(spark, tiny_dir):
    counter = make_reference_token_counter(tokenizer_path(queries.TOKENIZER_FILE))
    expected = [
        (
            r["doc_id"],
            len(r["text"].encode()),
            counter(r["text"]),
            counter(r["text"]) > 512,
        )
        for r in read_rows(tiny_dir, "documents")
    ]
    assert_same_rows(queries.token_lengths(spark, tiny_dir).collect(), expected)
