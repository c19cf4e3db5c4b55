"""Compare chunked token counts with counts from tokenizing each text in full."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mastline.llm import queries
from mastline.llm.token_counts import TokenizerFile, count_tokens
from tests.llm.corpus import collect_by_doc_id, documents, generate_text
from tests.support import rows

TEXT_FRAGMENTS = [
    " ",
    "     ",
    "\n",
    "▁",
    "<s>",
    "<|endoftext|>",
    "it's ",
    "international",
    "漢字",
    "🧿",
    "é",
    "1234",
    "==",
]


def reference_token_counts(name, texts):
    path = str(queries.tokenizer_path(name))
    if name.endswith(".json"):
        return list(
            map(
                len,
                Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False),
            )
        )
    return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_counts_match_reference_when_overlap_must_expand(spark, name):
    rng = random.Random(1)
    mixed_texts = [
        "".join(rng.choice([*TEXT_FRAGMENTS, generate_text(n, 3)]) for _ in range(n))
        for n in range(150)
    ]
    without_splice_points = [
        "a" * 3001,
        " " * 2000,
        f"{generate_text(1, 50)} {'=' * 1500} {generate_text(2, 50)}",
        "ab" * 900 + " c d",
    ]
    texts = [
        *mixed_texts,
        *without_splice_points,
        *(generate_text(3, 80)[:length] for length in range(95, 300)),
    ]
    tokenizer = TokenizerFile.load(queries.tokenizer_path(name))
    counts_df = count_tokens(
        documents(spark, texts), tokenizer, chunk_chars=100, overlap=70
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == reference_token_counts(
        name, texts
    )


def test_sample_token_counts_match_reference_tokenizer(spark, sample_dir):
    texts = [
        text or ""
        for text in collect_by_doc_id(
            queries.read_table(spark, sample_dir, "documents"), "text"
        )
    ]
    counts = reference_token_counts(queries.COUNTING_TOKENIZER, texts)
    expected = [
        (len(text.encode()), count, count > 4096) for text, count in zip(texts, counts)
    ]
    assert [
        row[1:] for row in rows(queries.token_counts(spark, sample_dir))
    ] == expected
