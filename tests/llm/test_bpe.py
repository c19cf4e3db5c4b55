"""Test byte-pair encoding against the tokenizers library."""

import json
import struct
from functools import cache
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mastline.llm import bpe, queries
from mastline.runtime import create_small_df
from tests.llm.corpus import collect_by_doc_id, documents, generate_text
from tests.support import rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "\x85",
    "'s",
    "'LL",
    "é",
    "ΑΣ",
    "İ",
    "é ",
    "12",
    "<|endoftext|>",
    "a",
]
TEXTS = st.lists(
    st.one_of(st.sampled_from(EDGE_CASE_FRAGMENTS), st.text(max_size=6)), max_size=12
).map("".join)


@cache
def coders(name):
    path = queries.tokenizer_path(name)
    return bpe.BpeCodec(bpe.Vocabulary.load(path)), Tokenizer.from_file(str(path))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
@example(["", ""])
@example(
    ["a" * length for length in (bpe.SHORT_WORD_LIMIT, bpe.SHORT_WORD_LIMIT + 1, 5001)]
)
@example(
    [
        generate_text("one long word", 3000).replace(" ", ""),
        "漢字" * 300,
        "<|ENDOFTEXT|>x<|startoftext|><|endoftext|>",
    ]
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    codec, reference = coders(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_byte_level_vocabulary_round_trips_text(spark):
    vocabulary = bpe.Vocabulary.load(queries.tokenizer_path("byte_bpe_50k.json"))
    texts = [
        "",
        " Mixed  Case\r\n\tnaïve 😀 <|endoftext|>",
        generate_text("long", 30_000),
    ]
    assert (
        collect_by_doc_id(
            bpe.decode(bpe.encode(documents(spark, texts), vocabulary), vocabulary),
            "decoded",
        )
        == texts
    )


def test_decode_skips_null_and_unknown_ids(spark):
    ids = create_small_df(
        spark,
        [(0, None), (1, [None, -1, 320, 10**6])],
        "doc_id long, token_ids array<long>",
    )
    assert collect_by_doc_id(
        bpe.decode(ids, coders(TOKENIZER_FILES[0])[0].vocabulary), "decoded"
    ) == ["", "a</w>"]


def test_load_rejects_option_that_changes_token_ids(tmp_path):
    config = json.loads(
        queries.tokenizer_path(TOKENIZER_FILES[0]).read_text(encoding="utf-8")
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.Vocabulary.load(tmp_path / "tokenizer.json")


def test_sample_digests_match_reference_tokenizer(spark, sample_dir):
    reference = coders(queries.ENCODING_TOKENIZER)[1]
    expected = []
    for doc_id, text in rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(packed).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
            )
        )
    assert rows(queries.bpe_digests(spark, sample_dir)) == expected
