from __future__ import annotations

import hashlib
import json
import os
import random
import struct
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers

from stemline.llm import bpe, queries
from tests.llm import support
from tests.llm.support import make_documents_df

TEXT_FRAGMENTS = [
    *"aaabst'1É ßİΣς!.\t\n\r\0\x1c\x85\xa0\u0301\u1680\u2003\u200b\u205f\u3000中😀",
    *["'ll", "  ", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>", "the"],
]


def edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(3000)
    ]
    chars = [
        chr(n)
        for n in range(0x20000)
        if unicodedata.category(chr(n)) not in ("Cs", "Cn")
    ]
    unicode_texts = [
        "".join(f"a{char}!{char} " for char in chars[n::50]) for n in range(50)
    ]
    return [
        None,
        "",
        " ",
        "a" * 100_001,
        "ha" * 5000,
        "same",
        "same",
        *random_texts,
        *unicode_texts,
    ]


def tokenizer_file_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_matches_tokenizers_library(spark, name):
    tokenizer = bpe.Tokenizer.load(tokenizer_file_path(name))
    reference = tokenizers.Tokenizer.from_file(tokenizer_file_path(name))
    texts = edge_case_texts()
    docs_df = support.add_conflicting_columns(
        make_documents_df(spark, ((None, text) for text in texts)), "token_ids"
    )
    rows = bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer).collect()
    support.assert_conflicting_columns_preserved(rows)
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row.token_ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == reference.decode(row.token_ids, skip_special_tokens=False)
        assert name.startswith("word") or row.decoded == (row.text or "")


def test_decode_skips_invalid_token_ids(spark):
    tokens_df = support.make_df(
        spark, [(None,), ([0, None, -5, 10**6, 1],)], token_ids=pa.list_(pa.int32())
    )
    assert [
        row.decoded for row in bpe.decode(tokens_df, queries.load_tokenizer()).collect()
    ] == ["", '! "']


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    tokenizer = queries.load_tokenizer()
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), tokenizer), tokenizer
    )
    assert decoded_df.collect() == [(*row, [], "") for row in rows]


def test_load_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(
        Path(tokenizer_file_path("word_bpe_49k.json")).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "Strip"}})
    )
    with pytest.raises(ValueError, match="Strip"):
        bpe.Tokenizer.load(tmp_path / "other.json")


def test_query_matches_tokenizers_library(spark, data_dir):
    reference = tokenizers.Tokenizer.from_file(
        tokenizer_file_path(queries.TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in support.table(data_dir, "documents", "doc_id", "text"):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(queries.token_digests(spark, data_dir).collect()) == sorted(expected)
