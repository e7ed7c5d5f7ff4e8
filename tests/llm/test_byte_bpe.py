"""Byte-level encoding against the tiktoken library, on texts made up for these tests and on the odd table."""

from __future__ import annotations

import base64
import hashlib
import os

import pytest
import tiktoken

from courtside.llm import byte_bpe

#: Made up: empty and NULL texts, white space of many kinds, contractions, other scripts, control characters, one long word.
TEXTS = [
    None, "", " ", "a", "\n\n  x 　  y\x1c\x85z", "don't we'll I'D they've", "  two  spaces\t\n end  ", "漢字かな 한국어", "😀👩‍👩‍👧 é é",
    "x" * 300, "thhe thth ndthhe thhe.", "1234567 ١٢٣ ½", "<|endoftext|> #$%", "\x00\x01", "Zusammengehörigkeitsgefühl " * 40,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.WORD_PATTERN.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("known_words", [byte_bpe.KNOWN_WORDS, 5])
def test_ids_match_the_library(spark, monkeypatch, path, library, known_words):
    monkeypatch.setattr(byte_bpe, "KNOWN_WORDS", known_words)
    docs = spark.createDataFrame([(i, text, "own") for i, text in enumerate(TEXTS)], "doc_id long, text string, ids string").repartition(3)
    got = {r["doc_id"]: r["ids"] for r in byte_bpe.encode_documents(docs, path).collect()}
    assert got == {i: library.encode_ordinary(text or "") for i, text in enumerate(TEXTS)}


def test_digests_match_the_library(spark, odd_dir, path, library):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").where("length(text) < 3000 or text is null")
    expected = set()
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = library.encode_ordinary(text or "")
        digests = [hashlib.sha256(x).hexdigest() for x in (" ".join(map(str, ids)).encode(), (text or "").encode())]
        expected.add((doc_id, len(ids), *digests))
    assert {tuple(r) for r in byte_bpe.token_digests(docs, path).collect()} == expected


def test_no_documents(spark, path):
    assert byte_bpe.token_digests(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
