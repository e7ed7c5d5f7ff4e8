"""The filter audit against a plain Python version that applies the filters one after another."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from courtside.llm import filter_audit

LONG = " ".join(f"word{i}" for i in range(220))

#: Made up: copies across languages, NULLs, texts that fail several filters, long common starts.
ROWS = [
    (5, LONG, "en"), (3, LONG, "de"), (9, LONG, None), (None, LONG, "en"), (None, LONG + "!", "en"), (None, LONG + "!", "en"),
    (1, None, "en"), (2, "", "en"), (4, " \t\n", ""), (6, "a b " * 150, "en"), (7, "AB cd", "en"), (8, "price $5 & more", "de"),
    (10, LONG + " x", "en"), (11, LONG + " x", "en"), (11, LONG + " x", "en"), (12, LONG + " y", "en"), (13, LONG[:-1], "en"),
    (14, "Ünï çödé\x1cé " * 80, "fr"), (15, "# " + LONG, "fr"), (16, "w " * 50_000, "fr"), (17, "w " * 50_000 + "v", "fr"),
]


def expected(rows: list, labels: list) -> set:
    least: dict = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    failed = defaultdict(list)
    quality, toxic = {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    for doc_id, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        own = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": text in least and (doc_id is None or doc_id > least[text]),
        }
        failed[lang or ""].append(({k for k, v in own.items() if v}, doc_id in quality, doc_id in toxic))
    out, credit = [], Counter()
    for part, docs in failed.items():
        for order in permutations("ABCDE"):
            left, gone = docs, []
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                row = (len(left), len(removed), sum(name in d[0] for d in gone), sum(d[0] == {name} for d in docs), sum(d[1] for d in removed), sum(d[2] for d in removed))
                out.append((part, "".join(order), step, *row))
                gone += removed
                credit[part, name] += len(removed)
    return {(*row, credit[row[0], row[1][row[2] - 1]]) for row in out}


@pytest.mark.parametrize("source", ["made up", "odd"])
def test_audit_matches_filters_applied_one_by_one(spark, odd_dir, source):
    if source == "odd":
        docs, labels = (spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("documents", "labels"))
        rows, marks = ([tuple(r) for r in t.collect()] for t in (docs.select("doc_id", "text", "lang"), labels))
    else:
        rows, marks = ROWS, [(5, 1, 0), (3, 0, 1), (11, 1, 1), (7, None, 1), (99, 1, 1)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
        labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    got = [tuple(r) for r in filter_audit.audit_filters(docs, labels).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(rows, marks)


def test_copies_are_found_across_ranges(spark, monkeypatch):
    """A text with many copies is spread over several tries; one document of it counts as the original."""
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", 4_000)
    rows = [(i, "the same line " * 3 if i % 3 else f"line {i % 50}", "en") for i in range(600, 0, -1)]
    masks = filter_audit.filter_masks(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)).collect()
    least = {}
    for doc_id, text, _ in rows:
        least[text] = min(doc_id, least.get(text, doc_id))
    assert len(masks) == 600
    assert {r["doc_id"] for r in masks if not r["failed"] & 16} == set(least.values())


def test_no_documents_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, failed int, part string")
    assert filter_audit.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_trie_splits_shared_starts():
    trie = filter_audit.Trie()
    texts = [b"", b"abc", b"abd", b"ab", b"abcde", b"x", b"abc"]
    ends = [trie.insert(text, i) for i, text in enumerate(texts)]
    assert [end.least for end in ends] == [0, 1, 2, 3, 4, 5, 1]
    assert len({id(end) for end in ends}) == 6
