"""Corpus operators against plain Python versions, on small texts made up for these tests and on the odd tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from array import array
from collections import Counter

import numpy as np
import pytest

from courtside.llm import (
    balanced_shards,
    fingerprints,
    language_id,
    license_scan,
    near_duplicates,
    quality_thresholds,
    repeated_passages,
    sentencepiece_ids,
    source_mixing,
    token_files,
)

SCHEMA = "doc_id long, text string, lang string, source string, score double, text_crc32 string"

PROSE = "the river ran past the mill and under the old bridge before it met the sea far from any town or road"

#: Made up: empty and NULL texts, white space only, other scripts, markers, control characters, repeats.
TEXTS = [
    None, "", " ", "\n \n", "  a  b  ", "▁x ▁▁ y▁", "a\x1c b \x00 c", "don't  stop　 now  é é  ß", "漢字 仮名　 a  b", "\n  x\n \n", "😀 😀",
    PROSE, PROSE, PROSE.upper(), PROSE + " again", "ab" * 400, "zz " * 2000, PROSE + "\n" + PROSE,
    "Under the MIT license under the mit license cc by nc cc by-nc", "apache license version 20", "Licensed under the Apache License, Version 2.0.",
    "He%%% the&&& edst*** of%%% is%%% " * 30,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, [None, "en", "de"][i % 3], [None, "a1", "a2", "b1"][i % 4], 0.5, "own") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/documents.parquet")


@pytest.fixture(params=["docs", "odd"])
def table(request):
    return request.getfixturevalue(request.param)


def texts(table) -> list[tuple[int, str]]:
    return sorted((r["doc_id"], r["text"] or "") for r in table.select("doc_id", "text").collect())


def by_id(df) -> dict:
    rows = [tuple(r) for r in df.collect()]
    found = {r[0]: r[1:] for r in rows}
    assert len(found) == len(rows)
    return found


OPERATORS = [
    balanced_shards.shard_documents, fingerprints.fingerprint_documents, language_id.identify_languages, license_scan.scan_licenses,
    near_duplicates.near_duplicates, near_duplicates.one_of_each, quality_thresholds.judge_quality, repeated_passages.passage_digests,
    repeated_passages.without_repeats, source_mixing.mix_sources,
    lambda df: sentencepiece_ids.token_digests(df, tokenizer("piece_bpe_32k.model")),
    lambda df: token_files.stored_tokens(df, tokenizer("byte_bpe_50k.json")),
]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_tables_and_rows_of_nulls(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
    nulls = spark.createDataFrame([(None, None, None, None, None, None), (1, None, None, None, None, None), (None, PROSE, "en", "a1", 0.0, "")] * 2, SCHEMA)
    assert len(operator(nulls).collect()) <= 6


def test_sentencepiece_equals_the_library(table):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    got = by_id(sentencepiece_ids.token_digests(table, tokenizer("piece_bpe_32k.model")))
    for doc_id, text in texts(table):
        ids = model.encode(text, add_bos=True, add_eos=True)
        digests = (hashlib.sha256(x).hexdigest() for x in (array("I", ids).tobytes(), model.decode(ids).encode()))
        assert got[doc_id] == (len(ids), *digests), text[:40]


def test_token_files_equal_the_library(table):
    from tokenizers import Tokenizer

    model, start = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), 0
    got = by_id(token_files.stored_tokens(table, tokenizer("byte_bpe_50k.json")))
    for doc_id, text in texts(table):
        ids = np.array([*model.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert got[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes())), text[:40]
        start += len(ids)


def test_damaged_frames_are_noticed(tmp_path):
    path = str(tmp_path / "x.tokens")
    writer = token_files.TokenWriter(path, 2)
    writer.write(7, np.arange(50))
    writer.write(None, np.arange(3))
    writer.close()
    reader = token_files.TokenReader(path)
    assert reader.doc_ids == [7, token_files.NO_ID] and reader.ids(1).tolist() == [0, 1, 2]
    reader.entries = reader.entries.copy()
    reader.entries[0, 2] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        reader.ids(0)


def shingles(text: str) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_equal_all_pairs(table):
    sets = {doc_id: shingles(text) for doc_id, text in texts(table)}
    group = {doc_id: doc_id for doc_id in sets}
    holders: dict = {}
    for doc_id, own in sets.items():
        shared = Counter(other for s in own for other in holders.get(s, ()))
        for other, n in shared.items():
            if 100 * n >= 75 * (len(own) + len(sets[other]) - n):
                low, high = sorted((group[doc_id], group[other]))
                group = {k: low if g == high else g for k, g in group.items()}
        for s in own:
            holders.setdefault(s, []).append(doc_id)
    assert by_id(near_duplicates.near_duplicates(table)) == {d: (len(sets[d]), g, d == g) for d, g in group.items()}


@pytest.mark.parametrize("block", [20_000, 2])
def test_repeated_passages_equal_every_window(table, block, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK", block)
    got, seen = by_id(repeated_passages.passage_digests(table)), set()
    for doc_id, text in texts(table):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        kept = np.frombuffer(data, "u1")[~gone].tobytes()
        assert got[doc_id] == (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())


def test_quality_measures(table):
    got = by_id(quality_thresholds.judge_quality(table))
    for doc_id, text in texts(table):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert got[doc_id][:6] == (*counts, failed)
        assert not (failed and got[doc_id][6])


def test_repetition_is_judged_by_what_is_usual_in_the_group(spark):
    # Made up: of 200 words, 90 stand in a repeated run. One source never repeats, the other does so in each text.
    text = lambda i, n: " ".join([f"w{i}x{k}" for k in range(200 - n)] + [f"r{i}x{k}" for k in range(n // 2)] * 2)
    rows = [(i, text(i, 90 if i == 0 or i >= 100 else 0), "en", "clean" if i < 100 else "songs") for i in range(200)]
    got = by_id(quality_thresholds.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert got[0][4:] == (90, False, False)
    assert all(got[i][6] for i in range(1, 200))


def test_license_phrases(table):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    got = by_id(license_scan.scan_licenses(table))
    for doc_id, text in texts(table):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(i, label) for label, p in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts, labels = [i for i, _ in places], {label for _, label in places}
        assert got[doc_id][:5] == (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        assert labels <= set(got[doc_id][5].split(","))


def test_license_notices_are_found_by_their_words(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    rows = [(1, f"words before\n{notice}\nand after"), (2, "the general public works under version 3"), (3, None)]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i][5] for i in (1, 2, 3)] == ["gpl-3", "", ""]


def test_license_notices_are_found_across_lines_but_not_scattered(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated files"
    bsd = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that"
    gpl = "Licensed under the GNU General Public License, version 3"
    scattered = " ".join(f"{word} {PROSE}" for word in gpl.split())
    rows = [(1, mit), (2, f"{PROSE}\n{bsd}\n{PROSE}"), (3, scattered), (4, f"{scattered} {gpl} {scattered}"), (5, gpl.replace(" ", "\n"))]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i][5] for i in range(1, 6)] == ["mit", "bsd", "", "gpl-3", "gpl-3"]
    assert [got[i][6] for i in range(1, 6)] == [1, 1, 0, 1, 1]


def test_shards_are_even_and_keep_equal_texts(table):
    rows = balanced_shards.shard_documents(table, 4).collect()
    slots: dict = {}
    for row in rows:
        slots.setdefault(row["shard"], []).append(row["slot"])
    sizes = [len(s) for s in slots.values()]
    assert len(rows) == table.count() and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_groups_of_copies_are_cut_only_where_no_shard_holds_them(spark):
    copies = [4000, 700, 300, *[3] * 300]  # of 12,000 documents, 750 in a shard
    texts = [f"text {i}" for i, n in enumerate(copies) for _ in range(n)]
    texts += [f"single {i}" for i in range(12_000 - len(texts))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shards: dict = {}
    for row in balanced_shards.shard_documents(rows, 16).collect():
        shards.setdefault(texts[row["doc_id"]], set()).add(row["shard"])
    assert [len(shards[f"text {i}"]) for i in range(len(copies))] == [6] + [1] * (len(copies) - 1)


def test_pieces_cover_packs_and_fill_shards_when_all_documents_have_copies():
    sizes = {i: n for i, n in enumerate([50, 7, 7, 7, 7, 2, 2, 2, 2, 2, 2, 10])}
    found, held = balanced_shards.pieces(sizes, [25] * 4), Counter()
    for pack, first, last, shard in found:
        held[shard] += last - first + 1
        sizes[pack] -= last - first + 1
    assert held == {i: 25 for i in range(4)} and not any(sizes.values()) and len(found) < 12 + 4


def test_unrelated_texts_of_rare_terms_have_unlike_fingerprints(spark):
    # Made up: in 1,500 documents no term of the first two stands anywhere else.
    rare = [" ".join(f"{name}{i}" for i in range(60)) for name in ("left", "right")]
    rows = spark.createDataFrame(list(enumerate([PROSE] * 1500 + rare)), "doc_id long, text string")
    got = by_id(fingerprints.fingerprint_documents(rows).where("doc_id >= 1500"))
    assert got[1500][2] != got[1501][2] and got[1501][5] < 0.1


def test_fingerprints_keep_the_lookup_table_out_of_rows(table):
    plan = fingerprints.fingerprint_documents(table)._jdf.queryExecution().optimizedPlan().toString()
    assert "scalar-subquery" in plan and "AS table#" not in plan.replace("terms AS table#", "")


def test_fingerprints_of_texts_and_their_edits(table):
    got, rows = by_id(fingerprints.fingerprint_documents(table)), texts(table)[::-1]
    equal: dict = {}
    for i, (doc_id, text) in enumerate(rows):
        half, following = len(text) // 2, rows[(i + 1) % len(rows)][1]
        edited = text[: len(text) - half] + following[:half]
        assert got[doc_id][:2] == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        equal.setdefault(text, set()).add(got[doc_id][2])
        assert all(0 <= x <= 1 for x in got[doc_id][4:])
    assert all(len(prints) == 1 for prints in equal.values())


def test_half_of_a_text_is_nearer_than_the_next_text(odd):
    rows = fingerprints.fingerprint_documents(odd).selectExpr("avg(near_edited) edited", "avg(near_next) next").first()
    assert rows["edited"] > 5 * rows["next"]


def test_languages_of_texts_left_out_of_training(odd):
    found = language_id.identify_languages(odd).join(odd.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    right, total = found.where("lang = lang_pred").count(), found.count()
    assert total > 100 and right >= 0.97 * total


def test_texts_without_letters_have_no_language(docs):
    got = by_id(language_id.identify_languages(docs))
    assert {i for i, (_, lang, _) in got.items() if lang == "und"} == {i for i, t in enumerate(TEXTS) if not any(map(str.isalpha, t or ""))}


def test_mixing_hands_shortages_to_siblings_first(spark):
    """One language holds little: its other sources fill in before other languages do."""
    leaves = [("d", "en", "a", 100), ("d", "en", "b", 1000), ("d", "de", "c", 1000)]
    table = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long")
    from pyspark.sql import functions as F

    got = {r["source"]: r["budget"] for r in source_mixing.leaf_budgets(table, F.lit(1000), {}, 1).collect()}
    assert got == {"a": 100, "b": 400, "c": 500}
    weighted = source_mixing.leaf_budgets(table, F.lit(1000), {("d", "de"): 3}, 1).collect()
    assert {r["source"]: r["budget"] for r in weighted} == {"a": 100, "b": 150, "c": 750}


def test_mixing_reads_a_seeded_prefix_within_budget(odd):
    rows = source_mixing.with_copies(odd.where("text is not null"), budget_share=0.5, max_epochs=1).collect()
    words = [len((r["text"] or "").split()) for r in rows]
    used = sum(n * r["copies"] for n, r in zip(words, rows))
    assert {r["copies"] for r in rows} == {0, 1} and 0.4 * sum(words) < used <= 0.5 * sum(words)
