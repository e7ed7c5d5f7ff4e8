"""Language identification by rank-order profiles of character n-grams.

A language's profile lists the most frequent n-grams of its texts, in order
of frequency. A document gets the same kind of list, and its distance to a
language is the sum of how far each of its n-grams is out of place there; an
n-gram that the profile lacks counts as the profile's length. The nearest
profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.text import send_few_rows, slices

#: Label of a document without any letter.
UNDETERMINED = "und"

#: Longest n-gram, n-grams in a language's profile, and n-grams taken from a document.
ORDER = 3
PROFILE_SIZE = 400
DOCUMENT_SIZE = 300

_BITS = 21  # of one code point


@cache
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else a space."""
    codes = np.full(0x110000, 32, "<u8")
    for code in range(0x110000):
        if chr(code).isalpha():
            codes[code] = code
    return codes


def ngrams(text: str) -> np.ndarray:
    """Codes of all n-grams of 1 to ``ORDER`` characters; words keep one space on each side."""
    codes = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")]
    gap = codes == 32
    codes = codes[~(gap & np.concatenate(([False], gap[:-1])))]
    if len(codes) < 2:
        return codes[:0]
    found, gram = [codes[codes != 32]], codes
    for _ in range(ORDER - 1):
        gram = (gram[:-1] << np.uint64(_BITS)) | codes[len(codes) - len(gram) + 1 :]
        found.append(gram)
    return np.concatenate(found)


def ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, most frequent first; equal counts go by code."""
    codes, counts = np.unique(grams, return_counts=True)
    return codes[np.argsort(-counts, kind="stable")[:size]]


def language_profiles(docs: DataFrame) -> dict[str, list[int]]:
    """Learn each language's profile from all texts that carry a label in ``lang``.

    Rows without text or label are passed over. The result has at most
    ``PROFILE_SIZE`` numbers for each label.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pa.compute.equal(batch["lang"], lang))
                for part in slices(texts):
                    codes, counts = np.unique(ngrams("\n".join(part)), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(lang, len(codes)), pa.array(codes.astype("i8")), pa.array(counts.astype("i8"))],
                        ["lang", "gram", "n"],
                    )

    send_few_rows(docs)
    labelled = docs.select("lang", "text").where("lang is not null and text is not null")
    counted = labelled.mapInArrow(count, "lang string, gram long, n long")
    totals = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("place", place).where(F.col("place") <= PROFILE_SIZE)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "place").select("lang", "gram").toLocalIterator():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def language(text: Column, profiles: dict[str, list[int]]) -> Column:
    """A struct of ``lang`` and ``score`` for a text.

    The score is 1 for a document whose n-grams stand in the profile's own
    order and 0 for one that shares none with it. Texts that are NULL or
    have no letter get ``und`` and 0, as does every text when there are no
    profiles. Of equally near languages the first by name wins.
    """
    names = sorted(profiles)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = np.unique(np.array([g for name in names for g in profiles[name]], "u8"))
        places = np.full((len(names), len(known) + 1), -1)
        for k, name in enumerate(names):
            places[k, np.searchsorted(known, np.array(profiles[name], "u8"))] = np.arange(len(profiles[name]))

        def nearest(text: str | None) -> tuple[str, float]:
            grams = ranked(ngrams(text or ""), DOCUMENT_SIZE)
            if not len(grams) or not names:
                return UNDETERMINED, 0.0
            at = np.searchsorted(known, grams)
            at[known[np.minimum(at, len(known) - 1)] != grams] = len(known)
            there = places[:, at]
            away = np.where(there < 0, PROFILE_SIZE, np.abs(there - np.arange(len(grams)))).sum(axis=1)
            best = int(away.argmin())
            return names[best], 1 - float(away[best]) / (PROFILE_SIZE * len(grams))

        for texts in batches:
            found = [nearest(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["lang", "score"],
            )

    return predict(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by checksum of their id, that training leaves out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every document from profiles learned on three quarters of them.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, one row
    for each input row; repeated rows get the same answer.
    """
    profiles = language_profiles(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
