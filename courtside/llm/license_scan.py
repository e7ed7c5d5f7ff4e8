"""Find licence notices in documents by an exact set-similarity join.

A document matches a notice when a passage of it, ``SPREAD`` times as long as
the notice, holds at least ``THRESHOLD`` of the notice's distinct words, in any
order and across line breaks. Words are ordered by how many documents hold
them. A document that misses all of a notice's rarest words cannot reach the
threshold, so only documents that hold one of them are compared; one with too
few of the notice's words, or whose shared rare word stands too late to leave
enough words after it, is dropped before its passages are read.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.license_templates import NOTICES, PHRASES
from courtside.llm.text import whole_text

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Least share of a notice's distinct words that a passage must hold.
THRESHOLD = 0.92

#: Words in a passage for each word of the notice, so that others may stand between them.
SPREAD = 2


def _spaced(text: Column) -> Column:
    """Lower-case words with one space before each and one at the end; one space if there are none."""
    joined = F.btrim(F.regexp_replace(F.lower(text), SEPARATORS, " "))
    return F.when(joined == "", F.lit(" ")).otherwise(F.concat(F.lit(" "), joined, F.lit(" ")))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _word_set(spaced: Column) -> Column:
    return F.array_distinct(F.split(F.btrim(spaced), " "))


def phrase_places(spaced: str, phrase: str) -> Column:
    """A struct of the phrase's ``n`` places and the words before its ``first`` and ``last``; NULL if it has none."""
    before = F.split(F.col(spaced), f" {phrase}(?= )", -1)
    length = len(phrase.split())
    upto_last = F.array_join(F.slice(before, F.lit(1), F.size(before) - 1), "")
    places = F.struct(
        (F.size(before) - 1).cast("long").alias("n"),
        _spaces(before[0]).cast("long").alias("first"),
        (_spaces(upto_last) + (F.size(before) - 2) * length).cast("long").alias("last"),
    )
    return F.when(F.contains(F.col(spaced), F.lit(f" {phrase} ")), places)


def most_together(places: str, needed: str, reach: str) -> Column:
    """The most distinct words among ``reach`` successive ones of a text; 0 where fewer than ``needed`` stand so close.

    ``places`` lists the words that count, as structs of ``at`` and ``word``
    in the order of the text.
    """
    p, least, length = F.col(places), F.col(needed), F.col(reach)

    def from_here(x: Column, i: Column) -> Column:
        near = F.filter(F.slice(p, i + 1, length), lambda y: y["at"] < x["at"] + length)
        close = F.get(p, i + least - 1)["at"] < x["at"] + length
        return F.when(close, F.size(F.array_distinct(F.transform(near, lambda y: y["word"])))).otherwise(0)

    return F.array_max(F.transform(p, from_here))


def notice_matches(texts: DataFrame, notices: list[tuple[str, str]], threshold: float = THRESHOLD) -> DataFrame:
    """Per document with a match: its ``found`` labels and the best ``score``.

    ``texts`` has ``doc_id`` and ``text``. The score is the share of the
    notice's distinct words in the passage.
    """
    listed = [(label, [w for w in re.split(SEPARATORS, notice.lower()) if w]) for label, notice in notices]
    sets = [(label, sorted(set(words)), SPREAD * len(words)) for label, words in listed]
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for _, held, _ in sets for w in held})])
    documents = texts.select("doc_id", _spaced(F.col("text")).alias("spaced"))
    documents = documents.select("doc_id", "spaced", _word_set(F.col("spaced")).alias("words"))
    counts = documents.select(F.explode(F.array_intersect("words", vocabulary)).alias("word")).groupBy("word").count()
    often = {row["word"]: row["count"] for row in counts.collect()}  # at most one row for each word of the notices
    order = lambda w: (often.get(w, 0), w)
    place = {w: i for i, w in enumerate(sorted({w for _, held, _ in sets for w in held}, key=order))}

    rare, rows = set(), []
    for label, held, reach in sets:
        held.sort(key=order)
        needed = math.ceil(threshold * len(held) - 1e-9)
        for i, word in enumerate(held[: len(held) - needed + 1]):
            rare.add(word)
            rows.append(
                F.struct(
                    F.lit(word).alias("word"),
                    F.lit(label).alias("label"),
                    F.array(*[F.lit(w) for w in held]).alias("notice"),
                    F.lit(needed).alias("needed"),
                    F.lit(reach).alias("reach"),
                    F.lit(i).alias("i"),
                )
            )
    # As many rows as the notices have rare words: a constant of this module or the caller's.
    rare_words = texts.sparkSession.range(1).select(F.inline(F.array(*rows)))
    known = F.array(*[F.lit(w) for w in sorted(place, key=place.get)])

    held = documents.where(F.arrays_overlap("words", F.array(*[F.lit(w) for w in sorted(rare)])))
    # Of a document only the notices' words matter, rarest first.
    held = held.select("doc_id", "spaced", F.array_intersect(known, F.col("words")).alias("own"))
    pairs = held.select("*", F.posexplode("own").alias("j", "word")).join(F.broadcast(rare_words), "word")
    left = F.least(F.size("notice") - F.col("i"), F.size("own") - F.col("j"))
    pairs = pairs.where((F.size("own") >= F.col("needed")) & (left + F.least("i", "j") >= F.col("needed")))
    pairs = pairs.where(F.size(F.array_intersect("own", "notice")) >= F.col("needed"))
    placed = F.transform(F.split(F.btrim("spaced"), " "), lambda w, at: F.struct(at.alias("at"), w.alias("word")))
    places = F.filter(placed, lambda x: F.array_contains("notice", x["word"]))
    passages = pairs.select("doc_id", "label", "notice", "needed", "reach", places.alias("places"))
    passages = passages.withColumn("shared", most_together("places", "needed", "reach"))
    # A filter on the count would make Spark work it out twice.
    enough = F.col("shared") >= F.col("needed")
    matches = passages.groupBy("doc_id").agg(
        F.collect_set(F.when(enough, F.col("label"))).alias("found"),
        F.max(F.when(enough, F.col("shared") / F.size("notice"))).alias("score"),
    )
    return matches.where("score is not null")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Label every document with the licences that its text names.

    Returns ``doc_id``, ``n_words``; ``n_base``, ``first_word`` and
    ``last_word`` (how many places hold one of the fixed phrases, and where
    the first and last start, in words from 0); ``base_labels`` (of those
    phrases), ``labels`` (those and the notices found) and ``score`` (1 with
    a phrase, else the best notice's share of words, else 0). NULL and empty
    texts have no words and no labels. Rows without ``doc_id`` get labels from
    phrases only; repeated rows get equal answers.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    scanned = texts.select("doc_id", _spaced(F.col("text")).alias("spaced"))
    places = [phrase_places("spaced", phrase).alias(f"p{i}") for i, phrase in enumerate(PHRASES.values())]
    scanned = scanned.select("doc_id", (_spaces(F.col("spaced")) - 1).cast("long").alias("n_words"), *places)
    found = F.array_compact(F.array(*[f"p{i}" for i in range(len(PHRASES))]))
    labels = F.array_compact(F.array(*[F.when(F.col(f"p{i}").isNotNull(), label) for i, label in enumerate(PHRASES)]))
    base = scanned.select(
        "doc_id",
        "n_words",
        F.aggregate(found, F.lit(0).cast("long"), lambda a, x: a + x["n"]).alias("n_base"),
        F.array_min(F.transform(found, lambda x: x["first"])).alias("first_word"),
        F.array_max(F.transform(found, lambda x: x["last"])).alias("last_word"),
        labels.alias("base"),
    )
    both = F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))
    return base.join(notice_matches(texts, NOTICES), "doc_id", "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.sort_array("base"), ",").alias("base_labels"),
        F.array_join(F.sort_array(both), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"),
    )
