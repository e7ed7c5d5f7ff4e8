"""Quality rules whose thresholds follow each language and source.

A fixed cutoff that suits English prose drops clean German, and one that
suits news drops forums. Here every measure of a document is compared with
what is usual for its own language and source: quantile sketches, merged
from all tasks, give the middle half of the group's values, and a document
fails when a measure lies far outside it. Most documents repeat nothing, so
repetition is held against the group's most repetitive documents instead. Only
a few general rules are fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.text import SPACE, whole_text, words
from courtside.session import ensure_checkpoint_dir

#: Fixed rules: fewest words, and largest percentage of words in repeated three-word windows.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: How far outside the middle half a measure may lie, in widths of that half,
#: and the least width, which keeps groups of nearly equal documents from failing each other.
REACH = 6.0
MEASURES = {"word_length": 0.5, "symbol_share": 0.01}

#: Repetition may lie so far above what all but a twentieth of the group's documents stay below. The margin is just
#: over a third, which a short text reaches with one repeated line of three.
REPETITION = ("line_share", "repeat_share")
TOP, MARGIN = 0.95, 0.35

#: Sketch size: ranks are right to about 0.4 %.
SKETCH_SIZE = 800


def with_repeated_words(df: DataFrame, listed: str, name: str) -> DataFrame:
    """Add how many words of an array column stand in three-word windows that the array holds twice or more.

    Windows are sorted by their hash, so that equal ones are neighbours; the
    steps are columns of their own because each is used several times.
    """
    w, h, s, p = (F.col(c) for c in (listed, "_hashes", "_windows", "_starts"))
    starts = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
    df = df.withColumn("_hashes", F.transform(starts, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))))
    numbered = F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))
    df = df.withColumn("_windows", F.when(F.size(F.array_distinct(h)) < F.size(h), F.sort_array(numbered)))
    equal = lambda x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
    twice = F.filter(s, lambda x, i: equal(x, i - 1) | equal(x, i + 1))
    df = df.withColumn("_starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
    # A window adds the words up to the next such window, three at most.
    gained = F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3))))
    total = F.coalesce(F.aggregate(gained, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0))
    return df.withColumn(name, total).drop("_hashes", "_windows", "_starts")


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of each whole text beside ``doc_id``, ``lang`` and ``source``; a NULL text has no words."""
    text = whole_text()
    df = docs.select("doc_id", "lang", "source", text.alias("_text"), words(text).alias("_words"))
    df = with_repeated_words(df, "_words", "n_repeat_words")
    lines = F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    df = df.withColumn("_lines", lines)
    return df.select(
        "doc_id",
        "lang",
        "source",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").alias("n_lines"),
        "n_repeat_words",
    )


def _shares() -> dict[str, Column]:
    """The measures that are compared within a group, per word, character or line."""
    return {
        "word_length": F.try_divide("word_chars", "n_words"),
        "symbol_share": F.try_divide("n_symbols", "word_chars"),
        "line_share": F.try_divide("n_dup_lines", "n_lines"),
        "repeat_share": F.try_divide("n_repeat_words", "n_words"),
    }


def fences(measured: DataFrame) -> DataFrame:
    """Per language and source: the lowest and highest usual value of each measure."""
    sketches = measured.groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(share, F.lit(SKETCH_SIZE)).alias(name) for name, share in _shares().items()]
    )
    ranks = {name: (0.25, 0.75) for name in MEASURES} | {name: (TOP,) for name in REPETITION}
    usual = [F.kll_sketch_get_quantile_double(name, F.array(*map(F.lit, at))).alias(name) for name, at in ranks.items()]
    found = sketches.select("lang", "source", *usual)
    bounds = []
    for name, least in MEASURES.items():
        low, high = F.col(name)[0], F.col(name)[1]
        reach = REACH * F.greatest(high - low, F.lit(least))
        bounds += [(low - reach).alias(f"{name}_low"), (high + reach).alias(f"{name}_high")]
    for name in REPETITION:
        bounds += [F.lit(0.0).alias(f"{name}_low"), (F.col(name)[0] + MARGIN).alias(f"{name}_high")]
    return found.select("lang", "source", *bounds)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (a fixed rule
    fails) and ``kept`` (no rule fails), one row for each input row.
    Documents without language or source form groups of their own. Only
    documents that pass the fixed rules shape a group's thresholds.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    few = F.col("n_words") < MIN_WORDS
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    # The texts are measured once; the checkpoint holds a few numbers for each.
    measured = text_measures(docs).withColumn("base_failed", few | repeats).checkpoint()
    usual = fences(measured.where(~F.col("base_failed")))
    same_group = [measured[c].eqNullSafe(usual[c]) for c in ("lang", "source")]
    inside = [share.between(F.col(f"{name}_low"), F.col(f"{name}_high")) for name, share in _shares().items()]
    kept = ~F.col("base_failed")
    for rule in inside:
        kept = kept & F.coalesce(rule, F.lit(True))
    return measured.join(usual, same_group[0] & same_group[1], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept")
    )
