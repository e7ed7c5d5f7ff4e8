"""Byte-level byte-pair encoding and decoding with Spark's own functions.

A text is split into words, and each word's bytes are joined step by step: of
all neighbouring pieces, the pair that the vocabulary ranks first becomes one
piece, until no pair is known. A fold over arrays does this for a word.

Most of a corpus is made of a limited number of words. Those found most often
are encoded once and looked up; only the others are encoded where they stand.
"""

from __future__ import annotations

import base64
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.text import whole_text
from courtside.session import work_folder

#: Splits texts into words. ``(?U)`` lets ``\\s`` mean all white space, not only ASCII.
WORD_PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Words that are encoded once, at about 100 bytes each in every task. Others give the same ids, only more slowly.
KNOWN_WORDS = 400_000

#: Parts of a lookup table.
BUCKETS = 1 << 17

#: Stands for the rank of an unknown pair, after all others.
UNKNOWN = (1 << 31) - 1


def named(value: Column, body: Callable[[Column], Column]) -> Column:
    """The body over a value that is worked out once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def lookup_table(entries: DataFrame) -> Column:
    """A table of ``key`` and ``value`` as one value: a list of small maps, filed by the keys' hashes."""
    filed = entries.select(F.pmod(F.hash("key"), F.lit(BUCKETS)).cast("long").alias("bucket"), F.struct("key", "value").alias("entry"))
    empty = entries.sparkSession.range(BUCKETS).select(F.col("id").alias("bucket"), F.lit(None).cast(filed.schema["entry"].dataType).alias("entry"))
    maps = filed.unionByName(empty).groupBy("bucket").agg(F.map_from_entries(F.collect_list("entry")).alias("entries"))
    return maps.agg(F.transform(F.sort_array(F.collect_list(F.struct("bucket", F.map_entries("entries").alias("e")))), lambda x: F.map_from_entries(x["e"])).alias("table")).scalar()


def look_up(table: Column, key: Column) -> Column:
    return F.get(table, F.pmod(F.hash(key), F.lit(BUCKETS)))[key]


def vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Pieces (``key``, binary) and their ranks (``value``) from a file of base64 pieces and numbers."""
    with open(path, "rb") as lines:
        entries = [line.split() for line in lines if line.strip()]
    keys, ranks = pa.array([base64.b64decode(piece) for piece, _ in entries], pa.binary()), pa.array([int(rank) for _, rank in entries], pa.int32())
    return spark.createDataFrame(pa.table({"key": keys, "value": ranks}))


def word_ids(word: Column, ranks: Column) -> Column:
    """The ids of one word, given as bytes.

    ``cuts`` holds where pieces start, from 1, and the end of the word;
    ``pairs`` the rank of each piece joined with the next, and in the lower
    half of the number the pair's place, so that the least one is the pair to
    join. A step takes out the cut within it and ranks the pairs beside it anew.
    """
    size = F.octet_length(word)

    def rank(start: Column, end: Column) -> Column:
        return named(F.substring(word, start, end - start), lambda piece: look_up(ranks, piece))

    def pair(cuts: Column, i: Column) -> Column:
        known = F.when(i + 2 < F.size(cuts), rank(F.get(cuts, i), F.get(cuts, i + 2)))
        return F.shiftleft(F.coalesce(known, F.lit(UNKNOWN)).cast("long"), 32) + i

    def join(state: Column, at: Column) -> Column:
        def ranked(cuts: Column) -> Column:
            # Later pairs move one place to the front.
            moved = lambda i: F.when(i > at, F.get(state["pairs"], i + 1) - 1)
            pairs = F.transform(cuts, lambda _, i: moved(i).when(i < at - 1, F.get(state["pairs"], i)).otherwise(pair(cuts, i)))
            return F.struct(cuts.alias("cuts"), pairs.alias("pairs"))

        return named(F.filter(state["cuts"], lambda _, i: i != at + 1), ranked)

    def step(state: Column, _: Column) -> Column:
        place = lambda best: best.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
        join_best = lambda best: F.when(best < F.lit(UNKNOWN << 32), named(place(best), lambda at: join(state, at))).otherwise(state)
        return named(F.array_min(state["pairs"]), join_best)

    cuts = F.sequence(F.lit(1), size + 1)
    start = named(cuts, lambda cuts: F.struct(cuts.alias("cuts"), F.transform(cuts, lambda _, i: pair(cuts, i)).alias("pairs")))
    joined = F.aggregate(F.sequence(F.lit(1), size), start, step, lambda state: state["cuts"])
    return named(joined, lambda cuts: F.transform(F.slice(cuts, F.lit(1), F.size(cuts) - 1), lambda cut, i: rank(cut, F.get(cuts, i + 1))))


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))


def frequent_words(docs: DataFrame, ranks: DataFrame) -> DataFrame:
    """The corpus's most frequent words (``key``) with their ids (``value``), from a written table."""
    spark = docs.sparkSession
    counts = docs.select(F.explode(split_words(whole_text())).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    frequent = counts.orderBy(F.desc("n"), "key").limit(KNOWN_WORDS).select("key")
    dealt = frequent.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "key").withColumn("ranks", lookup_table(ranks))
    path = work_folder(spark, "frequent-words")
    ids = named(F.col("ranks"), lambda ranks: word_ids(F.col("key").cast("binary"), ranks))
    dealt.select("key", ids.alias("value")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every whole text; NULL and empty texts have none.

    ``path`` is a vocabulary file that ranks every single byte. Other columns
    are ignored. The time for one word grows with the square of its length.
    """
    ranks = vocabulary(docs.sparkSession, path)
    tables = docs.select("doc_id", split_words(whole_text()).alias("words")).withColumns(
        {"ranks": lookup_table(ranks), "known": lookup_table(frequent_words(docs, ranks))}
    )

    def encode(ranks: Column) -> Column:
        own = lambda word: named(word.cast("binary"), lambda word: word_ids(word, ranks))
        return named(F.col("known"), lambda known: F.transform("words", lambda word: F.coalesce(look_up(known, word), own(word))))

    # Each table is named once, so that Spark keeps it in the expression and never copies it into rows.
    return tables.select("doc_id", F.flatten(named(F.col("ranks"), encode)).alias("ids"))


def decode(ids: Column, pieces: Column) -> Column:
    """The text of token ids: their pieces put together, with ``pieces`` in the order of ids."""
    return F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), "")


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encode every whole text, decode its ids, and return counts and digests.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by spaces) and ``decoded_sha256`` (of the decoded bytes).
    """
    by_id = F.sort_array(F.collect_list(F.struct("value", F.col("key").cast("string").alias("piece"))))
    pieces = vocabulary(docs.sparkSession, path).agg(by_id["piece"].alias("pieces")).scalar()
    encoded = encode_documents(docs, path).withColumn("pieces", pieces)
    decoded = named(F.col("pieces"), lambda pieces: decode(F.col("ids"), pieces))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded, 256).alias("decoded_sha256"),
    )
