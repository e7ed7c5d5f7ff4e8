"""Show how quality filters overlap, and what their order changes.

Whichever filter runs first gets the credit for a document that several would
remove. The audit applies five filters in every order and tells for each step
what it removes, what earlier steps had removed already, and how much good and
toxic text goes with it.

Copies are found with radix tries: documents are dealt out by ranges of their
texts' starts, and each task inserts its whole texts into a compressed trie
whose ends hold the smallest id. What then travels is one mask of failed
filters for each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.text import UPPER, pieces, send_few_rows, utf8_bytes, whole_text
from courtside.session import work_folder

#: The filters in the order of their bits: few words, repeated words, capitals, signs, copies.
FILTERS = "ABCDE"
SIGNS = b"#$%&*|"

#: Characters of a text by which ranges are told apart; where more texts start alike, a hash of the text goes on.
PREFIX = 32

#: Bytes of text that one trie is meant to hold.
TRIE_BYTES = 32 << 20


class Trie:
    """A radix trie over byte strings; ``least`` holds the smallest id of a string that ends there."""

    __slots__ = ("edges", "least")

    def __init__(self) -> None:
        self.edges: dict[int, tuple[bytes, Trie]] = {}
        self.least: int | None = None

    def insert(self, text: bytes, doc_id: int | None) -> Trie:
        """Add a string with its id and return the node at its end; a missing id is larger than any."""
        node, at = self, 0
        while at < len(text):
            label, child = node.edges.get(text[at], (b"", None))
            if child is None:
                child, shared = Trie(), len(text) - at
                node.edges[text[at]] = (text[at:], child)
            elif text.startswith(label, at):
                shared = len(label)
            else:
                shared = common_length(label, text[at : at + len(label)])
                fork = Trie()
                fork.edges[label[shared]] = (label[shared:], child)
                node.edges[text[at]] = (label[:shared], fork)
                child = fork
            node, at = child, at + shared
        if doc_id is not None and (node.least is None or doc_id < node.least):
            node.least = doc_id
        return node


def common_length(a: bytes, b: bytes) -> int:
    """Length of the common start of two byte strings, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def own_failures(text: bytes, characters: int) -> int:
    """The mask of the filters that look at one text alone."""
    words = text.split()  # bytes are split at ASCII white space only
    capitals = len(text) - len(text.translate(None, UPPER.encode()))
    failed = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * characters, any(sign in text for sign in SIGNS))
    return sum(bit << i for i, bit in enumerate(failed))


#: What a trie tells of each document; ``copy_key`` is set where the same text may also stand in a neighbouring range.
MASKS = "doc_id long, part string, failed int, copy_key binary"


def trie_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert all texts of one range into a trie, then tell for each document which filters it fails."""
    trie, found, key = Trie(), [], None
    # Rows are sorted by key: only the texts of the first key and of the last one can go on in another range.
    first: dict[Trie, bytes] = {}
    last = first
    for batch in pieces(batches):
        texts = batch["text"]
        columns = (batch["start"], batch["hash"], batch["doc_id"], batch["part"], pc.utf8_length(texts), texts.cast(pa.binary()))
        for start, hashed, doc_id, part, characters, text in zip(*(x.to_pylist() for x in columns)):
            if found and key != (start, hashed):
                last = {}
            key, end = (start, hashed), trie.insert(text, doc_id)
            last[end] = text
            found.append((end, doc_id, part, own_failures(text, characters)))
    copy_keys = {end: sha256(text).digest() for end, text in (first | last).items()}
    for rows in (found[i : i + 10_000] for i in range(0, len(found), 10_000)):
        copies = [end.least is not None and (doc_id is None or doc_id > end.least) for end, doc_id, _, _ in rows]
        yield pa.record_batch(
            {
                "doc_id": pa.array([row[1] for row in rows], pa.int64()),
                "part": pa.array([row[2] for row in rows], pa.string()),
                "failed": pa.array([row[3] | copy << 4 for row, copy in zip(rows, copies)], pa.int32()),
                "copy_key": pa.array([None if copy else copy_keys.get(row[0]) for row, copy in zip(rows, copies)], pa.binary()),
            }
        )


def filter_masks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language) and the mask of ``failed`` filters of every document.

    Ranges are cut by the texts' starts, by a hash where many start alike, and
    by id where many are equal, so that no range outgrows a task.
    """
    send_few_rows(docs)
    spark = docs.sparkSession
    size = docs.agg(F.sum(utf8_bytes(F.col("text")))).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // TRIE_BYTES + 1)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), whole_text().alias("text"))
    keyed = texts.withColumns({"start": F.substring("text", 1, PREFIX), "hash": F.xxhash64("text")})
    dealt = keyed.repartitionByRange(ranges, "start", "hash", "doc_id").sortWithinPartitions("start", "hash")
    path = work_folder(spark, "filter-audit")
    dealt.mapInArrow(trie_masks, MASKS).write.mode("overwrite").parquet(path)
    masks = spark.read.schema(MASKS).parquet(path)
    ends = masks.where("copy_key is not null")
    least = ends.groupBy("copy_key").agg(F.min("doc_id").alias("least"))
    copy = F.col("least").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("least")))
    settled = ends.join(least, "copy_key").withColumn("failed", F.col("failed").bitwiseOR(F.when(copy, 16).otherwise(0)))
    return masks.where("copy_key is null").unionByName(settled.select(masks.columns)).drop("copy_key")


def all_orders() -> list[tuple[str, int, str, int, int]]:
    """For each order and step: the order, the step from 1, its filter, the filter's bit and the mask of those before."""
    steps = []
    for order in map("".join, permutations(FILTERS)):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            steps.append((order, step, name, bit, before))
            before |= bit
    return steps


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, for each language.

    A document fails a filter with under 200 words (A), with under half as many
    different words as words (B), with over 3 % capitals A to Z (C), with any
    of the signs ``#$%&*|`` (D), or as a copy of a document with a smaller id,
    removed or not (E). ``labels`` (``doc_id``, ``quality``, ``toxic``) says
    which documents are good or toxic; documents without a label are neither.

    Returns ``part``, ``filter_order``, ``step`` and, as long: ``kept`` after
    the step, ``removed`` by it, ``redundant`` (failing its filter but removed
    before), ``unique_fails`` (failing its filter only), ``good_lost`` and
    ``toxic_lost`` of those removed, and ``shapley``, what the filter removes
    summed over all orders. A NULL text is empty, a NULL language is the part
    with the empty name, a NULL id is larger than all others. Without
    documents there are no rows.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    masks = filter_masks(docs).join(known, "doc_id", "left").groupBy("part", "failed")
    masks = masks.agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    steps = docs.sparkSession.createDataFrame(all_orders(), "filter_order string, step int, filter string, bit int, before int")
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    caught = F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    audit = masks.join(F.broadcast(steps), F.lit(True)).groupBy("part", "filter_order", "step", "filter").agg(
        total(~fails & ~caught).alias("kept"),
        total(fails & ~caught).alias("removed"),
        total(fails & caught).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"),
        total(fails & ~caught, "good").alias("good_lost"),
        total(fails & ~caught, "toxic").alias("toxic_lost"),
    )
    return audit.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
