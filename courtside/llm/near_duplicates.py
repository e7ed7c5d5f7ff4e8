"""Near-duplicate groups by HyperMinHash, confirmed on full shingle sets.

Each document becomes the set of its five-word shingles. For each of many hash
functions a two-byte register keeps the least hash in compressed form: its
count of leading zeros and the bits after them. Registers are hashed in bands,
and documents that agree on a band are compared: first by an estimate from
their registers, corrected for registers that agree by chance, then, within
the groups that remain, by their full sets.

Equal sets are one node throughout. Groups are compared block by block, and a
comparison reports only enough links to connect what it found, so that neither
a large group nor its pairs ever stand in one task or table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.components import connected_components
from courtside.llm.run_hashes import mixed, word_hashes
from courtside.llm.text import pieces, send_few_rows, slices
from courtside.session import ensure_checkpoint_dir, work_folder

SHINGLE = 5

#: Documents are linked if 100 * shared shingles >= PERCENT * shingles of either.
PERCENT = 75

#: With 36 bands of 4 registers, a pair that shares three quarters of its shingles
#: agrees on no band once in a million cases.
BANDS, ROWS = 36, 4

#: Bits of a register after its leading-zero count.
MANTISSA = 10

#: Least estimated similarity to go on with: four standard errors below the threshold.
ESTIMATE = 0.60

#: Most documents on each side of a comparison.
BLOCK = 256

#: Characters of text that are hashed at once; what a Python worker holds, and keeps for later tasks, grows with them.
SLICE = 100_000


@cache
def _constants() -> tuple[np.ndarray, np.ndarray]:
    """Random odd factors of the words in a shingle, and of the hash functions."""
    random = np.random.default_rng(5)
    draw = lambda n: random.integers(0, 2**64, n, "u8")
    return draw(SHINGLE) | np.uint64(1), draw(BANDS * ROWS) | np.uint64(1)


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; A-Z counts as a-z.

    A text with fewer words than a shingle has all of them as its only one;
    a text without words has none.
    """
    factors, _ = _constants()
    encoded = [text.encode().lower() + b" " for text in texts]
    data = np.frombuffer(b"".join(encoded), "u1")
    ends = np.cumsum([len(x) for x in encoded])
    space = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    stops = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
    words = word_hashes(data, starts, stops)
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    n = max(0, len(words) - SHINGLE + 1)
    shingles = np.zeros(n, "u8")
    for i, factor in enumerate(factors):
        shingles += words[i : i + n] * factor
    shingles = mixed(shingles)
    first = 0
    for count in counts.tolist():
        if count >= SHINGLE:
            yield np.unique(shingles[first : first + count - SHINGLE + 1])
        elif count:
            yield mixed((words[first : first + count] * factors[:count]).sum(dtype="u8", keepdims=True) + np.uint64(count))
        else:
            yield shingles[:0]
        first += count


def registers(shingles: np.ndarray) -> np.ndarray:
    """The least hash of a set under each function, as leading zeros and the ``MANTISSA`` bits after the first one."""
    least = np.array([(shingles * factor).min() for factor in _constants()[1]], "u8")
    zeros = 63 - np.floor(np.log2(np.maximum(least, 1).astype("f8"))).astype("i8").clip(0, 63)
    after = (least << (zeros + 1).clip(0, 63).astype("u8")) >> np.uint64(64 - MANTISSA)
    return (np.minimum(zeros, 63) << MANTISSA | after.astype("i8")).astype("<u2")


def estimated(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of each row of ``a`` to each of ``b``, without agreements by chance.

    Unlike sets agree on a register if both leading-zero counts (k + 1 zeros
    half as often as k) and all mantissa bits do.
    """
    same = np.zeros((len(a), len(b)), "f4")
    for i in range(a.shape[1]):
        same += a[:, i, None] == b[None, :, i]
    chance = 2.0**-MANTISSA / 3
    return (same / a.shape[1] - chance) / (1 - chance)


def alike(sets: list[np.ndarray]) -> np.ndarray:
    """Which of the sets share enough of their shingles, from exact counts."""
    held, sizes = np.concatenate(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(held, return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]  # those of one set alone are shared by none
    shared = np.zeros((len(sets), len(sets)), "f4")
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        part = (column >= start) & (column < start + 4096)
        matrix = np.zeros((len(sets), 4096), "f4")
        matrix[owner[part], column[part] - start] = 1
        shared += matrix @ matrix.T
    return 100 * shared >= PERCENT * (sizes[:, None] + sizes - shared)


def spanning_links(linked: np.ndarray, side: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect the same nodes as the given matrix does.

    Where nodes stand on two sides, links within a side are taken as known, and
    only those across are returned, as few as it takes.
    """
    left, known = np.ones(len(linked), bool), bool(side.min() != side.max())
    for root in range(len(linked)):
        if left[root]:
            left[root], todo, reached = False, [root], []
            while todo or reached:
                if todo:
                    node = todo.pop()
                    found = np.flatnonzero(linked[node] & left & (side == side[node]))
                    left[found] = False
                    todo += found.tolist()
                    reached += [node] * known
                    yield from ((node, other) for other in found.tolist() if not known)
                elif len(found := np.flatnonzero(linked[reached[-1]] & left)):
                    left[found[0]] = False
                    todo.append(int(found[0]))
                    yield reached[-1], todo[0]
                else:
                    reached.pop()


def in_blocks(members: DataFrame) -> DataFrame:
    """The members (``group``, ``id``) that are not alone in their group, with the number of ``blocks`` to cut it into."""
    sized = members.select("group", "id", F.count(F.lit(1)).over(Window.partitionBy("group")).alias("n"))
    return sized.where("n > 1").select("group", "id", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))


def links_within(members: DataFrame, compare: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Link members (``id``, ``data``) of the same ``group`` that ``compare`` finds alike.

    ``members`` come from ``in_blocks``, which looks at ids alone, so that their data is shuffled only once.

    Groups are cut into blocks, and every two blocks of a group meet once. Blocks
    that meet report only what links them to each other, and nodes come in the
    order of their ids, so that groups with the same members report the same links.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cell = [], None

        def found() -> Iterator[pa.RecordBatch]:
            if len(held) > 1:
                linked, side = compare([data for _, _, data in held]), np.array([own for _, own, _ in held])
                links = [(held[i][0], held[j][0]) for i, j in spanning_links(linked, side)]
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])

        for batch in pieces(batches):
            columns = [batch[c].to_pylist() for c in ("group", "i", "j", "id", "own", "data")]
            for group, i, j, node, own, data in zip(*columns):
                if cell != (group, i, j):
                    yield from found()
                    held, cell = [], (group, i, j)
                held.append((node, own, data))
        yield from found()

    placed = members.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = placed.select("group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "own", "data")
    cells = cells.repartition("group", "i", "j").sortWithinPartitions("group", "i", "j", "id")
    return cells.mapInArrow(scan, "a long, b long")


def _signed(docs: DataFrame) -> DataFrame:
    """Per document: size and digest of its shingle set, and its registers (NULL for an empty set)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signs = [], [], []
            for s in (s for part in slices(batch["text"], SLICE) for s in shingle_sets(part)):
                sizes.append(len(s))
                keys.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                signs.append(registers(s).tobytes() if len(s) else None)
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signs, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key", "registers"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, key binary, registers binary"
    )


def _with_sets(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the shingle sets of the documents that stand for nodes."""

    @F.arrow_udf("binary")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((s.tobytes() for part in slices(texts, SLICE) for s in shingle_sets(part)), pa.binary())

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(nodes, "id").dropDuplicates(["id"])
    return texts.select("group", "id", "blocks", sets("text").alias("data"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near copies that each document belongs to.

    Returns ``doc_id``, ``n_shingles`` (size of its shingle set),
    ``component_id`` (smallest id that links lead to, its own included) and
    ``kept`` (whether that is its own id). Documents without words, NULL texts
    among them, have no shingles and no links. Repeated rows count as one
    document; rows without ``doc_id`` join a group if another row has one, and
    are never kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    send_few_rows(docs)
    signed = _signed(docs).checkpoint()
    nodes = signed.where("key is not null and doc_id is not null")
    nodes = nodes.groupBy("key", "registers").agg(F.min("doc_id").alias("id")).checkpoint()

    band = lambda i: F.xxhash64(F.lit(i), F.substring(F.col("registers"), 2 * ROWS * i + 1, 2 * ROWS))
    banded = nodes.select("id", F.explode(F.array(*[band(i) for i in range(BANDS)])).alias("group"))
    candidates = in_blocks(banded).join(nodes.select("id", F.col("registers").alias("data")), "id")
    width = BANDS * ROWS

    def similar(data: list[bytes]) -> np.ndarray:
        held = np.frombuffer(b"".join(data), "<u2").reshape(-1, width)
        return estimated(held, held) >= ESTIMATE

    groups = connected_components(links_within(candidates, similar)).withColumnRenamed("component", "group")
    texts = _with_sets(in_blocks(groups), docs)
    links = links_within(texts, lambda data: alike([np.frombuffer(x, "u8") for x in data]))
    found = connected_components(links)

    classes = nodes.join(found, "id", "left").select("key", F.coalesce("component", "id").alias("component"))
    own = F.coalesce("component", "doc_id")
    return signed.join(classes, "key", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce(F.col("doc_id") == own, F.lit(False)).alias("kept")
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents that stand for their groups of near copies, one row each, with all columns.

    Of a group the document with the smallest id stays. Rows without an id, or
    whose id other texts have too, are told apart by their texts and stand
    behind all others.
    """
    number = "_".join(["number", *docs.columns])  # longer than any column's name
    digest = F.xxhash64("text")
    texts = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(digest).alias("low"), F.max(digest).alias("high"))
    # Written, so that Spark knows how small this table is and leaves the texts where they are.
    path = work_folder(docs.sparkSession, "shared-ids")
    texts.where("low != high").select(F.col("doc_id").alias(number)).write.mode("overwrite").parquet(path)
    shared = docs.sparkSession.read.schema(f"`{number}` {dict(docs.dtypes)['doc_id']}").parquet(path)
    own = F.when(F.col(number).isNull(), docs["doc_id"].cast("long"))
    by_text = F.shiftrightunsigned(F.xxhash64(docs["doc_id"], docs["text"]), 2).bitwiseOR(F.lit(1 << 62))
    numbered = docs.join(shared, docs["doc_id"] == F.col(number), "left").select(*[docs[c] for c in docs.columns], F.coalesce(own, by_text).alias(number))
    kept = near_duplicates(numbered.select(F.col(number).alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias(number))
    return numbered.join(kept, number, "left_semi").dropDuplicates([number]).select(docs.columns)
