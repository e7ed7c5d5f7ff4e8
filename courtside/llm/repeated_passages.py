"""Remove passages that stand earlier in the corpus, to the byte.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts
earlier: in a document with a smaller id, or further up in the same one.

Sorting all suffixes would need several bytes for each byte of text. Instead
each window of ``LENGTH`` bytes is filed under the least hash of the short
strings in it. Neighbouring windows mostly share that hash, so they form runs,
and about one entry for 35 bytes is sorted. Equal windows have equal hashes and so
always meet. A run whose whole text was seen before goes at once; for the first
copy of a run whose hash comes up again, the windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.run_hashes import RunHashes
from courtside.llm.text import SPACE, pieces, send_few_rows, whole_text
from courtside.session import ensure_checkpoint_dir, work_folder

LENGTH = 100

#: Length of the short strings whose least hash files a window.
SEED = 32

#: Most windows in a run, which bounds the text of periodic runs.
RUN = 256

#: Runs of one hash that a task compares at once; larger groups are split by window.
BLOCK = 20_000

#: A hash gives up its lowest bits to its place when the least of several is sought.
PLACE = np.uint64((1 << 24) - 1)

#: Bytes of text that are hashed at once.
SLICE = 100_000


def _least(hashes: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    covered = 1
    while covered * 2 <= width:
        hashes, covered = np.minimum(hashes[:-covered], hashes[covered:]), covered * 2
    return np.minimum(hashes[: len(hashes) - width + covered], hashes[width - covered :]) if width > covered else hashes


def runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same least hash.

    Returns their text's number, start and count of windows; that hash and
    the hash of the run's text; and whether a run has the hash in two places,
    without which no window can come again inside it.
    """
    data = np.frombuffer(b"".join(texts), "u1")
    if len(data) < LENGTH:
        return tuple(np.zeros(0, kind) for kind in ("i8", "i8", "i8", "u8", "u8", "?"))
    hashes = RunHashes(data)
    seeds = hashes.every(SEED)
    least = _least((seeds & ~PLACE) | (np.arange(len(seeds), dtype="u8") & PLACE), LENGTH - SEED + 1)
    at = np.arange(len(least), dtype="u8")
    at += (least - at) & PLACE
    key = seeds[at]
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), sizes)
    inside = np.flatnonzero(owner[: len(key)] == owner[LENGTH - 1 :])
    held, text = key[inside], owner[inside]
    change = np.flatnonzero(np.concatenate(([True], (held[1:] != held[:-1]) | (text[1:] != text[:-1]))))[: len(inside)]
    lengths = np.diff(np.append(change, len(inside)))
    # Cut long runs into equal parts; windows of one hash may stand in any number of runs.
    parts = -(-lengths // RUN)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(change, parts) + part * RUN
    n = np.minimum(np.repeat(change + lengths, parts) - first, RUN)
    start = inside[first]
    again = at[inside[first]] != at[inside[first + n - 1]]
    return text[first], start - begins[text[first]], n, held[first], hashes.between(start, start + n + LENGTH - 1), again


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[list, list[bytes]]]:
    """Rows of a batch as (ids, texts), of about SLICE bytes each."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch["doc_id"], batch["text"]):
        ids.append(doc_id.as_py())
        texts.append(text.as_py().encode())
        size += len(texts[-1])
        if size > SLICE:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run's hashes and place."""
    for batch in batches:
        for ids, texts in _slices(batch):
            text, start, n, key, content, again = runs(texts)
            columns = [key.view("i8"), content.view("i8"), np.array(ids, "i8")[text] if len(text) else start, start.astype("i4"), n.astype("i4"), again]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "content", "doc_id", "start", "n", "again"])


def repeated_runs(texts: DataFrame, folder: str) -> DataFrame:
    """Runs that repeat something or may do so, listed by document as ``marks``.

    ``parts`` is 0 for a run whose whole text was seen before. For others it
    says among how many tasks the comparison of its windows is split. The
    runs found are kept in ``folder``.
    """
    filed = texts.mapInArrow(_filed, "key long, content long, doc_id long, start int, n int, again boolean")
    place = F.struct("doc_id", "start")
    order = Window.partitionBy("key").orderBy("content", "doc_id", "start")
    alone = ~F.col("again") & F.lag("key").over(order).isNull() & F.lead("key").over(order).isNull()
    first = F.first(place).over(Window.partitionBy("key", "content").orderBy("doc_id", "start"))
    found = filed.withColumn("alone", alone).withColumn("seen", first < place).where("not alone").drop("alone", "content")
    found.write.parquet(f"{folder}/runs")
    found = texts.sparkSession.read.parquet(f"{folder}/runs")
    # Of a hash with one text only, the first copy repeats nothing unless it repeats itself.
    several = found.where("not seen").groupBy("key").count().where("count > 1")
    found = found.join(several, "key", "left").where("seen or again or count is not null")
    parts = F.when(F.col("seen"), 0).otherwise(F.ceil(F.coalesce("count", F.lit(1)) / BLOCK)).cast("int")
    mark = F.struct("start", "n", "key", parts.alias("parts"))
    return found.groupBy("doc_id").agg(F.collect_list(mark).alias("marks"))


def _packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Texts compressed, since they travel more than once."""
    import zstandard

    compress = zstandard.ZstdCompressor(level=3).compress
    for texts in batches:
        yield pa.array((compress(text.as_py().encode()) for text in texts), pa.binary())


def _unpack(packed: pa.Scalar) -> bytes:
    import zstandard

    return zstandard.ZstdDecompressor().decompress(packed.as_py())


def _windows_to_compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each first run, once for each part of its group."""
    for batch in pieces(batches):
        rows = []
        for doc_id, text, marks in zip(*(batch[c] for c in ("doc_id", "text", "marks"))):
            data = _unpack(text)
            for m in marks.as_py():
                run = data[m["start"] : m["start"] + m["n"] + LENGTH - 1]
                rows += [(m["key"], part, m["parts"], doc_id.as_py(), m["start"], run) for part in range(m["parts"])]
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary())
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [()] * 6, kinds)]
        yield pa.RecordBatch.from_arrays(columns, ["key", "part", "parts", "doc_id", "start", "run"])


def _seen_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs in order of place, the windows whose text an earlier run of the group, or the run itself, has before."""
    group, seen, last = None, set(), None
    for batch in batches:
        found = []
        data = b"".join(batch["run"].to_pylist())
        hashes = RunHashes(np.frombuffer(data, "u1")).every(LENGTH)
        at = 0
        for key, part, parts, doc_id, start, size in zip(
            *(batch[c].to_pylist() for c in ("key", "part", "parts", "doc_id", "start")), pa.compute.binary_length(batch["run"]).to_pylist()
        ):
            if group != (key, part):
                group, seen, last = (key, part), set(), None
            again, last = last == (doc_id, start), (doc_id, start)  # a repeated row
            for i, window in enumerate([] if again else hashes[at : at + size - LENGTH + 1].tolist()):
                if window % parts == part:
                    place = (doc_id, start + i)
                    if window in seen:
                        found.append(place)
                    seen.add(window)
            at += size
        columns = [pa.array(c, kind) for c, kind in zip(zip(*found) if found else [()] * 2, (pa.int64(), pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "window"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text, with the number of bytes and runs removed."""
    for batch in pieces(batches):
        rows = []
        for doc_id, text, marks, windows in zip(*(batch[c] for c in ("doc_id", "text", "marks", "windows"))):
            data = np.frombuffer(_unpack(text), "u1")
            edges = np.zeros(len(data) + 1, "i8")
            for m in marks.as_py():
                if not m["parts"]:
                    edges[m["start"]] += 1
                    edges[m["start"] + m["n"] + LENGTH - 1] -= 1
            single = np.array(windows.as_py() or [], "i8")
            np.add.at(edges, single, 1)
            np.add.at(edges, single + LENGTH, -1)
            gone = np.cumsum(edges[:-1]) > 0
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
            rows.append((doc_id.as_py(), data[~gone].tobytes(), int(gone.sum()), spans))
        kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64())
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [()] * 4, kinds)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_removed", "n_spans"])


def shortened_texts(docs: DataFrame) -> DataFrame:
    """Documents that lose bytes: ``doc_id``, the ``kept`` bytes, ``n_removed`` and ``n_spans``.

    Rows without ``doc_id`` have no place in the order and are not compared.
    Repeated rows count as one document, which is not its own repetition.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    send_few_rows(docs)
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    folder = work_folder(spark, "repeated-passages")
    packed = texts.select("doc_id", F.arrow_udf(_packed, "binary")("text").alias("text"))
    packed.join(repeated_runs(texts, folder), "doc_id").write.parquet(f"{folder}/texts")
    held = spark.read.parquet(f"{folder}/texts")

    compared = held.mapInArrow(_windows_to_compare, "key long, part int, parts int, doc_id long, start int, run binary")
    compared = compared.repartition("key", "part").sortWithinPartitions("key", "part", "doc_id", "start")
    windows = compared.mapInArrow(_seen_windows, "doc_id long, window int").groupBy("doc_id").agg(F.collect_list("window").alias("windows"))
    shortened = held.join(windows, "doc_id", "left").mapInArrow(_without, "doc_id long, kept binary, n_removed long, n_spans long")
    return shortened.where("n_removed > 0").dropDuplicates(["doc_id"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with their repeated passages taken out of ``text``; all columns are kept.

    Characters that a cut leaves incomplete go too, as do documents of which
    nothing but white space remains. ``n_chars`` is brought up to date if
    there is such a column.
    """

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for kept in batches:
            yield pa.array((None if x is None else x.decode(errors="ignore") for x in kept.to_pylist()), pa.string())

    short = shortened_texts(docs).select(F.col("doc_id").alias("_id"), text_of("kept").alias("_short"))
    joined = docs.join(short, docs["doc_id"].cast("long") == F.col("_id"), "left")
    joined = joined.where(F.col("_short").isNull() | (F.btrim("_short", F.lit(SPACE)) != ""))
    shortened = joined.withColumn("text", F.coalesce("_short", "text")).drop("_id", "_short")
    return shortened.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else shortened


def passage_digests(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, those removed, the runs that they form, and a digest of what is left.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256``. A NULL text is empty.
    """
    text = whole_text()
    whole = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    short = shortened_texts(docs).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("short"))
    return whole.join(short, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("short", "whole").alias("kept_sha256"),
    )
