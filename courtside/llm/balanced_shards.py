"""Shard a corpus evenly while keeping equal texts together.

Documents with the same text form a group. Large groups, and small ones in
packs, are put into shards by size, the largest first, each into the shard that
it fills best. Only what no shard can hold whole is cut, and then into as few
pieces as the room allows. Documents without copies fill the shards to equal
numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.text import whole_text
from courtside.session import ensure_checkpoint_dir

#: Documents of a shard are put in order range by range; so many ranges hold linked documents, and as many others.
RANGES = 4096

#: Small groups travel in so many packs. A group is large from 1 / LARGE of a shard on.
PACKS, LARGE = 4096, 16


def _by_shard(values: list[int], shard: str = "shard") -> Column:
    """The entry of a short list for a shard."""
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), F.col(shard) + 1)


def _counts(df: DataFrame, n_shards: int, column: str = "shard") -> list[int]:
    found = {row[0]: row[1] for row in df.groupBy(column).count().collect()}  # one row for each shard
    return [found.get(i, 0) for i in range(n_shards)]


def pieces(sizes: dict[int, int], room: list[int]) -> list[tuple[int, int, int, int]]:
    """Fit packs into shards: which rows of a pack, from a first up to a last number, go to which shard.

    A pack stays whole while any shard has room for it. Each cut fills a shard,
    so there are fewer cuts than shards.
    """
    room, found = list(room), []
    for pack, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        start = 0
        while start < size:
            left = size - start
            fitting = [i for i, free in enumerate(room) if free >= left]
            large = size * LARGE >= max(room)
            # Large packs go where they fit best, small ones where most room is, which spreads them.
            shard = min(fitting, key=lambda i: room[i]) if fitting and large else max(range(len(room)), key=lambda i: room[i])
            taken = min(left, room[shard])
            found.append((pack, start, start + taken - 1, shard))
            room[shard] -= taken
            start += taken
    return found


def _numbered(df: DataFrame, key: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 by ``range`` and ``order``, without sorting all of a key in one task."""
    totals = df.groupBy(key, "range").count()
    before = F.sum("count").over(Window.partitionBy(key).orderBy("range")) - F.col("count")
    within = F.row_number().over(Window.partitionBy(key, "range").orderBy("order", "place", "doc_id"))
    starts = totals.select(key, "range", before.alias("before"))
    numbered = df.withColumn("within", within).join(starts, [key, "range"])
    return numbered.withColumn("slot", F.col("before") + F.col("within") - 1).drop("before", "within", "range", "order")


def gathered(linked: DataFrame, quota: list[int]) -> DataFrame:
    """Give documents with copies (``group``, its ``copies``, and ``place``) a ``shard``, each group in as few as possible."""
    large = F.col("copies") * LARGE >= max(quota)
    linked = linked.withColumn("pack", F.when(large, F.col("group.a")).otherwise(F.pmod("group.a", F.lit(PACKS))))
    # Rows of a group follow each other in its pack; those of a large one are in random order.
    linked = linked.withColumn("order", F.when(large, F.col("place")).otherwise(F.col("group.b")))
    # At most PACKS rows, and LARGE for each shard.
    sizes = {row["pack"]: row["count"] for row in linked.groupBy("pack").count().collect()}
    found = pieces(sizes, quota)
    cut = sorted({pack for pack, first, _, _ in found if first})
    schema = "pack long, first long, last long, to int"
    table = F.broadcast(linked.sparkSession.createDataFrame(found, schema))
    is_cut = F.col("pack").isin(cut) if cut else F.lit(False)
    numbered = _numbered(linked.where(is_cut).withColumn("range", F.pmod("order", F.lit(RANGES))), "pack")
    whole = linked.where(~is_cut).drop("order").withColumn("slot", F.lit(0).cast("long"))
    rows = numbered.unionByName(whole).join(table, "pack").where(F.col("slot").between(F.col("first"), F.col("last")))
    return rows.withColumn("shard", F.col("to")).drop("pack", "slot", "first", "last", "to")


def shard_documents(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """Put every row into one of ``n_shards`` shards whose row counts differ by one at most.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, plus 1),
    ``text_crc32``, ``law`` (``rows``), ``shard``, ``slot`` (the row's place
    in its shard, from 0 without gaps) and ``grown_shard`` (NULL: this law
    does not fix where rows go when shards are added). NULL and empty texts
    are equal to each other and stay together like any others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = whole_text()
    nodes = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")).alias("group"),
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)).alias("place"),
    )
    nodes = nodes.withColumn("shard", F.pmod(F.shiftright("place", 20), F.lit(n_shards)).cast("int")).checkpoint()
    shared = nodes.groupBy("group").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    nodes = nodes.join(shared, "group", "left").checkpoint()
    total = nodes.count()
    quota = [total // n_shards + (i < total % n_shards) for i in range(n_shards)]
    placed = gathered(nodes.where("copies is not null"), quota).unionByName(nodes.where("copies is null"))
    # Documents with copies come first; they never pass the quota.
    range_ = F.pmod("place", F.lit(RANGES)) + F.when(F.col("copies").isNull(), RANGES).otherwise(0)
    placed = _numbered(placed.withColumn("range", range_).withColumn("order", F.col("place")), "shard").checkpoint()

    # Rows beyond a shard's quota take the free slots of the others in turn.
    held = _counts(placed, n_shards)
    over, free, beyond = [], [], 0
    for shard, (n, most) in enumerate(zip(held, quota)):
        over.append(beyond - most)
        beyond += max(0, n - most)
        free += [(shard, n, most - n)] if n < most else []
    turn = F.col("slot") + _by_shard(over)
    seat, start = F.struct("shard", "slot"), 0
    for shard, first, n in free:
        here = (turn >= start) & (turn < start + n)
        seat = F.when(here, F.struct(F.lit(shard).alias("shard"), (turn - start + first).alias("slot"))).otherwise(seat)
        start += n
    seat = F.when(F.col("slot") >= _by_shard(quota), seat).otherwise(F.struct("shard", "slot"))
    return placed.withColumn("seat", seat).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.col("seat.shard").alias("shard"),
        F.col("seat.slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
