"""Document fingerprints that survive edits, after the I-Match method.

A fingerprint rests on a document's telling terms: those that are neither in
a large part of the corpus nor in almost none of it. The sorted distinct terms
are hashed once for each of many random subsets of that lexicon, so that a
changed word alters only the hashes of the subsets that hold it. The share of equal hashes tells how alike two documents are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.text import whole_text, words

#: Inverse document frequencies, ln(documents / documents with the term), between which terms are telling.
#: The upper end also bounds the lexicon: it has at most exp(IDF_HIGH) times the mean number of terms in a document.
IDF_LOW, IDF_HIGH = 3.5, 7.0

#: In documents with at most so many distinct terms all of them are telling.
FEW_TERMS = 32

#: With fewer terms in the band than this, all terms of a document are telling: its own rare ones tell it apart.
LEAST_TELLING = 8

#: Lists in the lookup table of the lexicon.
BUCKETS = 1 << 16

#: The lexicon is cut into SUBSETS random subsets that together hold all of it, then into as many that together
#: hold 1/8, and 1/64, which suit longer documents.
SPLIT, SIZES = 8, 3
SUBSETS = SPLIT * SPLIT

#: Stands for a subset of which a document has no term.
EMPTY = 0


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text."""
    return F.array_distinct(F.transform(words(F.lower(text)), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame) -> DataFrame:
    """The terms whose inverse document frequency lies within the band."""
    held = docs.select(F.explode(terms(whole_text())).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    idf = F.log(F.lit(float(max(1, docs.count()))) / F.col("n"))
    return held.where(idf.between(IDF_LOW, IDF_HIGH)).select("term")


def lookup_table(terms: DataFrame) -> Column:
    """All terms as one value: a list of ``BUCKETS`` lists, each with the terms of one remainder.

    Every task gets a copy, so that documents look up their terms where they
    stand. The band bounds its size, whatever the size of the corpus.
    """
    empty = terms.sparkSession.range(BUCKETS).select(F.col("id").alias("bucket"), F.lit(None).cast("long").alias("term"))
    filed = terms.select(F.pmod("term", F.lit(BUCKETS)).alias("bucket"), "term").unionByName(empty)
    buckets = filed.groupBy("bucket").agg(F.collect_list("term").alias("terms"))
    return buckets.agg(F.sort_array(F.collect_list(F.struct("bucket", "terms")))["terms"].alias("table")).scalar()


def telling_terms(found: Column, table: Column) -> Column:
    """The sorted terms of a document that the table holds; all of them if they are few, or if it holds hardly any."""
    known = lambda term: F.array_contains(F.get(table, F.pmod(term, F.lit(BUCKETS)).cast("int")), term)
    # A list of one, so that the terms are looked up once though the result is used twice.
    looked_up = F.transform(F.array(F.filter(found, known)), lambda held: F.when(F.size(held) < LEAST_TELLING, found).otherwise(held))
    return F.sort_array(F.when(F.size(found) <= FEW_TERMS, found).otherwise(looked_up[0]))


def signatures(telling: Column) -> Column:
    """One short hash for each subset of the lexicon, in one list for each size, over an array of sorted terms."""

    def bits(term: Column, shift: int, count: int) -> Column:
        return F.shiftrightunsigned(term, shift).bitwiseAND(F.lit(count - 1))

    def split(terms: Column, shift: int) -> Column:
        parts = F.sequence(F.lit(0), F.lit(SPLIT - 1))
        return F.transform(parts, lambda part: F.filter(terms, lambda term: bits(term, shift, SPLIT) == part))

    def digest(chosen: Column) -> Column:
        return F.when(F.size(chosen) == 0, EMPTY).otherwise(F.pmod(F.hash(chosen), F.lit(0xFFFF)) + 1)

    def sign(size: int) -> Column:
        held = F.filter(telling, lambda term: bits(term, 40, SPLIT**size) == 0) if size else telling
        # Splitting twice reads each term 16 times, not 64.
        subsets = F.flatten(F.transform(split(held, 6 * size), lambda part: split(part, 6 * size + 3)))
        return F.transform(subsets, digest)

    return F.array(*[sign(size) for size in range(SIZES)])


def likeness(a: str, b: str) -> Column:
    """Share of subsets with equal hashes among those in which either document has terms; 1 for equal lists.

    Counts the largest subsets of which a quarter hold no term of either
    document: where nearly all hold several, one changed term alters each.
    """

    def compare(pair: Column) -> Column:
        hashes = F.filter(F.arrays_zip(pair["a"].alias("a"), pair["b"].alias("b")), lambda x: (x["a"] != EMPTY) | (x["b"] != EMPTY))
        equal = F.filter(hashes, lambda x: x["a"] == x["b"])
        return F.struct(F.size(hashes).alias("held"), F.size(equal).alias("equal"))

    sizes = F.transform(F.arrays_zip(F.col(a).alias("a"), F.col(b).alias("b")), compare)
    fitting = F.filter(sizes, lambda x: x["held"] <= SUBSETS * 3 // 4)
    chosen = F.coalesce(F.get(fitting, F.lit(0)), F.element_at(sizes, -1))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(chosen["equal"] / F.greatest(chosen["held"], F.lit(1)))


def as_text(signature: str) -> Column:
    """All hashes as one string of four hexadecimal digits each."""
    return F.array_join(F.transform(F.flatten(signature), lambda x: F.lpad(F.lower(F.hex(x)), 4, "0")), "")


def in_ranges(docs: DataFrame) -> DataFrame:
    """Cut documents into ranges of descending ``doc_id``, each followed by a guest: the next range's first document.

    After the last range comes the first one's. A document and its successor
    then always share a range, so that texts move once and no task needs more
    than a range of them. Adds ``range`` and ``guest``.
    """
    n = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id").where("doc_id is not null").repartitionByRange(n, "doc_id")
    tops = ids.groupBy(F.spark_partition_id().alias("range")).agg(F.max("doc_id").alias("top"))
    tops = sorted((row["top"] for row in tops.collect()), reverse=True)  # one for each range
    bounds = F.array(*[F.lit(top) for top in tops]).cast("array<long>")
    own = F.greatest(F.size(F.filter(bounds, lambda top: top >= F.col("doc_id"))), F.lit(1)) - 1
    before = F.when(own == 0, max(0, len(tops) - 1)).otherwise(own - 1)
    here, there = (F.struct(r.alias("range"), F.lit(g).alias("guest")) for r, g in ((own, False), (before, True)))
    return docs.select("*", F.inline(F.when(F.array_contains(bounds, F.col("doc_id")), F.array(here, there)).otherwise(F.array(here))))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited form of it, and compare them.

    The edited form replaces the last half of the text's characters by as many
    from the start of the next document's, in descending order of ``doc_id``;
    the first follows the last. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``: the likeness of the document's
    fingerprint to the edited form's and to the next document's. NULL texts
    are empty; texts without words are alike. Rows without ``doc_id`` stand
    among those of the highest ids, repeated rows follow each other.
    """
    order = Window.partitionBy("range").orderBy("guest", F.desc_nulls_last("doc_id"), "row")
    placed = in_ranges(docs.select("doc_id", whole_text().alias("text")).withColumn("row", F.monotonically_increasing_id()))
    half = F.floor(F.length("text") / 2).cast("int")
    start = F.substring(F.col("text"), F.lit(1), F.length("text") - half)
    following = F.coalesce(F.lead("text").over(order), F.col("text"))
    edited = placed.withColumn("next", following).withColumn("edited", F.concat(start, F.substring(F.col("next"), F.lit(1), half)))

    key = ["range", "guest", "doc_id", "row", "n_chars", "edited_sha256"]
    found = edited.withColumn("n_chars", F.length("text").cast("long")).withColumn("edited_sha256", F.sha2("edited", 256))
    found = found.select(*key, F.array(terms(F.col("text")), terms(F.col("edited"))).alias("found"))
    # Only this one expression names the table, so that Spark evaluates it there and never copies it into rows.
    telling = F.transform("found", lambda own: telling_terms(own, F.col("table")))
    signed = found.withColumn("table", lookup_table(lexicon(docs))).select(*key, F.transform(telling, signatures).alias("signed"))
    signed = signed.select(*key, F.col("signed")[0].alias("a"), F.col("signed")[1].alias("b"))
    compared = signed.withColumn("c", F.coalesce(F.lead("a").over(order), F.col("a"))).where("not guest")
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text("a").alias("fingerprint"),
        as_text("b").alias("edited_fingerprint"),
        likeness("a", "b").alias("near_edited"),
        likeness("a", "c").alias("near_next"),
    )
