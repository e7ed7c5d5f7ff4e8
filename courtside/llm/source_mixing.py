"""Mix sources to target weights through a domain, language and source tree.

The token budget goes down the tree by weight. A node can take at most what
its documents hold, times the epochs allowed; what it cannot take goes to
its siblings, and only what they cannot take either goes to the parents'
siblings. Each leaf then reads whole epochs of its documents, and in the last
one the first documents of a seeded order, until its budget is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.text import whole_text, words
from courtside.session import ensure_checkpoint_dir

LEVELS = ("domain", "lang", "source")

#: Up to so many leaves, of about 100 bytes each, the plan is sent to all executors.
BROADCAST_LEAVES = 100_000

#: The order of an epoch has 63 bits; its upper bits place a document in one of 4096 ranges.
RANGE_SHIFT = 51


def source_family(source: str = "source") -> Column:
    """The domain of a numbered source: its name without the number."""
    return F.regexp_replace(source, "[0-9]+$", "")


def _labelled(docs: DataFrame) -> DataFrame:
    """Documents with each level as text; NULL is a label of its own, the empty text."""
    domain = F.col("domain") if "domain" in docs.columns else source_family()
    own = {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}
    return docs.withColumn("_path", F.struct(*[F.coalesce(own[c].cast("string"), F.lit("")).alias(c) for c in LEVELS]))


def _weight(weights: dict[tuple[str, ...], float], depth: int) -> Column:
    """The target weight of a node among its siblings; 1 where none is given."""
    weight = F.lit(1.0)
    for path, value in weights.items():
        if len(path) == depth:
            here = F.lit(True)
            for level, name in zip(LEVELS, path):
                here = here & (F.col(level) == name)
            weight = F.when(here, F.lit(float(value))).otherwise(weight)
    return weight


def leaf_budgets(leaves: DataFrame, budget: Column, weights: dict[tuple[str, ...], float], max_epochs: int) -> DataFrame:
    """Add each leaf's ``budget`` to a table of levels and ``tokens``.

    Among siblings in order of supply per weight, the common share per
    weight is the largest that the rest of the budget allows once the
    siblings before have given all they have.
    """
    leaves = leaves.where("tokens > 0").withColumn("supply", F.col("tokens") * F.lit(float(max_epochs)))
    shares = leaves.groupBy().agg(budget.cast("double").alias("budget"))
    for depth in range(1, len(LEVELS) + 1):
        above, here = list(LEVELS[: depth - 1]), list(LEVELS[:depth])
        nodes = leaves.groupBy(*here).agg(F.sum("supply").alias("supply")).withColumn("weight", _weight(weights, depth))
        nodes = nodes.join(shares, above) if above else nodes.join(shares, F.lit(True))
        order = Window.partitionBy(*above).orderBy(F.try_divide("supply", "weight").asc_nulls_last(), here[-1])
        before = F.coalesce(F.sum("supply").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("share", F.try_divide(F.col("budget") - before, rest))
        level = F.max("share").over(Window.partitionBy(*above))
        shares = nodes.select(*here, F.greatest(F.lit(0.0), F.least("supply", F.col("weight") * level)).alias("budget"))
    return leaves.drop("supply").join(shares, list(LEVELS))


def _order(seed: int, epoch: Column, doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("int"), doc_id), 1)


def mixing_plan(
    counted: DataFrame, budget: Column, weights: dict[tuple[str, ...], float], max_epochs: int, seed: int
) -> DataFrame:
    """Per leaf: whole ``epochs`` to read and the last place (``cut``) to read of the epoch after them.

    ``counted`` holds the levels, ``doc_id`` and ``n_tokens``; ``budget`` is
    an aggregate over leaves, such as ``F.sum("tokens")`` or a literal.
    """
    leaves = counted.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    plan = leaf_budgets(leaves, budget, weights, max_epochs)
    plan = plan.withColumn("epochs", F.floor(F.col("budget") / F.col("tokens"))).withColumn(
        "rest", F.col("budget") - F.col("epochs") * F.col("tokens")
    )
    plan = plan.select(*LEVELS, "tokens", "budget", "epochs", "rest").checkpoint()

    placed = counted.join(plan.select(*LEVELS, "epochs", "rest"), list(LEVELS))
    placed = placed.withColumn("place", _order(seed, F.col("epochs"), F.col("doc_id")))
    placed = placed.withColumn("range", F.shiftright("place", RANGE_SHIFT))
    # The range in which a leaf's budget ends comes from totals; only its rows are put in order.
    totals = placed.groupBy(*LEVELS, "rest", "range").agg(F.sum("n_tokens").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy(*LEVELS).orderBy("range"))
    ends = totals.withColumn("so_far", so_far).where("so_far > rest")
    ends = ends.groupBy(*LEVELS).agg(F.min(F.struct("range", (F.col("so_far") - F.col("n")).alias("before"))).alias("end"))
    ends = ends.select(*LEVELS, "end.range", "end.before")
    last = placed.join(ends, [*LEVELS, "range"])
    used = F.col("before") + F.sum("n_tokens").over(Window.partitionBy(*LEVELS).orderBy("place"))
    last = last.withColumn("used", used).where("used <= rest").groupBy(*LEVELS).agg(F.max("place").alias("cut"))
    start = F.shiftleft(F.col("range").cast("long"), RANGE_SHIFT) - 1
    cuts = ends.join(last, list(LEVELS), "left").select(*LEVELS, F.coalesce("cut", start).alias("cut"))
    return plan.join(cuts, list(LEVELS), "left").select(
        *LEVELS, "tokens", "budget", "epochs", F.coalesce("cut", F.lit(-1)).alias("cut")
    )


def with_copies(
    docs: DataFrame,
    weights: dict[tuple[str, ...], float] | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 17,
    name: str = "copies",
) -> DataFrame:
    """Documents with the number of times that training reads each.

    ``weights`` gives targets by path, as in ``{("news",): 2, ("news", "en"):
    3}``; siblings without one weigh 1. ``budget_share`` is the token budget
    as a share of all tokens. Tokens are counted as words. Documents without
    words are read 0 times. All other columns are kept, ``name`` is replaced
    if present; repeated rows share their place and are read alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labelled = _labelled(docs)
    n_tokens = F.size(words(whole_text())).cast("long").alias("n_tokens")
    counted = labelled.select("_path.*", "doc_id", n_tokens).where("n_tokens > 0").checkpoint()
    plan = mixing_plan(counted, F.sum("tokens") * budget_share, weights or {}, max_epochs, seed)
    plan = plan.select(F.struct(*LEVELS).alias("_path"), F.struct("epochs", "cut").alias("_plan"))
    # The plan has a row for each leaf; texts stay where they are unless there are very many.
    small = plan.count() <= BROADCAST_LEAVES
    placed = labelled.join(F.broadcast(plan) if small else plan, "_path", "left")
    extra = _order(seed, F.col("_plan.epochs"), F.col("doc_id")) <= F.col("_plan.cut")
    copies = F.col("_plan.epochs") + F.when(extra, 1).otherwise(0)
    readable = F.btrim(whole_text(), F.lit(" \t\n\x0b\f\r")) != ""
    return placed.withColumn(name, F.when(readable, F.coalesce(copies, F.lit(0))).otherwise(0).cast("int")).drop("_path", "_plan")


def mix_sources(docs: DataFrame) -> DataFrame:
    """Mix the corpus so that languages, and sources within each, weigh alike.

    Returns ``doc_id``, ``lang``, ``source`` and ``copies`` for every document.
    """
    return with_copies(docs).select("doc_id", "lang", "source", "copies")
