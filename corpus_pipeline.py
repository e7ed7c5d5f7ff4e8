"""From raw documents to training tokens, in stages that each write a table.

A stage takes the session, the documents that the stage before kept, and the
folder of the input tables. All but the last return documents with the same
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import language_id, near_duplicates, repeated_passages, sentencepiece_ids, source_mixing
from courtside.llm.queries import tokenizer_path
from courtside.llm.text import read_documents
from courtside.session import work_folder

#: Tokens to train on, as a share of those that reach the mixing stage.
BUDGET_SHARE = 0.9


def with_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the predicted language into ``lang``; documents without one leave.

    If no document has a label to learn from, all with a letter stay as they are.
    """
    profiles = language_id.language_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("lang", language_id.language(F.col("text"), profiles)["lang"])
    return found.where(F.col("lang") != language_id.UNDETERMINED)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages that an earlier document, or the same one, has already."""
    return repeated_passages.without_repeats(docs)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep each source's share of one epoch, with languages and sources weighing alike as far as they reach."""
    picked = source_mixing.with_copies(docs, budget_share=BUDGET_SHARE, max_epochs=1, name="_copies")
    return picked.where("_copies > 0").drop("_copies")


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, packed, and the text that they decode to."""
    both = sentencepiece_ids.round_trip(F.col("text"), tokenizer_path("piece_bpe_32k.model"))
    tokens = docs.select("doc_id", "lang", "source", both.alias("both"))
    return tokens.select("doc_id", "lang", "source", F.col("both.ids").alias("ids"), F.col("both.decoded").alias("text"))


STAGES = [
    ("language identification", with_known_language),
    ("near duplicates", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("source mixing", mixed_to_weights),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each reads what the one before wrote."""
    docs, root = read_documents(spark, folder), work_folder(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
