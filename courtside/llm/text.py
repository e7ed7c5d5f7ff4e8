"""Text expressions and small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Separators between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\f\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


#: Most rows sent to Python at once; Spark's own default suits short rows.
BATCH_ROWS = 1_000


def send_few_rows(df: DataFrame) -> None:
    """Have the session send whole texts to Python in small batches, which bounds the memory of both sides."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(setting)) <= BATCH_ROWS:
        df.sparkSession.conf.set(setting, str(BATCH_ROWS))


def whole_text(text: str = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(text), F.lit(""))


def words(text: Column) -> Column:
    """Words between runs of white space, as an array; empty for a text without words."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_PATTERN))


def utf8_bytes(text: Column) -> Column:
    return F.octet_length(text).cast("long")


def slices(texts: pa.Array, characters: int = 500_000) -> Iterator[list[str]]:
    """Successive texts in lists of about so many characters, to bound what a task unpacks at once; NULL is empty."""
    part, held = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        held += len(part[-1])
        if held >= characters:
            yield part
            part, held = [], 0
    if part:
        yield part
    pa.default_memory_pool().release_unused()


def pieces(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for steps that unpack a batch into Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()
