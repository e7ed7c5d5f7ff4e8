"""Encode texts to SentencePiece ids and decode them again.

In many SentencePiece models no piece continues past a white-space marker:
markers stand only at the front of a piece. A text then falls into marked
words (a run of markers and the characters up to the next one) whose
segmentations do not depend on each other. Each worker keeps a table of the
distinct marked words that it has met, segments each of them once, and joins
their ids by position. The result equals segmenting the text as a whole.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.chunk_table import ChunkTable
from courtside.llm.text import send_few_rows, slices

MARK = "▁"


@cache
def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _check(model: bytes) -> None:
    """Refuse a model whose words cannot be segmented one by one."""
    processor = _processor(model)
    probe = " ﬁ  a "
    if processor.normalize(probe) != MARK + probe.replace(" ", MARK):
        raise ValueError("the model rewrites text before it segments it; words cannot be segmented one by one")
    if any(MARK in processor.id_to_piece(i).lstrip(MARK) for i in range(len(processor))):
        raise ValueError("the model has pieces that continue past a white-space marker")


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Marked words start at a space that follows anything else."""
    space = data == 32
    space[1:] &= ~space[:-1]
    return space


@cache
def _table(model: bytes) -> ChunkTable:
    """The table of this Python worker; later tasks on the worker go on with it."""
    processor = _processor(model)
    mark = [processor.piece_to_id(MARK)]

    def segment(words: list[str]) -> list[list[int]]:
        # The processor puts a marker before what it is given, except before nothing.
        found = processor.encode([word[1:] for word in words], num_threads=1)
        return [ids if word != " " else mark for word, ids in zip(words, found)]

    return ChunkTable(segment, _word_starts)


def _texts_to_ids(model: bytes, texts: pa.Array) -> Iterator[np.ndarray]:
    """Ids of each text between the begin and end ids."""
    processor = _processor(model)
    begin, end = [processor.bos_id()], [processor.eos_id()]
    for part in slices(texts):
        # The processor reads a written marker as a space, and starts every text but the empty one with a marker.
        for ids in _table(model).ids([text and " " + text.replace(MARK, " ") for text in part]):
            yield np.concatenate((begin, ids, end)).astype("<u4")


def _model(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        model = f.read()
    _check(model)
    return model


def encoded(text: Column, model_file: str) -> Column:
    """Ids of the text, begin and end ids included, as packed little-endian unsigned 32-bit integers.

    NULL counts as the empty text. The model file is read here and travels
    with the job, so executors need no copy of it.
    """
    model = _model(model_file)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((ids.tobytes() for ids in _texts_to_ids(model, texts)), pa.binary())

    return encode(text)


def decoded(ids: Column, model_file: str) -> Column:
    """The text of packed ids; begin and end ids leave nothing. NULL stays NULL."""
    model = _model(model_file)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = _processor(model)
        for packed in batches:
            values = (x.as_py() for x in packed)
            yield pa.array((None if x is None else processor.decode(array("I", x).tolist()) for x in values), pa.string())

    return decode(ids)


def round_trip(text: Column, model_file: str) -> Column:
    """A struct of the text's packed ``ids`` and the text ``decoded`` from them, made in one pass."""
    model = _model(model_file)

    @F.arrow_udf("ids binary, decoded string")
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = _processor(model).decode
        for texts in batches:
            both = [(ids.tobytes(), decode(ids.tolist())) for ids in _texts_to_ids(model, texts)]
            columns = [pa.array((x[i] for x in both), kind) for i, kind in enumerate((pa.binary(), pa.string()))]
            yield pa.StructArray.from_arrays(columns, ["ids", "decoded"])

    return convert(text)


def _count(ids: str) -> Column:
    return (F.octet_length(ids) / 4).cast("long").alias("n_tokens")


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document: ``doc_id``, ``ids`` (packed, with begin and end ids) and ``n_tokens``.

    A NULL or empty text has the two end ids alone. Repeated rows and rows
    without ``doc_id`` are encoded like any other; an empty table gives an
    empty result.
    """
    send_few_rows(docs)
    tokens = docs.select("doc_id", encoded(F.col("text"), model_file).alias("ids"))
    return tokens.select("doc_id", "ids", _count("ids"))


def token_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode every document; return token counts and digests of ids and decoded text."""
    send_few_rows(docs)
    both = docs.select("doc_id", round_trip(F.col("text"), model_file).alias("both")).select("doc_id", "both.*")
    return both.select(
        "doc_id", _count("ids"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
