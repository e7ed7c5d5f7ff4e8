"""Token files that readers can open at any document.

A file holds one independent Zstandard frame for each document, with its token
ids, and one more with the documents' own ids. A skippable frame
at the end lists every frame's sizes and checksum, in the layout of the
Zstandard seekable format, so a reader finds, decompresses and verifies only
the documents that it wants. Files follow each other in order of ``doc_id``.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.chunk_table import ChunkTable
from courtside.llm.text import send_few_rows, slices
from courtside.session import work_folder

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80

#: Stands for a NULL ``doc_id`` inside a file.
NO_ID = -(2**63)

END_ID = 0


def _open(path: str, write: bool = False):
    filesystem, inner = pa.fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pa.fs.LocalFileSystem(), path)
    if write:
        filesystem.create_dir(os.path.dirname(inner), recursive=True)
        return filesystem.open_output_stream(inner)
    return filesystem.open_input_file(inner)


def _checksum(data: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenWriter:
    """Writes one file: a frame for each document, then their ids and the seek table."""

    def __init__(self, path: str, id_bytes: int = 4) -> None:
        import zstandard

        self.file, self.compress = _open(path, write=True), zstandard.ZstdCompressor(level=1).compress
        self.id_bytes, self.doc_ids = id_bytes, []
        self.entries: list[tuple[int, int, int]] = []

    def write(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self._frame(ids.astype(f"<u{self.id_bytes}").tobytes())

    def _frame(self, data: bytes) -> None:
        frame = self.compress(data)
        self.file.write(frame)
        self.entries.append((len(frame), len(data), _checksum(data)))

    def close(self) -> None:
        self._frame(np.array([self.id_bytes, *self.doc_ids], "<i8").tobytes())
        table = b"".join(struct.pack("<III", *entry) for entry in self.entries)
        footer = struct.pack("<IBI", len(self.entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.file.close()


class TokenReader:
    """Reads single documents of a file written by ``TokenWriter``."""

    def __init__(self, path: str) -> None:
        import zstandard

        self.file, self.decompress = _open(path), zstandard.ZstdDecompressor().decompress
        size = self.file.size()
        n, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table at its end")
        table = np.frombuffer(self.file.read_at(12 * n, size - 9 - 12 * n), "<u4").reshape(n, 3)
        self.entries, self.starts = table, np.cumsum(table[:, 0], dtype="i8") - table[:, 0]
        self.id_bytes, *self.doc_ids = np.frombuffer(self._frame(n - 1), "<i8").tolist()

    def _frame(self, i: int) -> bytes:
        size, length, checksum = map(int, self.entries[i])
        data = self.decompress(self.file.read_at(size, int(self.starts[i])), max_output_size=length) if length else b""
        if _checksum(data) != checksum:
            raise ValueError(f"frame {i} is damaged")
        return data

    def ids(self, i: int) -> np.ndarray:
        """Token ids of the file's ``i``-th document."""
        return np.frombuffer(self._frame(i), f"<u{self.id_bytes}").astype("<u4")

    def close(self) -> None:
        self.file.close()


def _chunk_starts(data: np.ndarray) -> np.ndarray:
    """A chunk starts at a space after a character that surely isn't white space: visible ASCII, or a letter's bytes."""
    cut = data == 32
    before = data[:-1]
    solid = (before > 32) & (before < 127)
    # Two-byte characters from U+00C0 and three-byte ones from U+4000 hold no white space.
    solid[1:] |= (before[1:] >= 0x80) & (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
    solid[2:] |= (before[2:] >= 0x80) & (before[:-2] >= 0xE4) & (before[:-2] <= 0xEF)
    cut[1:] &= solid
    return cut


#: Characters that a worker's table may hold, each chunk counting 30 besides its own: about 400 MB.
TABLE_SIZE = 80_000_000

#: New chunks are put together into texts of about so many bytes, which cost far less to encode.
JOINED_BYTES = 20_000


def encode_joined(encode: Callable[[list[str]], list[list[int]]], token_bytes: np.ndarray, chunks: list[str]) -> list[bytes]:
    """The packed ids of each chunk, encoded within long texts of chunks that could follow each other.

    Where a chunk may start, no token crosses, so that the tokens' lengths in
    bytes tell which chunk each belongs to.
    """
    encoded = [chunk.encode() for chunk in chunks]
    ends = np.cumsum([len(x) for x in encoded])
    starts, data = ends - [len(x) for x in encoded], b"".join(encoded)
    apart = ~_chunk_starts(np.frombuffer(data, "u1"))[starts] | (np.diff(starts // JOINED_BYTES, prepend=-1) > 0)
    firsts = np.flatnonzero(apart)
    bounds = [*starts[firsts].tolist(), len(data)]
    ids = np.concatenate([np.array(x, "<u4") for x in encode([data[a:b].decode() for a, b in zip(bounds, bounds[1:])])])
    upto, packed = (4 * np.searchsorted(np.cumsum(token_bytes[ids]), ends, "right")).tolist(), ids.tobytes()
    return [packed[a:b] for a, b in zip([0, *upto], upto)]


@cache
def _table(tokenizer: str) -> tuple[ChunkTable, int]:
    """This worker's table for a byte-level tokenizer, and the bytes that one of its ids needs."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    encode = lambda texts: [x.ids for x in model.encode_batch_fast(texts, add_special_tokens=False)]
    # A byte-level vocabulary writes each byte as one character.
    token_bytes = np.array([len(model.id_to_token(i)) for i in range(model.get_vocab_size())])
    table = ChunkTable(lambda chunks: encode_joined(encode, token_bytes, chunks), _chunk_starts, TABLE_SIZE)
    return table, 2 if model.get_vocab_size() <= 1 << 16 else 4


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str) -> DataFrame:
    """Encode whole texts and write them in order of ``doc_id``; return one row for each file.

    Each document's ids end with ``END_ID``. NULL and empty texts have that
    id alone; documents without ``doc_id`` come first. The tokenizer must be
    a byte-level one that splits before spaces. A task that runs twice
    writes two files, of which only the finished attempt's is listed.
    """
    send_few_rows(docs)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, id_bytes = _table(tokenizer)
        path, writer, total = f"{folder}/{uuid.uuid4().hex}.tokens", None, 0
        for batch in batches:
            ids = (x for part in slices(batch["text"]) for x in table.ids(part))
            for doc_id, own in zip(batch["doc_id"].to_pylist(), ids, strict=True):
                writer = writer or TokenWriter(path, id_bytes)
                writer.write(doc_id, np.append(own, END_ID))
                total += len(own) + 1
        if writer:
            writer.close()
            row = {"path": path, "first_doc": writer.doc_ids[0], "n_docs": len(writer.doc_ids), "n_ids": total}
            yield pa.RecordBatch.from_pylist([row])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(write, "path string, first_doc long, n_docs long, n_ids long")
    files.write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            reader, start, found = TokenReader(row["path"]), row["start"], []
            for i, doc_id in enumerate(reader.doc_ids):
                ids = reader.ids(i)
                found.append((None if doc_id == NO_ID else doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                start += len(ids)
            reader.close()
            columns = [pa.array(x, pa.int64()) for x in zip(*found)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row for each file, so the running total over all of them is small.
    before = F.sum("n_ids").over(Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the corpus to token files in the shared work folder and read every document back."""
    folder = work_folder(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, tokenizer_file, folder))
