"""Tokenise texts through a table of their distinct chunks.

Many tokenisers never join characters across certain places, such as before a
space that follows a word. A text may be cut there: the ids of the chunks, put
one after another, are the ids of the text. The table segments each distinct
chunk once and puts ids back by position with array operations.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

#: Most characters that a table may usually hold between two calls, each chunk counting 30 besides its own.
TABLE_SIZE = 6_000_000


class ChunkTable:
    """``segment`` gives the ids of each chunk of a list, as numbers or packed in four bytes each; ``cuts`` says where chunks start.

    ``cuts`` takes the UTF-8 bytes of several texts and returns, for each
    byte, whether a chunk may start there; a text's first byte always does.
    """

    def __init__(
        self, segment: Callable[[list[str]], Iterable[Sequence[int] | bytes]], cuts: Callable[[np.ndarray], np.ndarray], limit: int = TABLE_SIZE
    ) -> None:
        self.segment, self.cuts, self.limit = segment, cuts, limit
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _packed(self, chunks: list[str]) -> list[bytes]:
        """The packed ids of different chunks."""
        if self.size > self.limit:
            self.known.clear()
            self.size = 0
        packed = list(map(self.known.get, chunks))
        places = [i for i, ids in enumerate(packed) if ids is None]
        new = [chunks[i] for i in places]
        for i, chunk, ids in zip(places, new, self.segment(new) if new else [], strict=True):
            packed[i] = self.known[chunk] = ids if isinstance(ids, bytes) else array("I", ids).tobytes()
            self.size += len(chunk) + 30
        return packed

    def ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        encoded = [text.encode() for text in texts]
        ends = np.cumsum([len(x) for x in encoded])
        data = b"".join(encoded)
        cut = self.cuts(np.frombuffer(data, "u1"))
        cut[np.concatenate(([0], ends))[:-1][np.diff(ends, prepend=0) > 0]] = True
        starts = np.flatnonzero(cut)
        offsets = np.append(starts, len(data)).astype("<i4")
        chunks = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        packed = self._packed(chunks.dictionary.to_numpy(zero_copy_only=False).tolist())
        which = chunks.indices.to_numpy()

        # Copy each chunk's ids to its place: from where they stand in the table, for as many as there are.
        table, lengths = np.frombuffer(b"".join(packed), "<u4"), np.fromiter(map(len, packed), "i8", len(packed)) // 4
        counts = lengths[which]
        upto = np.concatenate(([0], np.cumsum(counts)))
        shift = (np.cumsum(lengths) - lengths)[which] - upto[:-1]
        ids = table[np.repeat(shift, counts) + np.arange(upto[-1])]
        bounds = upto[np.searchsorted(starts, ends)]
        for start, end in zip(np.concatenate(([0], bounds[:-1])), bounds):
            yield ids[start:end]
