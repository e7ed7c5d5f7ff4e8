"""The table of distinct chunks: right ids in place, with each chunk asked for once."""

from __future__ import annotations

from courtside.llm.chunk_table import ChunkTable


class Counted(dict):
    asked = 0

    def get(self, key, default=None):
        self.asked += 1
        return super().get(key, default)

    def __getitem__(self, key):
        self.asked += 1
        return super().__getitem__(key)

    def __contains__(self, key):
        self.asked += 1
        return super().__contains__(key)


def test_known_and_new_chunks_are_asked_for_once():
    segmented = []

    def segment(chunks):
        segmented.extend(chunks)
        return [list(chunk.encode()) for chunk in chunks]

    table = ChunkTable(segment, lambda data: data == 32)
    table.known = Counted()
    assert [x.tolist() for x in table.ids(["a bé", "", "a c"])] == [list("a bé".encode()), [], list(b"a c")]
    assert [x.tolist() for x in table.ids(["d bé c a"])] == [list("d bé c a".encode())]
    assert sorted(segmented) == sorted(["a", " bé", " c", "d", " a"])
    assert table.known.asked == 3 + 4
