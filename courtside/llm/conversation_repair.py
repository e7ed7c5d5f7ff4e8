"""Repair conversations so that user and assistant take turns, with the fewest and mildest edits.

A repaired conversation is empty, or starts with at most one system turn and
then alternates between user and assistant, who speaks last. Each turn is kept
(K), given to the other speaker (R) or deleted (D), and empty turns may be
inserted (I). Costs of these edits add up; among the cheapest repairs, the one
whose letters come first in the alphabet is taken.

A first pass over a conversation's turns, from the last to the first, finds
the cost of the best repair from each place on and the edits that attain it.
These lead from place to place like arcs. Places are then ranked by the least
letters that follow them: by one letter, by two, four and so on, each ranking
joining two of the one before through pointers that reach twice as far. The
pointers give the least path.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.text import SPACE, pieces, send_few_rows

#: Faults of a turn; the first that applies counts.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)

#: What has been said so far: nothing, or who spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: Who speaks when a turn is inserted or given to another speaker, by who spoke last.
NEXT = (USER, USER, ASSISTANT, USER)
#: Pairs of who spoke last and who may follow with a turn of their own.
FOLLOWS = {(START, SYSTEM), *enumerate(NEXT)}

#: Edits in alphabetical order, their costs, and the cost of leaving a truncated turn in.
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
COSTS = (2, 5, 0, 1)
LEFT_TRUNCATED = 5

#: Turns whose places are ranked together.
SLICE = 4096

REPAIRED = "conv_id long, place long, turn long, role string, text string, edit string, fault int, role_before string"
REPORTS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def cheapest_edits(speakers: bytes, faults: bytes) -> np.ndarray:
    """For each place before a turn (or after the last), and who spoke last: a bit for each edit of a cheapest repair."""
    best = np.zeros((len(faults) + 1, 4), "u1")
    far = 1 << 60
    costs = [0, far, far, 0]  # an empty conversation is whole, and one that the assistant ends
    for at in range(len(faults), -1, -1):
        options = [[far] * 4 for _ in range(4)]
        if at < len(faults):
            may_stay, extra = faults[at] < BLANK, LEFT_TRUNCATED * (faults[at] == TRUNCATED)
            for state in range(4):
                options[state][DELETE] = costs[state] + COSTS[DELETE]
                if may_stay:
                    options[state][REROLE] = costs[NEXT[state]] + COSTS[REROLE] + extra
                    if (state, speakers[at]) in FOLLOWS:
                        options[state][KEEP] = costs[speakers[at]] + COSTS[KEEP] + extra
            costs = [min(x) for x in options]
        one = COSTS[INSERT]
        costs[USER], costs[ASSISTANT] = min(costs[USER], costs[ASSISTANT] + one), min(costs[ASSISTANT], costs[USER] + one)
        costs[START], costs[SYSTEM] = min(costs[START], costs[USER] + one), min(costs[SYSTEM], costs[USER] + one)
        for state in range(4):
            options[state][INSERT] = costs[NEXT[state]] + one
            best[at, state] = sum(1 << edit for edit in range(4) if options[state][edit] == costs[state] < far)
    return best


def least_path(best: np.ndarray, speakers: bytes, start: int, last: bool) -> tuple[np.ndarray, int]:
    """The edits of the least of the cheapest repairs from a state on, and the state after them.

    ``best`` holds the places before each turn and the one after; what is
    inserted there belongs to this part only if it is the ``last``.
    """
    places, states = (x.ravel() for x in np.indices(best.shape))
    spoken, following = np.frombuffer(speakers + b"\0", "u1")[places], np.array(NEXT)[states]
    nodes = 4 * places
    targets = np.stack([nodes + 4 + states, nodes + following, nodes + 4 + spoken, nodes + 4 + following])
    open_edits = (best.ravel() >> np.arange(4)[:, None]) & 1 == 1
    if not last:
        open_edits[:, -4:] = False
    ends = ~open_edits.any(0)

    # Ranks by the first letter; an end comes before any letter and points to itself.
    letters = np.where(ends, 0, open_edits.argmax(0) + 1)
    to = np.where(ends, np.arange(len(ends)), targets[open_edits.argmax(0), np.arange(len(ends))])
    rank, jumps = letters, [to]
    while not ends[to].all():
        rank = np.unique(rank * (rank.max() + 1) + rank[to], return_inverse=True)[1]
        to = to[to]
        jumps.append(to)

    # From each place, the edit with the least letter and then the least rank behind it.
    behind = np.where(open_edits, np.arange(4)[:, None] * (len(rank) + 1) + rank[np.where(open_edits, targets, 0)], 1 << 60)
    chosen, path = behind.argmin(0), np.array([start])
    for jump in reversed(jumps):
        path = np.stack([path, jump[path]], 1).ravel()
    end = jumps[-1][start]
    path = path[~ends[path]]
    return np.stack([chosen[path], states[path]], 1), int(states[end])


def least_repair(speakers: bytes, faults: bytes) -> Iterator[tuple[int, int]]:
    """The edits of a conversation in order, each with who spoke before it."""
    best, state = cheapest_edits(speakers, faults), START
    for first in range(0, max(1, len(faults)), SLICE):
        part = best[first : first + SLICE + 1]
        edits, state = least_path(part, speakers[first : first + len(part) - 1], state, first + SLICE >= len(faults))
        yield from map(tuple, edits.tolist())


def repairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of ``REPAIRED``, conversation by conversation.

    Each conversation arrives twice: first who speaks and what is wrong, which
    decides the edits, then its texts, which pass through one by one.
    """
    rows = (row for batch in pieces(batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
    parts = groupby(rows, key=lambda row: row[:2])
    for (conv_id, _), codes in parts:
        speakers, faults = map(bytes, zip(*(row[2:4] for row in codes)))
        _, turns = next(parts)
        for place, (edit, state) in enumerate(least_repair(speakers, faults)):
            fault, turn, before, text = (SOUND, None, None, "") if edit == INSERT else next(turns)[3:]
            role = ROLES[NEXT[state]] if edit in (INSERT, REROLE) else before
            yield conv_id, place, turn, role, text, EDITS[edit], fault, before


def reports(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of ``REPORTS`` from those of ``repairs``, without holding a conversation's texts."""
    for conv_id, edits in groupby(repairs(batches), key=lambda row: row[0]):
        audit, digest, faults, turns = bytearray(), sha256(), [0, 0, 0, 0], []
        illegal = cost = distinct = 0
        last, between = None, ""
        for _, _, turn, role, text, edit, fault, before in edits:
            if edit != "D":
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            audit += edit.encode()
            cost += COSTS[EDITS.index(edit)] + LEFT_TRUNCATED * (fault == TRUNCATED and edit != "D")
            if edit == "I":
                continue
            faults[fault] += 1
            illegal += last is not None and last + before[:1] not in ("su", "ua", "au")
            last = before[:1]
            if turn is not None and turn not in turns[-1:]:
                distinct, turns = distinct + 1, [*turns[:1], turn]
        gaps = turns[-1] - turns[0] + 1 - distinct if turns else 0
        yield conv_id, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, audit.decode(), digest.hexdigest()


def _in_order(turns: DataFrame) -> DataFrame:
    """Every conversation's turns in order, twice: without texts and with them."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    said = F.btrim("text", F.lit(SPACE))
    fault = (
        F.when(said == "", BLANK)
        .when(F.row_number().over(alike) > 1, DUPLICATE)
        .when(F.right(said, F.lit(1)).isin(*".!?"), SOUND)
        .otherwise(TRUNCATED)
    )
    initial = F.left("role", F.lit(1))
    speaker = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START)
    marked = turns.withColumn("place", F.row_number().over(order)).withColumns({"fault": fault, "speaker": speaker})

    def passing(texts: bool) -> Column:
        held = [F.col(c) if texts else F.lit(None).cast(kind) for c, kind in (("turn", "long"), ("role", "string"), ("text", "string"))]
        return F.struct(F.lit(texts).alias("texts"), "speaker", "fault", *[x.alias(c) for x, c in zip(held, ("turn", "role", "text"))], "place")

    twice = marked.select("conv_id", F.inline(F.array(passing(False), passing(True))))
    return twice.sortWithinPartitions("conv_id", "texts", "place").drop("place")


def _through_python(turns: DataFrame, rows, schema: str) -> DataFrame:
    """Apply a function over record batches that yields tuples."""
    send_few_rows(turns)
    names = [field.split()[0] for field in schema.split(", ")]
    types = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[field.split()[1]] for field in schema.split(", ")]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = rows(batches)
        while part := list(islice(found, 1000)):
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*part), types)], names)

    return _in_order(turns).mapInArrow(apply, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation, in order of ``place``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns stand in order of ``turn`` (NULL first), then role and text.
    A turn is blank without any character but white space, else a duplicate if
    its conversation has had the same role and text before, else truncated if
    it does not end in a full stop, exclamation or question mark. Blank turns
    and duplicates must go.

    Returns the ``role`` and ``text`` after the ``edit``, the ``fault`` and the
    role before it (NULL for inserted turns). NULL roles and texts are empty;
    rows without ``conv_id`` are one conversation. Only the roles' first
    letters count: s, u or a. A task holds some bytes for each turn of a
    conversation, but never all of its texts.
    """
    return _through_python(turns, repairs, REPAIRED)


def report_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation: what was wrong, and how it was repaired.

    ``gaps`` are turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count faulty turns; ``illegal``
    counts neighbouring turns whose roles may not follow each other; ``cost``
    and ``audit`` are the repair's cost and letters, ``repaired_sha256`` the
    digest of its lines ``role:text``. See ``repair_conversations``.
    """
    return _through_python(turns, reports, REPORTS)
