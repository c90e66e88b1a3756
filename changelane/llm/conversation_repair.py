"""Cheapest repair of conversations whose rows were lost, doubled, blanked, cut off or given a wrong role.

A sound conversation is an optional system message, then turns of user and assistant, and ends with the
assistant. Each row can be kept, given another role or deleted, and empty rows can be inserted; blank and
repeated rows must go. Among all cheapest repairs the one whose edits, written as letters, come first in the
alphabet is taken, so equal conversations get equal repairs.

The costs of all repairs come from a recurrence over (row, point of the pattern). What is left is a graph of
edits that lie on a cheapest repair. Its nodes are ranked by their least next 1, 2, 4, ... letters, each
rank made of two ranks of half the length; a node's best edit leads to the node of the least rank, and
doubled pointers read off the whole path. Spark deals out, sorts and joins the rows; a task holds one byte
for each row of a conversation while it ranks, never the texts.

Defined results for odd input: null and empty texts are blank; rows without a turn come first; rows of one
turn go by role and text; rows without a known role must get one or go; a conversation of unusable rows
becomes empty; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Pattern = dict[tuple[int, str], int]  # (point reached, role's initial) -> next point
CHAT: Pattern = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}  # what a row can be made into
SOUND_PAIRS = ("su", "ua", "au")
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

FINE, GONE, CUT = 0, 1, 2  # a row's fault: none, must be deleted, ends without a full stop
LETTERS = " DIKR"  # the end of a repair comes before every edit
NEVER = 1 << 40
BATCH_ROWS = 100_000

PLAN = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
REPAIRED = "conv_id long, place long, turn long, role string, text string, edit string"
FULL_STOP = r"[.!?][\x20\x09-\x0D]*\z"
VISIBLE = r"[^\x20\x09-\x0D]"


def cheapest(conversations: list[list[tuple[str, int]]], pattern: Pattern = CHAT, ends: tuple[int, ...] = ENDS) -> list[tuple[int, str]]:
    """(cost, edits) of the least cheapest repair of every list of (initial, fault)."""
    if not conversations:
        return []
    points = max(max(k[0], v) for k, v in pattern.items()) + 1
    initials = "".join(sorted({k[1] for k in pattern}))
    steps = np.full((len(initials) + 1, points), points)  # the last row: an unknown role; the last point: no way on
    for (point, initial), to in pattern.items():
        steps[initials.index(initial), point] = to
    made = [steps[initials.index(i)] for i in ROLES if i in initials]

    length = np.array([len(c) for c in conversations])
    last = np.cumsum(length + 1) - 1  # a conversation has a layer of points before each row and one at its end
    layers = int(last[-1]) + 1
    own, price = np.full(layers, len(initials)), np.full(layers, NEVER)
    rows = np.ones(layers, bool)
    rows[last] = False
    flat = [(initials.find(i) if i else -1, f) for c in conversations for i, f in c]
    if flat:
        found, fault = np.array(flat).T
        own[rows] = np.where(found < 0, len(initials), found)
        price[rows] = np.choose(fault, [0, NEVER, CUT_OFF])

    cost = np.full((layers, points + 1), NEVER)
    order = np.argsort(-length, kind="stable")
    for back in range(int(length.max()) + 1):
        at = last[order[:np.searchsorted(-length[order], -back, side="right")]] - back
        now = np.full((len(at), points + 1), NEVER)
        if back:
            then = cost[at + 1]
            now[:, :points] = np.minimum(then[:, :points] + DELETE, np.take_along_axis(then, steps[own[at]], 1) + price[at, None])
            for to in made:
                now[:, :points] = np.minimum(now[:, :points], then[:, to] + REROLE + price[at, None])
        else:
            now[:, list(ends)] = 0
        for _ in range(points):
            for to in made:
                now[:, :points] = np.minimum(now[:, :points], now[:, to] + INSERT)
        cost[at] = np.minimum(now, NEVER)

    layer, point = np.divmod(np.arange(layers * points), points)
    best, after = cost[:, :points].ravel(), np.minimum(layer + 1, layers - 1)
    edits = []  # (letter, next layer, next point, is on a cheapest repair)
    for letter, where, to, paid in (
            ("D", after, point, np.where(rows[layer], DELETE, NEVER)), ("K", after, steps[own[layer], point], price[layer]),
            *[("R", after, to[point], price[layer] + REROLE) for to in made],
            *[("I", layer, to[point], np.full(len(layer), INSERT)) for to in made]):
        edits.append((LETTERS.index(letter), where, to, (best < NEVER) & (cost[where, to] + paid == best)))

    # Ranks by the least next letters. Edits of one letter may lead to several points, kept as bits.
    rank = np.min([np.where(ok, letter, len(LETTERS)) for letter, _, _, ok in edits], axis=0)
    ended = rank == len(LETTERS)
    rank[ended] = 0
    reached, where_to = np.where(ended, 1 << point, 0), layer.copy()
    for letter, where, to, ok in edits:
        first = ok & (rank == letter)
        reached |= np.where(first, 1 << to, 0)
        where_to = np.where(first, where, where_to)
    doublings = 0
    while True:
        halves = [np.where(reached >> p & 1, rank[where_to * points + p], NEVER) for p in range(points)]
        least = np.min(halves, axis=0)
        far, far_to = np.zeros_like(reached), where_to
        for p, half in enumerate(halves):
            node, hit = where_to * points + p, half == least
            far |= np.where(hit, reached[node], 0)
            far_to = np.where(hit, where_to[node], far_to)
        rank = np.unique(rank * (layers * points + len(LETTERS)) + least, return_inverse=True)[1]
        doublings += 1
        if (far == reached).all() and (far_to == where_to).all():
            break
        reached, where_to = far, far_to

    chosen, pointer, lowest = np.zeros(len(layer), np.int64), np.arange(len(layer)), np.full(len(layer), NEVER)
    for letter, where, to, ok in edits:
        node = where * points + np.minimum(to, points - 1)
        value = np.where(ok, letter * len(layer) + rank[node], NEVER)
        better = value < lowest
        chosen, pointer, lowest = np.where(better, letter, chosen), np.where(better, node, pointer), np.minimum(value, lowest)

    pointers = [pointer]
    for _ in range(doublings):
        pointers.append(pointers[-1][pointers[-1]])
    start = (last - length) * points
    who, place, node = np.arange(len(length)), np.zeros(len(length), np.int64), start
    for k in range(doublings, -1, -1):
        ahead = pointers[k][node]
        more = chosen[ahead] > 0
        who, place = np.concatenate([who, who[more]]), np.concatenate([place, place[more] + (1 << k)])
        node = np.concatenate([node, ahead[more]])
    read = np.lexsort((place, who))
    letters = np.frombuffer(LETTERS.encode(), np.uint8)[chosen[node[read]]].tobytes().decode()
    cuts = np.searchsorted(who[read], np.arange(len(length) + 1)).tolist()
    return [(int(c), letters[a:b].strip()) for c, a, b in zip(best[start], cuts, cuts[1:], strict=False)]


def _keyed(rows: DataFrame) -> DataFrame:
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", F.coalesce("text", F.lit("")).alias("text"),
                       F.md5(F.coalesce("text", F.lit(""))).alias("text_key"))


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by conversation and place -> a plan for each conversation."""
    done: list[list] = []
    codes: list[list[tuple[str, int]]] = []

    def flush() -> pa.RecordBatch:
        different = list({tuple(c): None for c in codes})
        known = dict(zip(different, cheapest([list(c) for c in different]), strict=True))
        table = [(*head[:6], *known[tuple(c)]) for head, c in zip(done, codes, strict=True)]
        done.clear()
        codes.clear()
        columns = list(zip(*table, strict=True)) or [[]] * 8
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if k == 7 else pa.int64()) for k, c in enumerate(columns)],
                                          names=[c.split()[0] for c in PLAN.split(", ")])

    held, previous, turn = 0, None, None
    for batch in batches:
        for conv, at, initial, blank, cut, first, copies in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if not done or done[-1][0] != conv:
                if held > BATCH_ROWS:
                    yield flush()
                    held = 0
                done.append([conv, 0, 0, 0, 0, 0])
                codes.append([])
                previous, turn = None, None
            head = done[-1]
            if at is not None and at != turn:
                head[1] += at - turn - 1 if turn is not None else 0
                turn = at
            repeats = copies - 1 if first else copies
            head[2] += copies if blank else 0
            head[3] += 0 if blank else repeats
            head[4] += 1 if first and cut and not blank else 0
            head[5] += (previous is not None and previous + initial not in SOUND_PAIRS) + (copies - 1)
            previous = initial
            if first and not blank:
                codes[-1].append((initial, CUT if cut else FINE))
            codes[-1].extend([(initial, GONE)] * (copies if blank else repeats))
            held += copies
    yield flush()


def plan(rows: DataFrame) -> DataFrame:
    """For every ``conv_id`` of ``rows`` (conv_id, turn, role, text): missing turns (``gaps``), rows by their
    first fault (``blank``, ``duplicate``, ``truncated``), neighbours whose roles do not follow each other
    (``illegal``), and the ``cost`` and letters (``audit``) of the repair: Keep, Rerole, Delete, Insert."""
    text = F.col("text")
    same = (_keyed(rows).withColumns({"blank": ~text.rlike(VISIBLE), "cut": ~text.rlike(FULL_STOP)})
            .groupBy("conv_id", "turn", "role", "text_key").agg(F.first("blank").alias("blank"), F.first("cut").alias("cut"),
                                                                F.count(F.lit(1)).alias("copies")))
    seen = Window.partitionBy("conv_id", "role", "text_key").orderBy("turn")
    return (same.withColumn("first", F.row_number().over(seen) == 1).repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text_key")
            .select("conv_id", "turn", F.coalesce(F.substring("role", 1, 1), F.lit("")).alias("initial"), "blank", "cut", "first", "copies")
            .mapInArrow(_plans, PLAN))


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's audit followed by its rows -> the rows of the repaired conversation."""
    out: list[tuple] = []
    conv, audit, read, point, place = None, "", 0, 0, 0

    def made_role() -> str:
        return next(i for i in ROLES if (point, i) in CHAT)

    def emit(initial: str, turn: int | None, role: str, text: str, edit: str) -> None:
        nonlocal point, place
        out.append((conv, place, turn, role, text, edit))
        point, place = CHAT[point, initial], place + 1

    def insert() -> None:
        nonlocal read
        while audit[read:read + 1] == "I":
            emit(made_role(), None, ROLES[made_role()], "", "I")
            read += 1

    def flush() -> pa.RecordBatch:
        columns = list(zip(*out, strict=True)) or [[]] * 6
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if k < 3 else pa.string()) for k, c in enumerate(columns)],
                                          names=[c.split()[0] for c in REPAIRED.split(", ")])

    for batch in batches:
        for key, letters, turn, role, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if letters is not None:
                insert()
                conv, audit, read, point, place = key, letters, 0, 0, 0
                continue
            insert()
            edit = audit[read]
            read += 1
            if edit == "K":
                emit(role[0], turn, role, text, edit)
            elif edit == "R":
                emit(made_role(), turn, ROLES[made_role()], text, edit)
        yield flush()
    insert()
    yield flush()


def repair(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The rows of every conversation after its ``audit``, in order: conv_id, place, turn, role, text, edit."""
    order = ["conv_id", "_row", "turn", "role", "text_key"]
    heads = plans.select("conv_id", "audit", F.lit(0).alias("_row"))
    return (heads.unionByName(_keyed(rows).withColumn("_row", F.lit(1)), allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions(*order).select("conv_id", "audit", "turn", "role", "text").mapInArrow(_repairs, REPAIRED))
