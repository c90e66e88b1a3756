"""Repairs against a search through all of them. The chat rows here are made up for the test."""

from __future__ import annotations

import heapq
import itertools
import random

import pytest

from changelane.llm import conversation_repair as cr

LOOSE = {(0, "s"): 0, (0, "u"): 1, (0, "a"): 2, (1, "a"): 2, (1, "u"): 1, (2, "u"): 0, (2, "a"): 1}


def search(rows: list[tuple[str, int]], pattern, ends) -> tuple[int, str]:
    """The least of all edit strings in order of (cost, letters)."""
    queue = [(0, "", 0, 0)]
    seen = set()
    while True:
        cost, edits, at, point = heapq.heappop(queue)
        if at == len(rows) and point in ends:
            return cost, edits
        if (at, point, edits) in seen:
            continue
        seen.add((at, point, edits))
        for role in cr.ROLES:
            if (point, role) in pattern:
                heapq.heappush(queue, (cost + cr.INSERT, edits + "I", at, pattern[point, role]))
        if at < len(rows):
            initial, fault = rows[at]
            heapq.heappush(queue, (cost + cr.DELETE, edits + "D", at + 1, point))
            if fault != cr.GONE:
                more = cost + (cr.CUT_OFF if fault == cr.CUT else 0)
                if (point, initial) in pattern:
                    heapq.heappush(queue, (more, edits + "K", at + 1, pattern[point, initial]))
                for role in cr.ROLES:
                    if (point, role) in pattern:
                        heapq.heappush(queue, (more + cr.REROLE, edits + "R", at + 1, pattern[point, role]))


@pytest.mark.parametrize(("pattern", "ends"), [(cr.CHAT, cr.ENDS), (LOOSE, (0,)), (LOOSE, (0, 2))])
def test_equals_a_search_through_all_repairs(pattern, ends):
    pick = random.Random(5)
    rows = [[]] + [[(pick.choice("suaua "), pick.choice((0, 0, 0, 1, 2))) for _ in range(n % 8)] for n in range(250)]
    rows += [[(i, 0) for i in w] for n in range(5) for w in itertools.product("sua", repeat=n)]
    assert cr.cheapest(rows, pattern, ends) == [search(r, pattern, ends) for r in rows]


def test_long_conversation():
    rows = [("ua"[k % 2], 0) for k in range(30_000)]
    rows[777] = ("u", 0)
    assert cr.cheapest([rows]) == [(1, "K" * 777 + "R" + "K" * 29_222)]
    assert cr.cheapest([]) == []


ROWS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello"), (1, 5, "user", "Bye!"),
        (1, 6, "user", "Bye, too. \n"), (2, None, None, None), (2, 3, "user", " "), (3, 0, "assistant", "So."), (3, None, "other", "Well?")]


def test_rows(spark):
    rows = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn long, role string, text string, cost string")
    plans = cr.plan(rows)
    assert sorted(map(tuple, plans.collect())) == [
        (1, 2, 0, 1, 1, 2, 7, "KDDDKR"), (2, 0, 2, 0, 0, 1, 4, "DD"), (3, 0, 0, 0, 0, 1, 1, "RK")]
    fixed = [tuple(r)[:5] for r in cr.repair(rows, plans).orderBy("conv_id", "place").collect()]
    assert fixed == [(1, 0, 0, "system", "Be kind."), (1, 1, 5, "user", "Bye!"), (1, 2, 6, "assistant", "Bye, too. \n"),
                     (3, 0, None, "user", "Well?"), (3, 1, 0, "assistant", "So.")]


def test_empty_table(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert cr.plan(rows).collect() == [] == cr.repair(rows, cr.plan(rows)).collect()
