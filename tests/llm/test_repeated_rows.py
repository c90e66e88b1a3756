"""Rows repeated in full count as texts of their own when passages are removed."""

from __future__ import annotations

import hashlib
import random

import pytest

from changelane.llm import suffix_dedup


def left(texts: list[str], length: int) -> list[str]:
    """What is left of each text, by looking at every string of ``length`` bytes."""
    data, seen = [t.encode() for t in texts], {}
    for d in data:
        for k in range(len(d) - length + 1):
            seen[d[k:k + length]] = seen.get(d[k:k + length], 0) + 1
    out = []
    for d in data:
        gone = set()
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                gone.update(range(k, k + length))
        out.append(hashlib.sha256(bytes(b for k, b in enumerate(d) if k not in gone)).hexdigest())
    return out


@pytest.mark.parametrize("shard_bytes", [1000, 4500, 2_000_000])
def test_passage_shared_with_repeated_rows(spark, shard_bytes):
    pick = random.Random(4)
    prose = ["".join(pick.choice("abcdefgé ") for _ in range(1500)) for _ in range(8)]
    rows = [(0, prose[0]), (0, prose[0]), (1, prose[1] + prose[0][300:800]), (2, prose[2]), (3, prose[3] + prose[2][:450] + prose[3][:500]),
            (4, prose[4]), (5, prose[4]), (6, prose[5] + prose[4][700:1300]), (7, prose[6]), (7, prose[6][:100] + prose[7])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = suffix_dedup.remove_repeats(docs, shard_bytes=shard_bytes).collect()
    assert sorted((r.doc_id, r.kept_sha256) for r in found) == sorted(zip((r[0] for r in rows), left([r[1] for r in rows], 400), strict=True))
