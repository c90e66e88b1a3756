"""A task that looks for repeated passages needs little memory for each byte of text."""

import tracemalloc

import numpy as np
import pyarrow as pa

from changelane.llm import suffix_dedup

# Texts of random words, made up for this test; some start like another one.
RNG = np.random.default_rng(7)
WORDS = [bytes(RNG.integers(97, 123, RNG.integers(2, 9)).astype(np.uint8)) for _ in range(2000)]
MADE = [b" ".join(WORDS[k] for k in RNG.integers(0, 2000, 300)) for _ in range(350)]
TEXTS = MADE + [a[:900] + b for a, b in zip(MADE[:150], MADE[1:151], strict=True)]


def test_a_shard_takes_few_bytes_for_each_byte_of_text():
    shard = suffix_dedup.Shard(400)
    for row, text in enumerate(TEXTS):
        found = suffix_dedup.anchors(np.frombuffer(text, np.uint8), 400)
        columns = [found[0].view(np.int64).tolist(), *[c.tolist() for c in found[1:]]]
        shard.add(row, text, [{"anchor": a, "first": b, "last": c, "places": d, "total": 3}
                              for a, b, c, d in zip(*columns, strict=True)])
    tracemalloc.start()
    repeated = [f for f in shard.solve() if f[3] is None]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {row for row, *_ in repeated} >= set(range(350, 500))
    assert most < 65 * shard.size


def test_rows_are_taken_in_small_batches_and_all_of_them():
    batch = pa.RecordBatch.from_pydict({"n": list(range(1201))})
    parts = list(suffix_dedup.few_rows(iter([batch, batch.slice(0, 0)])))
    assert max(p.num_rows for p in parts) <= suffix_dedup.ROWS_AT_ONCE
    assert [n for p in parts for n in p.column("n").to_pylist()] == list(range(1201))
