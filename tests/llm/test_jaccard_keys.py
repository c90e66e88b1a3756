"""Keys that bring similar sets together and leave unrelated ones apart."""

from __future__ import annotations

import numpy as np

from changelane.llm.jaccard_join import part_keys


def random_set(rng: np.random.Generator, size: int) -> np.ndarray:
    return np.unique(rng.integers(0, 2 ** 64, size, np.uint64))


def test_unrelated_sets_share_no_key():
    rng = np.random.default_rng(5)
    keys = np.concatenate([np.unique(part_keys(random_set(rng, 300), 90)) for _ in range(4000)])
    assert len(np.unique(keys)) == len(keys)


def test_sets_at_the_threshold_share_a_key():
    rng = np.random.default_rng(6)
    for size in [*range(1, 80), 300, 1000]:
        for _ in range(40):
            union = rng.permutation(random_set(rng, size))
            differ = size // 10
            at = rng.integers(0, differ + 1)
            one, other = np.sort(union[at:]), np.sort(np.concatenate([union[:at], union[differ:]]))
            assert len(np.intersect1d(part_keys(one, 90), part_keys(other, 90))), size
