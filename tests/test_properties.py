"""Properties of applying changes, checked on generated logs against a row-by-row replay."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from test_scd import EDGE_SCHEMA, EDGE_SPEC, replay, rows

from changelane.operators.scd import apply_scd1, apply_scd2

change = st.tuples(
    st.integers(0, 3),                      # key
    st.integers(1, 40),                     # sequence
    st.sampled_from(["a", "b", None]),      # tracked
    st.sampled_from(["x", "y", None]),      # untracked
    st.booleans(),                          # delete
)


def one_per_position(changes):
    """Keep one change per (key, sequence): different rows there are an error by design."""
    seen = {}
    for k, s, t, u, d in changes:
        seen.setdefault((k, s), (k, s, None if d else t, None if d else u, d))
    return list(seen.values())


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(change, min_size=0, max_size=40), st.randoms(use_true_random=False),
       st.sampled_from([None, 3]))
def test_any_order_and_repeats_give_the_replay(spark, changes, rnd, split):
    log = one_per_position(changes)
    delivered = log + [r for r in log if rnd.random() < 0.3]   # some redelivered
    rnd.shuffle(delivered)
    df = spark.createDataFrame(delivered, EDGE_SCHEMA)
    history = rows(apply_scd2(df, EDGE_SPEC, rows_per_chunk=split, max_chunks=1000),
                   "k", "tracked", "untracked", "valid_from", "valid_to")
    assert history == replay(log)
    open_versions = sorted(((k, t, u) for k, t, u, _, to in history if to is None), key=str)
    current = sorted(rows(apply_scd1(df, EDGE_SPEC), "k", "tracked", "untracked"), key=str)
    assert current == open_versions
    for k in {r[0] for r in history}:
        spans = sorted((r[3], r[4]) for r in history if r[0] == k)
        for (a_from, a_to), (b_from, _) in zip(spans, spans[1:]):
            assert a_to is not None and a_to <= b_from
