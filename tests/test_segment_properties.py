"""Property tests of the segment cut and closing-record search against direct statements of the rule."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators.crossings import NONE_OPEN, closes, cross, crossing, join
from tessera.operators.segments import cut

SPAN = 30

captures = st.lists(st.integers(min_value=0, max_value=200), min_size=0, max_size=60)


def direct_cut(values, span):
    out, anchor = [], None
    for i, v in enumerate(values):
        if anchor is None:
            anchor, first = v, i
        elif v >= anchor + span:
            out.append((first, i))
            anchor = None
    tail = len(values) if anchor is None else first
    return out, tail


@settings(max_examples=300, deadline=None)
@given(captures)
def test_cut_matches_rule(values):
    assert cut(np.array(values, dtype=np.int64), SPAN) == direct_cut(values, SPAN)


@settings(max_examples=300, deadline=None)
@given(captures)
def test_closes_match_rule(values):
    want = []
    for p in range(len(values)):
        later = [j for j in range(p + 1, len(values)) if values[j] >= values[p] + SPAN]
        want.append(later[0] if later else -1)
    assert closes(np.array(values, dtype=np.int64), SPAN).tolist() == want


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 200), min_size=1, max_size=15), min_size=1, max_size=6), st.data())
def test_crossings_join_in_any_grouping(runs, data):
    """However neighbouring runs are grouped, the segment left open is the one that a single pass leaves open."""
    values = [v for run in runs for v in run]
    crossings, start = [], 0
    for run in runs:
        latest = max(values[:start]) if start else None
        crossings.append(crossing(np.array(run), np.arange(start, start + len(run)), SPAN, latest))
        start += len(run)
    while len(crossings) > 1:
        at = data.draw(st.integers(0, len(crossings) - 2))
        crossings[at : at + 2] = [join(crossings[at : at + 2])]
    (wait,), (anchor,) = cross(crossings[0], np.array([NONE_OPEN]), np.array([-1]))
    tail = direct_cut(values, SPAN)[1]
    assert (wait, anchor) == ((NONE_OPEN, -1) if tail == len(values) else (values[tail] + SPAN, tail))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(st.integers(min_value=0, max_value=400), min_size=1, max_size=40), min_size=1, max_size=3))
def test_blocked_cut_matches_rule(spark, keys):
    import datetime as dt

    from tessera.operators.segments import anchored_segments

    t = dt.datetime(2026, 3, 2)
    rows = [(f"k{k}_mp3", 0, i, str(v), bytes([i % 256]), t) for k, values in enumerate(keys) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key string, value binary, broker_ts timestamp")
    got = {(r.topic, r.first_offset, r.last_offset, r.start_ms) for r in
           anchored_segments(df, span_ms=SPAN, block_offsets=5).collect()}
    want = set()
    for k, values in enumerate(keys):
        pairs, _ = direct_cut(values, SPAN)
        want |= {(f"k{k}_mp3", a, z, values[a]) for a, z in pairs}
    assert got == want


@settings(max_examples=4, deadline=None)
@given(st.lists(st.lists(st.integers(min_value=0, max_value=400), min_size=1, max_size=30), min_size=1, max_size=3),
       st.booleans())
def test_flush_emits_the_tail(spark, keys, blocked):
    import datetime as dt

    from tessera.operators.segments import anchored_segments

    t = dt.datetime(2026, 3, 2)
    rows = [(f"k{k}_mp3", 0, i, str(v), bytes([i % 256]), t) for k, values in enumerate(keys) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key string, value binary, broker_ts timestamp")
    kwargs = {"block_offsets": 5} if blocked else {}
    got = {(r.topic, r.first_offset, r.last_offset, r.start_ms, r.n_chunks) for r in
           anchored_segments(df, span_ms=SPAN, flush=True, **kwargs).collect()}
    want = set()
    for k, values in enumerate(keys):
        pairs, tail = direct_cut(values, SPAN)
        want |= {(f"k{k}_mp3", a, z, values[a], z - a + 1) for a, z in pairs}
        if tail < len(values):
            want.add((f"k{k}_mp3", tail, len(values) - 1, values[tail], len(values) - tail))
    assert got == want
