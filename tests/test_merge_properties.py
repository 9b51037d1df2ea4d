"""Generated batches: upserts and first-write-wins inserts are idempotent and
keep one row per key."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from velotide.operators import merge

rows = st.lists(st.tuples(st.sampled_from("abcde"), st.integers(-3, 3), st.integers(0, 9)),
                max_size=12)


@settings(max_examples=12, deadline=None)
@given(target=rows, batch=rows)
def test_merges_are_idempotent(spark, target, batch):
    schema = "k string, v int, o int"
    t = merge.first_per_key(spark.createDataFrame(target, schema), ["k"], ["o", "v"])
    b = spark.createDataFrame(batch, schema)
    once = merge.upsert(t, b, ["k"], ["o", "v"])
    twice = merge.upsert(once, b, ["k"], ["o", "v"])
    got = sorted(tuple(r) for r in once.collect())
    assert got == sorted(tuple(r) for r in twice.collect())
    assert len({r[0] for r in got}) == len(got)
    firsts = {}
    for k, v, o in sorted(target, key=lambda r: (r[2], r[1])):
        firsts.setdefault(k, (v, o))
    lasts = {}
    for k, v, o in sorted(batch, key=lambda r: (r[2], r[1])):
        lasts[k] = (v, o)
    want = {**firsts, **lasts}
    assert got == sorted((k, v, o) for k, (v, o) in want.items())
    ins = merge.insert_new(t, b, ["k"], ["o", "v"])
    assert sorted(tuple(r) for r in ins.collect()) == sorted(
        tuple(r) for r in merge.insert_new(ins, b, ["k"], ["o", "v"]).collect())
