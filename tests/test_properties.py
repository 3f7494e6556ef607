"""Properties of the distributed operators on generated rows, including a hot group."""

from hypothesis import given, settings
from hypothesis import strategies as st

from geotrend.operators import panes
from geotrend.operators.sequence import number_within_groups

rows = st.lists(st.tuples(st.sampled_from(["hot", "a", "b", "c"]), st.integers(0, 10_000)), min_size=1, max_size=300,
                unique=True)


@settings(max_examples=6, deadline=None)
@given(rows)
def test_numbering_equals_a_plain_enumeration(spark, data):
    # A third of the rows are added to one group to make it hot.
    hot = [("hot", 20_000 + i) for i in range(len(data) // 2)]
    df = spark.createDataFrame(data + hot, "g string, v long")
    got = {(r["g"], r["v"]): r["n"] for r in number_within_groups(df, ["g"], ["v"], partitions=5).collect()}
    want = {}
    for g in {g for g, _ in data + hot}:
        for i, v in enumerate(sorted(v for h, v in data + hot if h == g)):
            want[(g, v)] = i
    assert got == want


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(1, 200), min_size=1, max_size=20), st.integers(1, 25))
def test_panes_sum_and_rise(spark, totals, every):
    df = spark.createDataFrame([(f"k{i}", t) for i, t in enumerate(totals)], "key string, score long")
    acc = panes.accumulating_panes(df, every, True).collect()
    dis = panes.discarding_panes(df.withColumnRenamed("score", "events"), every, True).collect()
    for i, t in enumerate(totals):
        a = sorted((r["pane_index"], r["score"]) for r in acc if r["key"] == f"k{i}")
        d = sorted((r["pane_index"], r["snapshot"]) for r in dis if r["key"] == f"k{i}")
        assert a[-1][1] == t and len(a) == -(-t // every)
        assert all(a[j + 1][1] - a[j][1] == every for j in range(len(a) - 2))
        assert sum(s for _, s in d) == t


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["d1", "d2"]), st.text(alphabet="abcXYZ_é", min_size=1, max_size=4),
                          st.integers(1, 9)), min_size=1, max_size=120, unique_by=lambda r: (r[0], r[1])),
       st.integers(1, 7))
def test_packing_keeps_every_score_in_order(spark, data, size):
    df = spark.createDataFrame([(d, k, k, s) for d, k, s in data], "window_start string, key string, tag string, score long")
    packed = panes.pack_batches(df, ["window_start"], ["key", "tag"], size).collect()
    for day in {d for d, _, _ in data}:
        batches = sorted((r for r in packed if r["window_start"] == day), key=lambda r: r["batch"])
        flat = [(e["key"], e["score"]) for r in batches for e in r["collection"]]
        assert flat == sorted(((k, s) for d, k, s in data if d == day), key=lambda x: x[0].encode())
        assert all(len(r["collection"]) == size for r in batches[:-1])
        assert all(r["events"] == sum(e["score"] for e in r["collection"]) for r in batches)
