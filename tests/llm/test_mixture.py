import random

import pytest

from marquee.llm.mixture import Mixture, plan_mixture, repeat_documents
from tests.llm.brute import WORD


def expected_targets(sizes, weights, share, most):
    """Fill sources up one by one until none is above its room."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, full = share * sum(sizes.values()), {}
    while True:
        rest = [s for s in sizes if s not in full]
        got = {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        over = [s for s in rest if got[s] > most * sizes[s]]
        if not over:
            return full | got
        for s in over:
            full[s] = most * sizes[s]
        left = share * sum(sizes.values()) - sum(full.values())


@pytest.fixture(scope="module")
def table(spark):
    r = random.Random(2)
    rows = []
    for i in range(6000):
        source = "hot" if i % 3 == 0 else r.choice(["b", "é", "Z", "a", None, "tiny"] if i % 50 == 0 else ["b", "Z", None])
        rows.append((i, " ".join(["w"] * int(r.lognormvariate(4, 1))), source, "x"))
    rows += [(6000, None, "a", "x"), (6001, "", "none", "x"), (5, rows[5][1], rows[5][2], "x"), (None, "a b", "b", "x")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, number string")


def test_sources_take_their_targets(table):
    rows, df = table
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(WORD.findall(text or ""))
    targets = expected_targets(sizes, (5, 2, 1), 1.5, 2)
    plan = plan_mixture(df).collect()
    assert len(plan) == len(rows)
    source_of = {r[0]: r[2] for r in rows}
    taken = dict.fromkeys(sizes, 0)
    for r in plan:
        source = source_of[r["doc_id"]]
        taken[source] += r["taken"]
        assert r["taken"] == r["copies"] * r["size"] <= 2 * r["size"]
        assert r["source_size"] == sizes[source]
        assert r["target"] == pytest.approx(targets[source])
    longest = max(r["size"] for r in plan)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(0.02 * target, 2 * longest)


def test_reruns_agree_and_seeds_differ(table):
    _, df = table
    mix = lambda d, seed: sorted(map(str, plan_mixture(d, Mixture(seed=seed)).collect()))
    assert mix(df, 0) == mix(df.repartition(7), 0) != mix(df, 1)


def test_rows_repeat_as_planned(table):
    _, df = table
    out = repeat_documents(df)
    assert out.schema == df.schema
    assert out.count() == plan_mixture(df).agg({"copies": "sum"}).first()[0]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert plan_mixture(df).collect() == [] and repeat_documents(df).collect() == []


def test_sources_that_share_ids_keep_their_own_copies(spark):
    rows = [(i, "a b c", source, "x") for i in range(300) for source in ("a", "b", "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, _copies string")
    planned = {r["source"]: r["n"] for r in plan_mixture(df).groupBy("source").agg({"copies": "sum"})
               .toDF("source", "n").collect()}
    out = repeat_documents(df)
    assert out.columns == df.columns
    assert {r["source"]: r["count"] for r in out.groupBy("source").count().collect()} == planned
    assert len(set(planned.values())) > 1
