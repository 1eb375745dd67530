import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm.hard_negatives import Mining, mine_hard_negatives

SMALL = Mining(ways=4, leaf_rows=20, sample_rows=150)


def plain(rows, how, every):
    """Every anchor compared with every row."""
    width = max((len(v) for _, _, v in rows), default=0)
    whole = {}
    for key, label, v in sorted((i, l, [math.floor(how.scale * x) for x in v] + [0] * (width - len(v))) for i, l, v in rows):
        whole.setdefault(key, (label, v))
    found = []
    for a, (label, v) in whole.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), b, l) for b, (l, w) in whole.items() if b != a)
        for p, b, _ in [s for s in scores if s[2] == label][:how.positives]:
            hits = [(n, c) for n, c, l in scores if l != label and how.low_percent * -p <= 100 * -n <= how.high_percent * -p]
            found += [(a, b, rank, c, -p, -n) for rank, (n, c) in enumerate(hits[:how.negatives], 1)]
    return sorted(found)


def table(kind):
    r = np.random.default_rng(4)
    centres = r.normal(size=(6, 5)) * 3
    vectors = centres[r.integers(0, 6, 400)] + r.normal(size=(400, 5)) * (0.2 if kind == "clusters" else 3)
    rows = [(i, int(r.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    if kind == "copies":
        rows = [(i, l, rows[i % 3][2] if i % 2 else v) for i, l, v in rows]
    return rows + [(900, 1, [0.0] * 5), (950, 2, [1.0, 2.0]), (1000, 3, []), rows[7], (10, 0, rows[3][2])]


@pytest.mark.parametrize("kind", ["clusters", "spread", "copies"])
def test_results_match_comparing_all_rows(spark, kind):
    rows = table(kind)
    odd = [(None, 1, [1.0]), (2000, None, [1.0]), (2010, 1, None), (2020, 1, [float("nan")]), (2030, 1, [float("inf")]), (2040, 1, [None])]
    df = spark.createDataFrame([(v, l, i, 5) for i, l, v in rows + odd], "embedding array<double>, label int, vec_id long, chunk int")
    got = mine_hard_negatives(df.repartition(3), F.col("id") % 10 == 0, SMALL)
    assert sorted(map(tuple, got.collect())) == plain(rows, SMALL, 10)


def test_empty_and_single_label_tables(spark):
    schema = "vec_id long, label int, embedding array<float>"
    assert mine_hard_negatives(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    same = spark.createDataFrame([(i, 1, [1.0, float(i)]) for i in range(5)], schema)
    assert mine_hard_negatives(same, F.lit(True)).collect() == []


def test_scores_beyond_exact_doubles(spark):
    rows = [(i, i % 2, [1e6 + i, 3e6 - i, float(i)]) for i in range(30)]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    how = Mining(high_percent=100)
    assert sorted(map(tuple, mine_hard_negatives(df, F.col("id") % 10 == 0, how).collect())) == plain(rows, how, 10)
