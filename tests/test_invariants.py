"""Relations that must hold between reports, and independence from partitioning."""

from collections import Counter

import pytest

from marquee.plans import  jobs, rankings
from marquee.schema import Tables

from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    return Tables.load(spark, data_dir(request.param))


def test_gender_sums_add_up_to_the_gendered_total(spark, tables):
    by_gender = Counter()
    for r in rankings.gender_top_by_sum(spark, tables, k=None).collect():
        by_gender[r.movie_id] += r.rating_sum
    gendered = (tables.ratings.where("rating IS NOT NULL")
                .join(tables.users.where("gender IN ('F', 'M')").select("user_id"), "user_id",
                      "left_semi")
                .groupBy("movie_id").sum("rating").collect())
    expected = {r.movie_id: r["sum(rating)"] for r in gendered}
    assert by_gender.keys() == expected.keys()
    assert all(abs(by_gender[m] - expected[m]) < 1e-6 for m in expected)


def test_ranks_are_permutations(spark, tables):
    rows = jobs.movie_stats(tables).collect()
    n = len(rows)
    assert sorted(r.rank_by_avg for r in rows) == list(range(1, n + 1))
    assert sorted(r.rank_by_count for r in rows) == list(range(1, n + 1))
