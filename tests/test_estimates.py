"""Approximate, sampled and learned reports checked against brute force."""

import math
from collections import Counter

import pytest

from marquee.plans import approx
from marquee.schema import Tables

from .conftest import data_dir, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_approx_distinct_raters_close_to_exact(spark, folder):
    got = {r.movie_id: r.approx_raters for r in
           approx.approx_distinct_raters_per_movie(spark, folder).collect()}
    exact = dict(duck(folder).execute(
        "SELECT movie_id, count(DISTINCT user_id) FROM ratings WHERE rating IS NOT NULL "
        "GROUP BY movie_id").fetchall())
    assert set(got) == set(exact)
    errors = [abs(got[m] - n) / n for m, n in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_heavy_hitters_bounds(spark, folder):
    got = {r.movie_id: r.approx_count for r in
           approx.approx_heavy_hitter_movies(spark, folder).collect()}
    con = duck(folder)
    counts = dict(con.execute("SELECT movie_id, count(*) FROM ratings WHERE rating IS NOT NULL "
                              "GROUP BY movie_id").fetchall())
    n = sum(counts.values())
    for m, c in counts.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.009 * n:
            assert m not in got
    for m, c in got.items():
        assert abs(c - counts[m]) <= 0.001 * n


def test_approx_percentiles_rank_error(spark, folder):
    got = approx.approx_median_rating_per_genre(spark, folder).collect()
    con = duck(folder)
    rows = con.execute(r"""
        WITH g AS (SELECT movie_id, unnest(CASE WHEN regexp_replace(genres, '\|+$', '') = ''
                   THEN []::VARCHAR[] ELSE string_split(regexp_replace(genres, '\|+$', ''), '|')
                   END) AS genre FROM movies)
        SELECT g.genre, r.rating FROM ratings r JOIN g ON g.movie_id = r.movie_id
        WHERE r.rating IS NOT NULL""").fetchall()
    values = {}
    for genre, rating in rows:
        values.setdefault(genre, []).append(rating)
    assert {r.genre for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.genre])
        n = len(vs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in vs
            lo = sum(x < v for x in vs)
            hi = sum(x <= v for x in vs)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_sample_counts_membership_and_seed(spark, folder):
    one = approx.sample_ratings_per_movie(spark, folder, k=20, seed=11).collect()
    two = approx.sample_ratings_per_movie(spark, folder, k=20, seed=11).collect()
    assert Counter(map(tuple, one)) == Counter(map(tuple, two))
    con = duck(folder)
    source = Counter((u, m, r, ts.replace(tzinfo=None)) for (u, m, r, ts) in con.execute(
        "SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL"
    ).fetchall())
    per_movie = Counter()
    for (_, m, _, _), c in source.items():
        per_movie[m] += c
    picked = Counter((r.user_id, r.movie_id, r.rating, r.rated_at.replace(tzinfo=None))
                     for r in one)
    got_per_movie = Counter(r.movie_id for r in one)
    for m, n in per_movie.items():
        assert got_per_movie[m] == min(20, n)
    for row, c in picked.items():
        assert c <= source[row]


def test_movies_with_few_raters_are_counted_exactly(spark):
    ratings = spark.range(50 * 300).selectExpr(
        "id AS user_id", "id % 50 AS movie_id", "4.0D AS rating", "timestamp'2021-01-01' AS rated_at")
    got = approx.approx_distinct_raters_per_movie(spark, Tables.of(spark, ratings=ratings)).collect()
    assert {(r.movie_id, r.approx_raters) for r in got} == {(m, 300) for m in range(50)}
