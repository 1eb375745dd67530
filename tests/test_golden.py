"""Reports on a tiny hand-made data set whose answers can be checked by eye.

All rows are invented for the test. They cover an unknown occupation, a user
without ratings, titles without a usable year or with two, an unrated movie,
a repeated rating, and ratings of an unknown user and an unknown movie.
"""

import os
import tempfile

import pytest
from pyspark.errors import PySparkException

from marquee.plans import  rankings
from marquee.sources import text

OCCUPATIONS = ["0::other", "1::teacher/tutor", "2::pilot"]
USERS = ["1::F::1::1::02139", "2::M::1::0::10001-1234", "3::M::25::1::94110",
         "18::F::56::0::00501", "20::M::25::9::60601", "21::F::1::0::73301"]
MOVIES = ["1::Harbor Lights (1995)::Drama|Comedy", "2::Nuit, La (The Night) (1954)::Drama",
          "9::Tight(1995)::Comedy", "10::Orbit: Part II (1984) (2001)::Sci-Fi|Children's",
          "11::Plain::Drama", '12::"Café" Nobody Saw (1995)::Comedy']
RATINGS = ["1::1::5::100", "1::9::5::101", "1::2::2::102", "2::1::5::103", "2::10::5::104",
           "2::11::3::105", "3::1::2::106", "3::2::4::107", "18::2::3::108", "18::2::5::109",
           "18::99::4::110", "20::11::1::111", "77::1::4::112"]


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="marquee-golden-")
    _write(folder, "occupations.dat", OCCUPATIONS)
    _write(folder, "users.dat", USERS)
    _write(folder, "movies.dat", MOVIES)
    _write(folder, "ratings.dat", RATINGS)
    return text.load_text_tables(spark, folder)


def ids(df, col="movie_id"):
    return [r[col] for r in df.collect()]


def test_best_rated_and_most_watched(spark, tables):
    assert ids(rankings.top_rated_ids(spark, tables)) == [9, 10, 1, 99, 2, 11]
    assert ids(rankings.top_rated_movies(spark, tables)) == [9, 10, 1, 2, 11]
    assert ids(rankings.top_rated_catalog(spark, tables, k=None)) == [9, 10, 1, 2, 11, 12]
    assert ids(rankings.most_watched_ids(spark, tables)) == [1, 2, 11, 9, 10, 99]
    assert ids(rankings.most_watched_movies(spark, tables)) == [1, 2, 11, 9, 10]
    catalog = rankings.most_watched_catalog(spark, tables, k=None).collect()
    assert [r.movie_id for r in catalog] == [1, 2, 11, 9, 10, 12]
    assert catalog[-1].rating_count == 0 and catalog[-1].rating_avg is None


def _per_gender(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.gender, []).append(r.movie_id)
    return out


def test_gender_rankings_use_their_own_ratings(spark, tables):
    assert _per_gender(rankings.gender_top_by_sum(spark, tables)) == {
        "F": [2, 1, 9, 99], "M": [1, 10, 2, 11]}
    assert _per_gender(rankings.gender_top_movies(spark, tables)) == {
        "F": [1, 9, 2], "M": [10, 2, 1, 11]}
    assert _per_gender(rankings.gender_top_ids(spark, tables)) == {
        "F": [1, 9, 99, 2], "M": [10, 2, 1, 11]}


def test_age_band_reports(spark, tables):
    assert ids(rankings.age_top_ids(spark, tables)) == [1, 9, 10, 11, 2]
    assert ids(rankings.age_top_movies(spark, tables)) == [1, 10, 9, 11, 2]
    shorts = [r.short_title for r in rankings.age_top_short_titles(spark, tables).collect()]
    assert shorts == ["Harbor Lights ", "Tight", "Orbit: Part II ", "Plain", "Nuit, La "]
    assert rankings.age_user_count(spark, tables).first().user_count == 3
    assert rankings.age_rating_count(spark, tables).first().rating_count == 6
    assert ids(rankings.age_top_raters(spark, tables), "user_id") == [2, 1]


def test_loader_accepts_extra_fields_and_empty_title(spark):
    folder = tempfile.mkdtemp(prefix="marquee-loader-")
    _write(folder, "movies.dat", ["2::X (1991)::A::extra", "4::::A", "", "   "])
    rows = text.load_movies(spark, os.path.join(folder, "movies.dat")).collect()
    assert sorted((r.movie_id, r.title, r.genres) for r in rows) == [(2, "X (1991)", "A"),
                                                                      (4, "", "A")]


@pytest.mark.parametrize("bad", ["3::short", "x::bad::A"])
def test_loader_fails_on_malformed_lines(spark, bad):
    folder = tempfile.mkdtemp(prefix="marquee-loader-")
    _write(folder, "movies.dat", ["1::Fine (2000)::A", bad])
    movies = text.load_movies(spark, os.path.join(folder, "movies.dat"))
    with pytest.raises(PySparkException):
        movies.collect()
    with pytest.raises(PySparkException):
        movies.where("movie_id > 0").collect()
    dropped = text.load_movies(spark, os.path.join(folder, "movies.dat"), on_bad="drop")
    assert [r.movie_id for r in dropped.collect()] == [1]


def test_scan_lines_counts_blank_lines(spark):
    folder = tempfile.mkdtemp(prefix="marquee-loader-")
    _write(folder, "occupations.dat", ["0::other", "", "1::x"])
    assert text.scan_lines(spark, os.path.join(folder, "occupations.dat")).count() == 3
