"""Predictor comparison, cohort cube, figures as known at a moment, and title matching against plain versions."""

import math
import tempfile
from datetime import date, datetime, timezone

import pytest

from marquee.functions.movies import norm_title
from marquee.plans import as_known, cohort_months, history, title_matching
from marquee.schema import MOVIES, Tables

from .conftest import data_dir, duck


@pytest.mark.parametrize("first,last", [(None, None), (date(2020, 3, 1), date(2020, 5, 1)), (date(1990, 1, 1), date(1990, 2, 1))])
def test_cohort_cube_counts_are_exact_and_raters_close(spark, first, last):
    folder = data_dir("odd")
    span = f"BETWEEN '{first or date(1, 1, 1)}' AND '{last or date(9000, 1, 1)}'"
    expected = {tuple(r[:3]): r[3:] for r in duck(folder).execute(
        "SELECT gender, age_code, occupation_id, count(*), avg(rating), count(DISTINCT user_id) "
        "FROM ratings JOIN users USING (user_id) WHERE rating IS NOT NULL "
        f"AND date_trunc('month', rated_at AT TIME ZONE 'UTC') {span} "
        "GROUP BY CUBE (gender, age_code, occupation_id) HAVING count(*) > 0").fetchall()}
    cube = cohort_months.cohort_cube_by_month(spark, folder, first, last, tempfile.mkdtemp(prefix="marquee-cube-"))
    got = {tuple(r[:3]): r[3:] for r in cube.collect()}
    assert set(got) == set(expected)
    for cohort, (count, mean, raters) in expected.items():
        assert got[cohort][0] == count and math.isclose(got[cohort][1], mean, rel_tol=1e-9)
        assert abs(got[cohort][2] - raters) <= 0.05 * raters


def test_only_changed_months_are_counted_again(spark):
    root = tempfile.mkdtemp(prefix="marquee-months-")
    users = spark.createDataFrame([(1, "F", 18, 1), (2, "M", 25, 1)], "user_id long, gender string, age_code int, occupation_id int")

    def refreshed(*ratings):
        log = spark.createDataFrame([(u, 5, 4.0, datetime(2021, m, 2, tzinfo=timezone.utc)) for u, m in ratings],
                                    "user_id long, movie_id long, rating double, rated_at timestamp")
        table = cohort_months.refresh_cohort_months(spark, Tables.of(spark, users=users, ratings=log), root)
        files = {f.split("month=")[1].split("/")[0]: f for f in table.inputFiles() if "month=" in f}
        total = [tuple(r) for r in cohort_months.cohort_cube(table).where("gender is null and age_code is null and occupation_id is null").collect()]
        return files, total

    files, total = refreshed((1, 1), (2, 2))
    assert total == [(None, None, None, 2, 4.0, 2)]
    later, total = refreshed((1, 1), (2, 2), (1, 2))
    assert total == [(None, None, None, 3, 4.0, 2)]
    assert later["2021-01-01"] == files["2021-01-01"] and later["2021-02-01"] != files["2021-02-01"]
    assert refreshed((2, 2), (1, 2))[1] == [(None, None, None, 2, 4.0, 2)]


def test_figures_known_at_a_moment_equal_those_of_rows_arrived_by_then(spark):
    folder = data_dir("odd")
    versions = as_known.movie_day_stats_as_known(spark, folder, tempfile.mkdtemp(prefix="marquee-known-"))
    for moment in (datetime(2022, 1, 4, 12, tzinfo=timezone.utc), datetime(2022, 1, 9, tzinfo=timezone.utc)):
        got = sorted(tuple(r) for r in as_known.known_at(versions, moment).collect())
        expected = duck(folder).execute(
            "SELECT movie_id, CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS d, count(*), avg(rating) FROM rating_feed "
            f"WHERE rating IS NOT NULL AND arrived_at <= TIMESTAMPTZ '{moment.isoformat()}' GROUP BY ALL ORDER BY ALL").fetchall()
        assert [r[:3] for r in got] == [r[:3] for r in expected] and got
        assert all(math.isclose(a[3], b[3]) for a, b in zip(got, expected))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_close_titles_match_comparing_all_pairs(spark, edits):
    """Made-up titles: misspelled, cut, doubled and very short ones, and some with other numbers."""
    old = ["Río Grande (1950)", "Rocky 2 (1979)", "Rocky 3 (1982)", "ab", "abc", "É", "The  Sea", "the sea", "Ocean's Eleven (2001)", " "]
    new = ["Rio Grande (1950)", "Ro Grande (1950)", "Rocky 2 (1982)", "Rocky II (1979)", "ba", "a", "x", "THE SEAS", "thesea",
           "Oceans Eleven (2001)", "Ocean's Elevn (2001)", "xOcean's Eleven (2001)y", "", "Grande Río (1950)", "Rocky  2  (1979)"]
    tables = [spark.createDataFrame([(i, t, "") for i, t in enumerate(x)], MOVIES) for x in (old, new)]
    names = [[r[0] for r in t.orderBy("movie_id").select(norm_title("title")).collect()] for t in tables]
    expected = {}
    for name in {n for n in names[1] if n}:
        digits = [c for c in name if c in "0123456789"]
        close = [(edit_distance(name, o), i) for i, o in enumerate(names[0]) if o and [c for c in o if c in "0123456789"] == digits]
        if close and min(close)[0] <= edits:
            expected[name] = min(close)
    found = title_matching.close_titles(title_matching._titles(tables[1]), title_matching._titles(tables[0]), edits)
    assert {r["name"]: (r["edits"], r["match"]["movie_id"]) for r in found.collect()} == expected


def test_every_new_movie_is_reported(spark):
    got = title_matching.match_new_titles(spark, data_dir("odd"), out_dir=tempfile.mkdtemp(prefix="marquee-match-")).collect()
    assert got and len({r["movie_id"] for r in got}) == len(got)
    assert all((r["match_id"] is None) == (r["edits"] is None) for r in got)


def test_history_features_read_the_log_once(spark, tmp_path):
    spark.range(1000).selectExpr("id % 30 AS user_id", "id % 7 AS movie_id", "double(id % 5) AS rating",
                                 "timestamp_seconds(1600000000 + id * 9000) AS rated_at").write.parquet(f"{tmp_path}/log")
    found = history.rating_history_features(spark, Tables.of(spark, ratings=spark.read.parquet(f"{tmp_path}/log")))
    assert len(found.collect()) == 1000
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1
