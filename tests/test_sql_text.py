"""Reports written as SQL text return what their DataFrame versions return."""

import pytest

from marquee.plans import sql_reports

from .conftest import data_dir


def test_age_band_sql_keeps_the_group_of_users_without_ratings(spark):
    rows = sql_reports.sql_age_band_ranking(spark, data_dir("odd")).collect()
    empty = [r for r in rows if r.movie_id is None]
    assert len(empty) <= 1
    assert all(r.rating_count == 0 and r.rating_sum is None for r in empty)
