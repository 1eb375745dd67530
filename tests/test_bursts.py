import datetime as dt
import itertools
import random

import numpy as np

from marquee.plans.bursts import burst_days, movie_interest_bursts
from marquee.schema import RATINGS, Tables


def test_best_states_of_all_series():
    rng = random.Random(3)
    for _ in range(150):
        totals = np.array([rng.randint(20, 40) for _ in range(9)])
        counts = np.array([rng.choice([0, 1, 2, 9, 15]) for _ in totals])
        counts[0] += 1
        cost = rng.choice([0.5, 2.0, 6.0])
        found, gain = burst_days(counts, totals, 3.0, cost)

        def worth(states):
            entries = sum(b and not a for a, b in zip((False, *states), states))
            return sum(g for g, inside in zip(gain, states) if inside) - cost * entries

        assert np.isclose(worth(found), max(map(worth, itertools.product([False, True], repeat=9))))


def test_one_movie_bursts_and_a_busy_day_is_none(spark):
    start, rows = dt.datetime(2021, 1, 1, 12), []
    for day in range(30):
        at = start + dt.timedelta(days=day)
        busy = 5 if day == 20 else 1
        rows += [(n, 1, 4.0, at) for n in range(40 if day in (10, 11) else 2 * busy)]
        rows += [(n, 2, 3.0, at) for n in range(60 * busy)]
    rows += [(1, 1, None, start), (1, None, 3.0, start), (1, 3, 3.0, None)]
    found = movie_interest_bursts(spark, Tables.of(spark, ratings=spark.createDataFrame(rows, RATINGS))).collect()
    assert [(r.movie_id, r.first_day, r.last_day, r.rating_count) for r in found] == [
        (1, dt.date(2021, 1, 11), dt.date(2021, 1, 12), 80)]
    assert found[0].strength > 0 and found[0].usual_count < 20


def test_a_lone_movie_and_an_empty_log_have_no_bursts(spark):
    for rows in ([(1, 1, 4.0, dt.datetime(2021, 1, d)) for d in range(1, 9)], []):
        assert movie_interest_bursts(spark, Tables.of(spark, ratings=spark.createDataFrame(rows, RATINGS))).collect() == []


def test_many_movies_at_once_get_the_states_of_each_alone(spark):
    rng = np.random.default_rng(5)
    totals, counts = rng.integers(200, 400, 60), rng.poisson(3, (40, 60))
    counts[:, 20:24] *= rng.integers(1, 9, (40, 1))
    found, gain = burst_days(counts, totals, 3.0, 4.0)
    assert found.any() and not found.all()
    for movie, inside, more in zip(counts, found, gain):
        alone = burst_days(movie, totals, 3.0, 4.0)
        assert (alone[0] == inside).all() and np.array_equal(alone[1], more)
