"""Delivery-line rules on hand-made lines, one kind of dirt per line.

All lines are invented for the test.
"""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions.movies import genre_elements, release_year
from marquee.functions.parsing import whole_number
from marquee.schema import Tables
from marquee.sources.delivery import classify_lines

LINES = [
    (1, "users.dat", "7::F::25::3::02139"),          # clean
    (2, "users.dat", "8 :: M::18::4::"),              # spaces around the first separator, empty zip
    (3, "users.dat", "x9::F::25::3::1"),              # letter before the id
    (4, "users.dat", "10::F"),                         # cut after two fields
    (5, "users.dat", "   "),                           # only spaces
    (6, "users.dat", ""),                              # empty
    (7, "movies.dat", "5::Name, The (1999)::A|B::extra"),  # extra field
    (8, "movies.dat", "6::Ünïcode: Title (2001)::\r"),     # trailing carriage return, empty genres
    (9, "ratings.dat", "7::5::four::1600000000"),      # a word as rating
    (10, "ratings.dat", "7::5::4.5::1600000000"),      # half star
    (11, "ratings.dat", "7::5::4::99999999999999999999"),  # epoch beyond a long
    (12, "occupations.dat", "2::painter / sculptor "),    # trailing space kept
    (13, "notes.txt", "anything"),                     # unknown file
    (14, "notes.txt", "  "),                           # blank line of an unknown file
    (15, "users.dat", "11::M::99999999999::3::1"),     # age code beyond an int
]


def _tables(spark):
    lines = spark.createDataFrame(LINES, "line_id long, file string, line string")
    return Tables.of(spark, landing_lines=lines)


def test_status_and_reason_per_line(spark):
    got = {r.line_id: (r.status, r.reason) for r in
           classify_lines(_tables(spark).landing_lines).collect()}
    assert got == {
        1: ("accepted", None), 2: ("accepted", None), 3: ("rejected", "bad_number"),
        4: ("rejected", "too_few_fields"), 5: ("blank", None), 6: ("blank", None),
        7: ("accepted", None), 8: ("accepted", None), 9: ("rejected", "bad_number"),
        10: ("accepted", None), 11: ("rejected", "bad_number"), 12: ("accepted", None),
        13: ("rejected", "unknown_file"), 14: ("blank", None),
        15: ("rejected", "bad_number"),
    }


def _genres_spec(text):
    stripped = text.rstrip("|")
    return [] if stripped == "" else stripped.split("|")


def _year_spec(title, unknown=-1):
    matches = list(re.finditer(r" \(([0-9]{4})\)", title))
    return int(matches[-1].group(1)) if matches else unknown


genre_text = st.text(alphabet=st.sampled_from(list("AB |c")), max_size=12)
title_text = st.text(alphabet=st.sampled_from(list("ab (19)2 ")), max_size=20)
number_text = st.text(alphabet=st.sampled_from(list(" -+0123456789a.")), max_size=8)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(genre_text, title_text, number_text), min_size=1, max_size=30))
def test_parsers_follow_their_rules(spark, rows):
    df = spark.createDataFrame(rows, "genres string, title string, n string")
    got = df.select(genre_elements("genres").alias("g"), release_year("title").alias("y"),
                    whole_number(F.col("n"), "int").alias("w")).collect()
    for (genres, title, n), r in zip(rows, got):
        assert r.g == _genres_spec(genres)
        assert r.y == _year_spec(title)
        m = re.fullmatch(r"\s*(-?[0-9]+)\s*", n)
        assert r.w == (int(m.group(1)) if m and -2**31 <= int(m.group(1)) < 2**31 else None)
