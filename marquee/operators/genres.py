"""One row per element of a movie's packed genre list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.movies import genre_elements


def explode_genres(movies: DataFrame, *keep: str, genre_col: str = "genre") -> DataFrame:
    """Each movie row repeated once per genre element, repeats included.

    A movie whose genres give no element (empty, or only pipes) yields no
    row. ``keep`` names the movie columns to carry along; ``movie_id`` is
    always kept.
    """
    cols = ["movie_id", *[c for c in keep if c != "movie_id"]]
    return movies.select(*cols, F.explode(genre_elements("genres")).alias(genre_col))
