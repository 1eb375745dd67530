"""Parsing of a movie's packed fields: genre list, release year, short title."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A year is four digits in brackets right after a space; the last such place
# in the title wins, so a greedy prefix is used. (?s) lets titles span lines.
_YEAR_PATTERN = r"(?s)^.* \((\d{4})\)"


def _col(c: "Column | str") -> Column:
    return F.col(c) if isinstance(c, str) else c


def genre_elements(genres: "Column | str" = "genres") -> Column:
    """The genre list of a packed ``A|B|C`` field as an array of strings.

    Trailing pipes are dropped first; what remains is split on every pipe.
    An empty remainder gives an empty array. Inner empty pieces stay
    (``A||B`` gives three elements) and nothing is trimmed or de-duplicated.
    """
    stripped = F.regexp_replace(_col(genres), r"\|+$", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, r"\|", -1)
    )


def release_year(title: "Column | str" = "title", unknown: int = -1) -> Column:
    """Release year cut from ``Name (YYYY)``; ``unknown`` when absent."""
    digits = F.regexp_extract(_col(title), _YEAR_PATTERN, 1)
    return F.coalesce(
        F.when(digits != "", digits.cast("int")), F.lit(unknown).cast("int")
    )


def short_title(title: "Column | str" = "title") -> Column:
    """The title up to, not including, its first ``(``; all of it if none."""
    return F.substring_index(_col(title), "(", 1)


def norm_title(title: "Column | str" = "title") -> Column:
    """Title compared apart from case and white space.

    Leading and trailing white space removed, inner runs collapsed to one
    space and letters lower-cased; accents and punctuation are kept.
    """
    collapsed = F.regexp_replace(_col(title), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))
