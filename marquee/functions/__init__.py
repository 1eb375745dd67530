"""Column expressions over the raw movie and rating fields.

All are built from Spark's own functions, so they run inside whole-stage
code generation and Catalyst can fold, push down and prune around them.
"""

from marquee.functions.movies import (
    genre_elements,
    norm_title,
    release_year,
    short_title,
)

__all__ = [
    "genre_elements",
    "norm_title",
    "release_year",
    "short_title",
]
