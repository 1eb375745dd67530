"""Reusable DataFrame building blocks shared by the reports."""

from marquee.operators.cohort import cohort_ratings, rated
from marquee.operators.genres import explode_genres
from marquee.operators.ranking import top_k, top_k_per_group

__all__ = [
    "cohort_ratings",
    "explode_genres",
    "rated",
    "top_k",
    "top_k_per_group",
]
