"""marquee: movie-rating analytics on Spark.

Reports, load jobs, data-quality checks, models and streaming jobs over four
tables (occupations, users, movies, ratings) plus raw text deliveries. Every
report is a lazy DataFrame built from Spark's own operators; jobs that write
outputs take their destination as an argument.
"""

from marquee.schema import Tables

__all__ = ["Tables"]
