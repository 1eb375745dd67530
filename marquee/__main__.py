"""Run one report or job from the command line.

    python -m marquee rankings.age_top_movies /data/movies --param age_code=18 --show 10
    python -m marquee catalogue.genre_counts /data/movies --out /data/reports/genres
    python -m marquee streaming.jobs.stream_movie_stats /data/movies

The first argument names a function as ``module.function`` under
``marquee.plans`` (or ``streaming.jobs.function``); the second is the folder
holding the Parquet tables. Parameters are passed as ``name=value`` and
read as numbers when they look like numbers. ``--out`` writes the result as
Parquet; otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return None if text.lower() == "none" else text


def _function(name: str):
    module_name, _, func = name.rpartition(".")
    package = "marquee" if module_name.startswith("streaming") else "marquee.plans"
    module = importlib.import_module(f"{package}.{module_name}")
    return getattr(module, func)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m marquee", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report", help="module.function, e.g. rankings.age_top_movies")
    parser.add_argument("tables", help="folder holding the Parquet tables")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"marquee {args.report}").getOrCreate()
    result = _function(args.report)(spark, args.tables,
                                    **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
