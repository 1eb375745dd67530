"""The command-line runner runs a report by name and writes or prints it."""

import os
import tempfile

from marquee.__main__ import main

from .conftest import data_dir


def test_runner_writes_a_report(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="marquee-cli-"), "genres")
    main(["catalogue.genre_counts", data_dir("sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["genre", "movie_count"] and written.count() > 0


def test_runner_passes_parameters_and_prints(spark, capsys):
    main(["rankings.age_top_movies", data_dir("sf0.001"), "--param", "age_code=25",
          "--param", "k=3", "--show", "3"])
    printed = capsys.readouterr().out
    assert "movie_id" in printed and "rating_avg" in printed
