"""SQL text stored beside the reports.

Each ``<report>.sql`` file states in plain SQL, with default parameters,
what the report of that name returns. It runs unchanged on DuckDB over the
same tables registered as views, which is how the test suite checks the
Spark plans. Batch reports keep theirs in ``marquee.plans``, streaming jobs
(whose final result is stated) in ``marquee.streaming``.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("marquee.plans", "marquee.streaming")


def _files():
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                yield entry


def report_sql(name: str) -> str:
    """The SQL statement of one report, by report name."""
    for entry in _files():
        if entry.name == f"{name}.sql":
            return entry.read_text()
    raise KeyError(name)


def report_sql_names() -> list[str]:
    return sorted(entry.name[:-4] for entry in _files())
