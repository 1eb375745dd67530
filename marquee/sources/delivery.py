"""Raw text deliveries: ``::``-separated lines of the four source files.

A delivery arrives as rows of (line_id, file, line). Each line is read
after removing one trailing carriage return and split on every ``::``.
Blank lines (empty or only white space) carry nothing. A line is accepted
when it has at least the file's fields and every number in it parses; extra
fields are ignored and text fields are kept exactly as written. Anything
else is rejected with a reason, so no line is silently lost.

Parsing is per row with Spark's own string functions, so a delivery of any
size is split across tasks like any other scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.parsing import decimal_number, whole_number

Parser = Callable[[Column], Column]

# Largest number of seconds whose microseconds still fit a timestamp.
MAX_EPOCH_SECONDS = 9_223_372_036_854


def _text(field: Column) -> Column:
    return field


def _text_or_null(field: Column) -> Column:
    return F.when(field != "", field)


def _bigint(field: Column) -> Column:
    return whole_number(field, "bigint")


def _int(field: Column) -> Column:
    return whole_number(field, "int")


def _epoch(field: Column) -> Column:
    """Whole seconds since the epoch that a timestamp can hold."""
    seconds = whole_number(field, "bigint")
    return F.when(seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)


@dataclass(frozen=True)
class LineFormat:
    """Field layout of one source file: (column, parser, is_number) in order.

    A number parser returns NULL for text that is not a valid number, which
    rejects the line; text parsers never reject.
    """

    file: str
    fields: tuple[tuple[str, Parser, bool], ...]

    @property
    def width(self) -> int:
        return len(self.fields)


USERS_DAT = LineFormat("users.dat", (
    ("user_id", _bigint, True),
    ("gender", _text, False),
    ("age_code", _int, True),
    ("occupation_id", _int, True),
    ("zip_code", _text_or_null, False),
))
MOVIES_DAT = LineFormat("movies.dat", (
    ("movie_id", _bigint, True),
    ("title", _text, False),
    ("genres", _text, False),
))
RATINGS_DAT = LineFormat("ratings.dat", (
    ("user_id", _bigint, True),
    ("movie_id", _bigint, True),
    ("rating", decimal_number, True),
    ("epoch_seconds", _epoch, True),
))
OCCUPATIONS_DAT = LineFormat("occupations.dat", (
    ("occupation_id", _int, True),
    ("occupation", _text, False),
))

FORMATS: dict[str, LineFormat] = {f.file: f for f in
                                  (USERS_DAT, MOVIES_DAT, RATINGS_DAT, OCCUPATIONS_DAT)}


def _content(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def _is_blank(content: Column) -> Column:
    return content.rlike(r"(?U)^\s*\z")


def _fields(content: Column) -> Column:
    return F.split(content, "::", -1)


def _parsed(fmt: LineFormat, fields: Column) -> list[Column]:
    return [parse(F.get(fields, i)).alias(name)
            for i, (name, parse, _) in enumerate(fmt.fields)]


def _numbers_ok(fmt: LineFormat, fields: Column) -> Column:
    checks = [parse(F.get(fields, i)).isNotNull()
              for i, (_, parse, number) in enumerate(fmt.fields) if number]
    ok = F.lit(True)
    for c in checks:
        ok = ok & c
    return ok


def classify_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Every delivery line with ``status`` (blank, accepted or rejected) and,
    for rejected lines, ``reason``: unknown_file, too_few_fields or bad_number.
    ``keep`` names further columns to carry along."""
    content = _content(F.col("line"))
    fields = _fields(content)
    status = F.lit("rejected")
    reason = F.lit("unknown_file")
    known = F.lit(False)
    for fmt in FORMATS.values():
        is_file = F.col("file") == F.lit(fmt.file)
        known = known | is_file
        wide = F.size(fields) >= fmt.width
        ok = wide & _numbers_ok(fmt, fields)
        status = F.when(is_file & ok, F.lit("accepted")).otherwise(status)
        reason = F.when(is_file & ~wide, F.lit("too_few_fields")).when(
            is_file & wide, F.lit("bad_number")).otherwise(reason)
    status = F.when(_is_blank(content), F.lit("blank")).otherwise(status)
    return lines.select("line_id", "file", "line", *keep, status.alias("status"),
                        F.when(status == "rejected", reason).alias("reason"))


def typed_fields(lines: DataFrame, fmt: LineFormat) -> DataFrame:
    """``line``, the file's typed columns and ``accepted`` for every line that is
    not blank. Each field is parsed once; what comes of it also settles
    whether the line is accepted."""
    content = _content(F.col("line"))
    cut = lines.where(~_is_blank(content)).select("line", _fields(content).alias("_fields"))
    parsed = cut.select("*", *_parsed(fmt, F.col("_fields")))
    accepted = F.size("_fields") >= fmt.width
    for name, _, number in fmt.fields:
        if number:
            accepted = accepted & F.col(name).isNotNull()
    return parsed.withColumn("accepted", accepted).drop("_fields")


# Pieces of UTF-16LE text in hexadecimal: a plain unit, or a surrogate pair.
UTF16_CHARACTERS = r"\G(?:..(?:[0-9A-CEF].|D[0-7])|..D[89AB]..D[C-F])"


def decode_lines(lines: DataFrame) -> DataFrame:
    """``lines(charset, raw)`` with the text of ``raw`` in ``line``: NULL, and
    the reason in ``damage``, if the encoding is unknown or has no such bytes.

    Spark repairs some bytes and fails on others, so they are checked before.
    """
    raw, charset = F.col("raw"), F.col("charset")
    valid = {
        "ISO-8859-1": F.lit(True),
        "UTF-8": F.is_valid_utf8(raw.cast("string")),
        "UTF-16LE": F.regexp_replace(F.hex(raw), UTF16_CHARACTERS, "") == "",
    }
    line, damage = F.lit(None).cast("string"), F.lit("unknown_charset")
    for name, good in valid.items():
        line = F.when((charset == name) & good, F.decode(raw, name)).otherwise(line)
        damage = F.when(charset == name, F.when(~good, "bad_encoding")).otherwise(damage)
    return lines.withColumn("line", line).withColumn("damage", damage)


def parse_lines(lines: DataFrame, fmt: LineFormat) -> DataFrame:
    """Accepted lines of one file as typed rows, keyed by ``line_id``."""
    content = _content(F.col("line"))
    fields = _fields(content)
    mine = lines.where(F.col("file") == F.lit(fmt.file))
    accepted = ~_is_blank(content) & (F.size(fields) >= fmt.width) & _numbers_ok(fmt, fields)
    typed = mine.where(accepted).select("line_id", *_parsed(fmt, fields))
    if fmt is RATINGS_DAT:
        typed = typed.select("line_id", "user_id", "movie_id", "rating",
                             F.timestamp_seconds("epoch_seconds").alias("rated_at"))
    return typed


def rejected_lines(lines: DataFrame, files: tuple[str, ...] | None = None) -> DataFrame:
    """Lines that are neither blank nor accepted, with the reason; restricted
    to ``files`` when given."""
    tagged = classify_lines(lines)
    if files is not None:
        tagged = tagged.where(F.col("file").isin(*files))
    return tagged.where(F.col("status") == "rejected").select("line_id", "file", "line",
                                                              "reason")
