"""Line-first cleaning of documents.

Every line is judged by rules on punctuation, navigation and boilerplate, together
with the lines over which its sentence is wrapped. Lines that fail are removed, and a document that loses too much
of its text that way is rejected whole. Base figures of the untouched text
(length, symbols, repeated lines, repeated passages) reject a document before
its lines are looked at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from marquee.llm.words import runs, words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
# Marks that end a sentence in the scripts of the world, and what may close after them.
_WIDE = "。！？｡．"
_MARKS = (".!?…‼‽⁇-⁉;։؝-؟۔܀-܂߹।॥෴།༎"
          "၊။።፧፨᙮᜵᜶។៕᠃᠉᥄᥅᪨-᪫᭚᭛"
          "᭞᭟᰻᰼᱾᱿꓿꘎꘏꡶꡷꣎꣏꤯꧈꧉꩝-꩟꯫")
_CLOSING = "['\"’”“‘»«›‹)\\]」』）】》]*"
SENTENCE_END = re.compile(f"[{_MARKS}{_WIDE}:;：；؛]{_CLOSING}$")
SENTENCE_WITHIN = re.compile(f"[{_MARKS}]{_CLOSING}\\s|[{_WIDE}]")
# What moves to the next line as a whole where text is wrapped: a word, or a sign of Chinese or Japanese.
WRAPPED = re.compile(r"[぀-ヿ㐀-鿿]|\S+")
NAVIGATION_MARK = re.compile(r"(?:^|\s)(?:[|>»›•·/]|::|-{2,})(?=\s|$)")
# Phrases that belong to a site and not to an article.
BOILERPLATE = re.compile(
    r"all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|"
    r"enable javascript|accept cookies|subscribe to our newsletter|back to top|"
    r"share this (?:page|article)|click here", re.IGNORECASE)


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; shares are of words unless said otherwise."""

    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8
    max_lost_share: float = 0.3
    heading_words: int = 10
    max_symbol_share: float = 0.1
    min_navigation_marks: int = 3


def line_failure(line: str, words: int, rules: QualityRules) -> str | None:
    """The rule that a line with ``words`` words breaks whatever stands around it, or None."""
    if len(NAVIGATION_MARK.findall(line)) >= rules.min_navigation_marks:
        return "navigation"
    if len(SYMBOL.findall(line)) > rules.max_symbol_share * words + 1:
        return "boilerplate"
    if words >= 4 and line.upper() == line and line.lower() != line:
        return "boilerplate"
    return None


def sentence_failure(text: str, words: int, rules: QualityRules) -> str | None:
    """The rule that a line, or the lines over which a sentence is wrapped, breaks, or None."""
    if words < 2 * rules.heading_words and BOILERPLATE.search(text):
        return "boilerplate"
    stripped = text.rstrip()
    if not SENTENCE_END.search(stripped[-8:]) and (
            words < rules.heading_words or not SENTENCE_WITHIN.search(stripped)):
        return "punctuation"
    return None


def full_lines(lines: list[str]) -> set[int]:
    """The lines of a paragraph in which the first word of the next had no room."""
    width = max(map(len, lines), default=0)
    return {n for n, (line, after) in enumerate(zip(lines, lines[1:]))
            if len(line) + 1 + len(WRAPPED.match(after)[0]) > width}


def wrapped_sentences(paragraphs: list[list[str]]) -> Iterator[tuple[int, range]]:
    """The lines of each paragraph in runs, each up to the end of a sentence.

    A line goes on in the next one if that begins in lower case, or if the line is
    full. The longest line of a paragraph is always full, so before a capital this
    counts only in a text with more full lines."""
    full = [full_lines(lines) for lines in paragraphs]
    wrapped = sum(map(len, full)) > 1
    for k, lines in enumerate(paragraphs):
        start = 0
        for n, line in enumerate(lines):
            first = lines[n + 1][0] if n + 1 < len(lines) else ""
            if (not first or SENTENCE_END.search(line[-8:])
                    or not (first.islower() and len(line.split()) >= 4)
                    and not (n in full[k] and (wrapped or not first.isupper()))):
                yield k, range(start, n + 1)
                start = n + 1


def clean_lines(text: str, rules: QualityRules) -> tuple[str, int, int, int]:
    """The text without failing lines, its words, the words removed, and how
    many lines with a word equal an earlier line. A repeated line is removed as
    boilerplate; lines without a word stay. Wrapped lines are judged together."""
    lines, seen = text.split("\n"), set()
    counts = [len(WORD.findall(line)) for line in lines]
    stays = [not words for words in counts]
    repeats, paragraphs = 0, [[]]
    for n, (line, words) in enumerate(zip(lines, counts)):
        again = bool(words) and line in seen
        seen.add(line)
        repeats += again
        if words and line.strip() and not again and not line_failure(line, words, rules):
            paragraphs[-1].append(n)
        elif paragraphs[-1]:
            paragraphs.append([])
    for k, run in wrapped_sentences([[lines[n].strip() for n in paragraph] for paragraph in paragraphs]):
        members = paragraphs[k][run.start:run.stop]
        if not sentence_failure("\n".join(lines[n] for n in members), sum(counts[n] for n in members), rules):
            for n in members:
                stays[n] = True
    remaining = sum(words for words, stay in zip(counts, stays) if stay)
    return ("\n".join(line for line, stay in zip(lines, stays) if stay), remaining,
            sum(counts) - remaining, repeats)


def repeated_words(hashes: np.ndarray, window: int) -> int:
    """How many words lie in a run of ``window`` words that the text has twice
    or more."""
    grams = runs(hashes, window)
    order = np.sort(grams)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(grams, twice))
    marks = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(marks, at, 1)
    np.add.at(marks, at + window, -1)
    return int((np.cumsum(marks)[:-1] > 0).sum())


FIGURES = (*(StructField(name, LongType()) for name in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    StructField("base_failed", BooleanType()), StructField("kept", BooleanType()),
    StructField("lost_words", LongType()), StructField("clean_text", StringType()))


def judge_documents(docs: DataFrame, rules: QualityRules = QualityRules(),
                    with_text: bool = True, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per input row: ``key``, figures of the text, whether the document
    is kept, and (``with_text``) the text without its failing lines.

    A null or empty text has no words and is rejected. Rows are judged one by
    one without a shuffle, so repeated rows and null keys give a row each, and
    other columns are ignored whatever their names.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = StructType([rows.schema["key"], *FIGURES])
    arrow_types = to_arrow_schema(StructType(list(FIGURES)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for words in words_of(texts):
                count = len(words.bounds) - 1
                out = []
                for t in range(count):
                    value = texts[words.first + t].as_py() or ""
                    hashes = words.hashes[words.bounds[t]:words.bounds[t + 1]]
                    n = len(hashes)
                    repeated = repeated_words(hashes, rules.repeat_window)
                    cleaned, remaining, lost, repeats = clean_lines(value, rules)
                    failed = (n < rules.min_words
                              or 100 * repeated > rules.max_repeat_percent * n)
                    kept = (not failed and lost <= rules.max_lost_share * n
                            and remaining >= rules.min_words)
                    separators = sum(map(value.count, " \t\n\v\f\r"))
                    out.append((n, len(value) - separators, len(SYMBOL.findall(value)), repeats,
                                repeated, failed, kept, lost, cleaned if with_text else None))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(words.first, count),
                     *map(pa.array, zip(*out), arrow_types.types)],
                    ["key", *arrow_types.names])

    return rows.mapInArrow(judge, schema).withColumnRenamed("key", key)


def quality_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict for every document of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return judge_documents(docs, with_text=False).drop("clean_text", "lost_words")


def keep_clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass, without their failing lines; ``n_chars`` follows
    the shorter text. Columns and their order stay those of ``docs``."""
    others = F.struct(*[F.col(name) for name in docs.columns if name != "text"])
    judged = judge_documents(docs.select(others.alias("row"), "text"), rules, key="row")
    return judged.where("kept").select(*[
        F.col("clean_text").alias(name) if name == "text"
        else F.char_length("clean_text").cast(docs.schema[name].dataType).alias(name)
        if name == "n_chars" else F.col("row")[name].alias(name) for name in docs.columns])
