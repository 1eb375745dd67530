"""Removing false alarms from a scan for secrets.

The scan lists every string that could be a credential: long ones with a digit, and
any value given to a name such as "password". A random forest trained
on labelled findings then tells secrets from identifiers, numbers and long words
by the candidate's length, the changes between kinds of characters in it, how
much of it known words cover, whether it looks like a path, and the words beside
it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sixteen or more characters as credentials use them; one must be a digit.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
DIGIT = re.compile("[0-9]")
CONTEXT = 24
_NAMED = r"(?:key|token|secret|password|passwd|auth|credential)[\"']?\s*[:=]{1,3}>?\s*"
ASSIGNED = rf"(?i){_NAMED}[\"']?$"
# A value given to such a name: all within its quotes, else all up to a space or the next name.
NAME = re.compile(_NAMED, re.IGNORECASE)
QUOTED = re.compile(r"""(["'])((?:\\.|(?!\1)[^\\\n])+)\1""")
UNQUOTED = re.compile(r"""["']?((?:(?![&,;]["']?\w+["']?[:=])\S)+)""")
TRAINING_ROWS = 20_000


def candidates_of(text: str) -> list[tuple[int, str]]:
    """Where each candidate of a text begins, counted from 1, and the candidate: long
    strings with a digit, and whatever is given to the name of a credential."""
    found = {(m.start() + 1, m[0]) for m in CANDIDATE.finditer(text) if DIGIT.search(m[0])}
    at = 0
    while name := NAME.search(text, at):
        at = name.end()
        if value := QUOTED.match(text, at):
            found.add((value.start(2) + 1, value[2]))
            # The quotes may hold further names.
            at += 1
        elif value := UNQUOTED.match(text, at):
            found.add((value.start(1) + 1, value[1].rstrip(",;)]}\"'") or value[1]))
            at = value.end()
    return sorted(found)


def find_candidates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, position, candidate, before, after)`` for every candidate of
    every text: the character at which it begins, counted from 1, and up to
    ``CONTEXT`` characters on either side. Null texts have none. Repeated rows and
    null keys give theirs each; other columns are ignored."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, text in enumerate(batch.column("text").to_pylist()):
                if found := candidates_of(text or ""):
                    at, candidates = zip(*found)
                    before = [text[max(0, a - 1 - CONTEXT):a - 1] for a in at]
                    after = [text[a - 1 + len(c):a - 1 + len(c) + CONTEXT] for a, c in found]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("key").take(pa.array([n] * len(at))), pa.array(at, pa.int32()),
                         *map(pa.array, (candidates, before, after))],
                        ["key", "position", "candidate", "before", "after"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(scan, f"key {kind}, position int, candidate string, before string, after string"
                           ).withColumnRenamed("key", key)


def _changes(text: Column, pair: str) -> Column:
    return F.regexp_count(text, F.lit(pair)) / F.char_length(text)


def features(words: list[str]) -> Column:
    """The forest's inputs for a finding; ``words`` is the dictionary.

    The name of a credential before a finding is not among them: labels often come from
    such names, and the forest is there for the secrets that stand without one."""
    c, before, after = F.col("candidate"), F.col("before"), F.col("after")
    covered = F.regexp_replace(F.lower(c), "|".join(words), "") if words else c
    share = lambda pattern: F.regexp_count(c, F.lit(pattern)) / F.char_length(c)
    flag = lambda column, pattern: F.regexp_like(column, F.lit(pattern)).cast("double")
    return array_to_vector(F.array(*[x.cast("double") for x in (
        F.char_length(c), share("[0-9]"), share("[A-Z]"), share("[a-fA-F0-9]"),
        _changes(c, "(?<=[0-9])[A-Za-z]"), _changes(c, "(?<=[A-Za-z])[0-9]"), _changes(c, "(?<=[a-z])[A-Z]"),
        1 - F.char_length(covered) / F.char_length(c), share("[/.]"), share("[^A-Za-z0-9]"), flag(c, r"^(?:/|\.|www)|\.[a-z]{2,4}$"),
        flag(before, r"[A-Za-z]\s$"), flag(before, r"(?i)\b(?:id|number|file|see|at|page|version)\W*$"),
        flag(after, r"^\s[A-Za-z]"))]))


def train_filter(labelled: DataFrame, words: list[str], rows: int = TRAINING_ROWS,
                 seed: int = 7) -> RandomForestClassificationModel | None:
    """Fit the forest on findings with a ``label`` of 0 or 1: at most ``rows`` of them,
    the same ones in every run. A string counts once however often it was found, and as a
    secret if it was labelled so anywhere. None without labelled findings."""
    once = labelled.where("label is not null").groupBy("candidate").agg(
        F.max(F.struct("label", "before", "after")).alias("found")).select("candidate", "found.*")
    sample = once.orderBy(F.xxhash64(F.lit(seed), "candidate"), "candidate").limit(rows).select(F.col("label").cast("double"), features(words).alias("features")).checkpoint()
    if sample.isEmpty():
        return None
    return RandomForestClassifier(numTrees=30, maxDepth=8, seed=seed).fit(sample)


def score_findings(findings: DataFrame, model: RandomForestClassificationModel | None,
                   words: list[str]) -> DataFrame:
    """The findings with ``score``, the share of the forest's votes for a secret: 0 if
    it was trained without any secret, null without a forest."""
    if model is None:
        return findings.withColumn("score", F.lit(None).cast("double"))
    scored = model.transform(findings.withColumn("features", features(words)))
    return scored.select(*findings.columns, F.coalesce(
        F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)).alias("score"))


def common_words(docs: DataFrame, count: int = 300) -> list[str]:
    """The most frequent words of four to twelve letters, as the dictionary."""
    found = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("\\b([a-z]{4,12})\\b"))).alias("w"))
    return [r["w"] for r in found.groupBy("w").count().orderBy(F.desc("count"), "w").limit(count).collect()]
