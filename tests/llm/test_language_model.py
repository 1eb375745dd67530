import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marquee.llm.language_model import ORDER, ContextMixing, Mixer, context_key, score_texts
from tests.llm.brute import WORD, lower_ascii

QUICK = ContextMixing(block_bytes=3000, steps=30)


def documents():
    """Made-up texts over few words, with some odd ones."""
    r = np.random.default_rng(3)
    words = ["the", "of", "river", "stone", "Über", "runs", "slowly", "under"]
    texts = [" ".join(r.choice(words, r.integers(1, 60))) for _ in range(200)]
    texts += ["", None, " \n\t ", "The  the\nTHE", "unseen zebra", "x" * 5000, "word " * 3000]
    rows = list(enumerate(texts))
    return rows + [rows[5], (None, "the river")]


def test_word_frequencies_match_a_plain_count(spark):
    rows = documents()
    df = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, score string")
    got = score_texts(df, F.col("doc_id") % 3 == 1, QUICK).collect()
    tokens = [(i, [*WORD.findall(lower_ascii(t or "")), None]) for i, t in rows]
    known = Counter(w for i, found in tokens if i is None or i % 3 != 1 for w in found)
    total, types = sum(known.values()), len(known)
    expected = sorted((str(i), len(found), sum(known[w] > 0 for w in found),
                       round(sum(math.log10((known[w] + 1) / (total + types + 1)) for w in found), 6))
                      for i, found in tokens)
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in got) == expected
    assert {r["train_tokens"] for r in got} == {total}
    assert all(r["score"] < 0 and math.isfinite(r["score"]) for r in got)


def test_text_like_the_corpus_is_likelier_than_shuffled_letters(spark):
    r = np.random.default_rng(5)
    rows = [(i, t or "") for i, t in documents()[:200]]
    odd = [(1000 + i, "".join(r.permutation(list(t)))) for i, t in rows if i % 3 == 1]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string")
    held_out = (F.col("doc_id") % 3 == 1) | (F.col("doc_id") >= 1000)
    found = {r["doc_id"]: r["score"] for r in score_texts(df, held_out, QUICK).collect()}
    pairs = [(found[i], found[1000 + i]) for i, t in rows if i % 3 == 1 and len(t) > 20]
    assert pairs and all(a > b for a, b in pairs)


def test_bytes_after_a_context_have_a_total_probability_of_one():
    r = np.random.default_rng(1)
    last = np.unique(r.integers(0, 1 << 8 * ORDER, 40).astype(np.uint64))
    keys = [context_key(last, ORDER), *(np.unique(context_key(last, k)) for k in range(1, ORDER))]
    rest = sum(map(len, keys[1:]))
    contexts = len(last) + rest
    counts = r.integers(0, 50, contexts * 256) * (r.random(contexts * 256) < 0.05)
    mixer = Mixer(QUICK, [np.concatenate(keys).view(np.int64), np.append(last, np.zeros(rest, np.uint64)).view(np.int64),
                          np.arange(contexts) < len(last), np.full(contexts, 256), np.tile(np.arange(256), contexts), counts])
    assert np.allclose((10 ** mixer.log10).reshape(-1, 256).sum(1), 1)


def test_no_documents_and_nothing_to_learn_from(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(df, F.lit(False)).collect() == []
    row, = score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(True)).collect()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (3, 0, 0, 0)
    assert math.isfinite(row["score"])
