import random

import pytest

from marquee.llm.jaccard import JaccardJoin, drop_near_copies, link_similar
from tests.llm.brute import similar_components


def documents(seed):
    """Made-up texts: originals, exact copies, copies with some words changed,
    a long passage that many texts share, and very short texts."""
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdefgh", k=r.randint(2, 6)))
    originals = [[word() for _ in range(r.choice([30, 60, 120]))] for _ in range(12)]
    passage = [word() for _ in range(40)]
    docs = []
    for _ in range(220):
        words = list(r.choice(originals))
        for _ in range(r.choice([0, 0, 1, 1, 2, 3, 6])):
            words[r.randrange(len(words))] = word()
        docs.append(" ".join(words))
    docs += [" ".join(passage + [word() for _ in range(r.randint(1, 80))]) for _ in range(60)]
    docs += ["", None, " \n ", "one", "One", "one two", "ONE two", "é è", "a b c d e f"]
    rows = list(enumerate(docs, 100))
    return rows + [rows[3], rows[3], (None, "nobody can name this row")]


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_components_match_comparing_all_pairs(spark, words, percent):
    rows = documents(words)
    df = spark.createDataFrame([(t, i, 7) for i, t in rows], "text string, doc_id long, size int")
    got = sorted(tuple(r) for r in link_similar(df.repartition(3), JaccardJoin(words, percent)).collect())
    assert got == similar_components([r for r in rows if r[0] is not None], words, percent)


def test_one_document_of_each_component_stays(spark):
    rows = documents(5)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r["doc_id"] for r in drop_near_copies(df).collect()]
    roots = {c for _, _, c in similar_components([r for r in rows if r[0] is not None], 5, 80)}
    assert sorted(x for x in kept if x is not None) == sorted(roots)
    assert kept.count(None) == 1


def test_every_text_of_a_repeated_id_is_compared(spark):
    words = [[f"{name}{i}" for i in range(60)] for name in "abcd"]
    rows = [(1, " ".join(w)) for w in words] + [(k, " ".join([*w, "more"])) for k, w in enumerate(words, 2)]
    found = link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 8 and {r["component_id"] for r in found} == {1}


def test_different_texts_of_one_id_stay(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, a), (5, a), (5, b), (6, b), (7, c), (7, c)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, drop_near_copies(df).collect())) == [(1, a), (5, b), (7, c)]


def test_other_columns_may_have_any_name(spark):
    a = " ".join(f"a{i}" for i in range(60))
    df = spark.createDataFrame([(1, a, 10, "x"), (2, a, 20, "y"), (None, a, 30, "z")],
                               "doc_id long, text string, row int, document string")
    kept = drop_near_copies(df)
    assert kept.columns == df.columns
    assert {tuple(r) for r in kept.collect()} == {(1, a, 10, "x"), (None, a, 30, "z")}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert link_similar(df).collect() == []
    assert drop_near_copies(df).collect() == []
