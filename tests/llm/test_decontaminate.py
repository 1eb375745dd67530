import random
import re

from marquee.llm.decontaminate import drop_contaminated, find_leaks


def words(r, n):
    return ["".join(r.choices("abcdefghijkl", k=r.randint(2, 7))) for _ in range(n)]


def grams(tokens):
    return [tuple(tokens[i:i + 5]) for i in range(len(tokens) - 4)] or [tuple(tokens)]


def best(tokens, item):
    """The highest weighted Jaccard similarity of any window as long as the item."""
    b, top = grams(item), 0
    for i in range(max(1, len(tokens) - len(item) + 1)):
        a = grams(tokens[i:i + len(item)])
        common = sum(min(a.count(g), b.count(g)) for g in set(a))
        top = max(top, common / (len(a) + len(b) - common))
    return top


def test_leaks_match_comparing_every_window(spark):
    r = random.Random(4)
    items = [words(r, n) for n in (15, 20, 38, 38, 59, 4)] + [["same"] * 12, []]
    docs = [words(r, 200)]
    for item in items[:5]:
        for edits in (0, 0, 1, 2, 4):
            copy = list(item)
            for _ in range(edits):
                copy[r.randrange(len(copy))] = "changed"
            docs.append(words(r, r.randint(0, 90)) + copy + words(r, r.randint(0, 90)))
    docs += [items[2][:-1], items[2][3:], items[5] + words(r, 9), ["same"] * 11, ["same"] * 40, []]
    texts = [" ".join(d).upper() if k % 2 else ", ".join(d) + "." for k, d in enumerate(docs)]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 1), (None, texts[1], 2),
                                                                        (99, None, 3)],
                                  "doc_id long, text string, length int")
    bench = spark.createDataFrame(list(enumerate(map(" ".join, items))) + [(7, None)], "item_id long, text string")
    got = {(x["doc_id"], x["item_id"]): x["similarity"] for x in find_leaks(table, bench).collect()}
    expected = {}
    for d, text in [*enumerate(texts), (None, texts[1])]:
        tokens = re.findall(r"\w+", text.lower())
        for i, item in enumerate(items):
            if item and tokens and best(tokens, item) >= 0.8:
                expected[d, i] = best(tokens, item)
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 0.07 for k in got)
    kept = {x["doc_id"] for x in drop_contaminated(table, bench).collect()}
    assert kept == {*range(len(texts)), None, 99} - {d for d, _ in expected}


def test_clean_documents_without_an_id_stay(spark):
    item = "one two three four five six seven"
    docs = spark.createDataFrame([(None, item), (None, "clean"), (None, None), (4, item), (4, "other")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {tuple(r) for r in drop_contaminated(docs, bench).collect()} == {(None, "clean"), (None, None), (4, "other")}


def test_other_columns_may_have_any_name(spark):
    item = "one two three four five six seven"
    docs = spark.createDataFrame([(1, item, 10, "x"), (2, "clean", 20, "y")], "doc_id long, text string, row int, document string")
    kept = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(2, "clean", 20, "y")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_leaks(docs.limit(0), bench).collect() == []
    assert find_leaks(docs, bench.limit(0)).collect() == []
    assert find_leaks(docs, bench).count() == 1
