import math
import random
import re
from collections import Counter

import pytest

from marquee.llm.lexical_search import Ranking, search
from tests.llm.brute import lower_ascii

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_search(docs, items, top):
    """Every document scored for every item, term by term."""
    bags = [(key, Counter(TERM.findall(lower_ascii(text or "")))) for key, text in docs]
    bags = [(key, bag, sum(bag.values())) for key, bag in bags if bag]
    count, length = len(bags), sum(n for _, _, n in bags)
    holding = Counter(term for _, bag, _ in bags for term in bag)
    wanted = {}
    for key, text in items:
        wanted.setdefault(key, set()).update(TERM.findall(lower_ascii(text or "")))
    found = []
    for item, terms in wanted.items():
        scored = []
        for key, bag, n in bags:
            m = 50 + 50 * n * count // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in terms if t in bag)
            if score > 0 and key is not None:
                scored.append((-score, key))
        found += [(str(item), rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def documents(seed):
    """Made-up texts with many copies, so that classes have many members and scores tie."""
    r = random.Random(seed)
    words = ["Río", "stone", "the", "The", "bank", "x1", "é", "sun-set", "non_term", "日本"]
    texts = [" ".join(r.choices(words, k=r.randint(1, 25))) for _ in range(120)]
    texts = [r.choice(texts) for _ in range(250)] + [texts[0]] * 80 + ["", None, "...", "the " * 4000]
    rows = list(enumerate(texts))
    r.shuffle(rows)
    return rows + [(None, texts[0]), rows[0]]


@pytest.mark.parametrize("how", [Ranking(top=5), Ranking(top=50), Ranking(top=7, terms_at_once=4)])
def test_ranks_match_scoring_every_document(spark, how):
    docs = documents(how.top)
    items = [(1, "the STONE, the bank"), (2, "sun set é"), (3, None), (4, "absent"), (5, "日本 x1"), (5, "Río"), (None, "bank")]
    df = spark.createDataFrame([(t, i, 1, 2) for i, t in docs], "text string, doc_id long, m int, bag int").repartition(5)
    got = search(df, spark.createDataFrame(items, "item_id long, text string"), how).collect()
    assert sorted((str(r["item_id"]), r["rank"], r["doc_id"], r["score"]) for r in got) == plain_search(docs, items, how.top)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id long")
    some = spark.createDataFrame([(1, "a b", 7)], "doc_id long, text string, item_id long")
    assert search(none, some).collect() == search(some, none).collect() == []
    assert [tuple(r) for r in search(some, some).collect()] != []
