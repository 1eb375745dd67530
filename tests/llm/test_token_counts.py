from functools import lru_cache

from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm.token_counts import Trie, count_tokens

PIECES = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, "▁a": -2.6, "aba": -4.4, "bab": -4.0, "é": -5.0}


def best_cut(word, byte):
    """Score and pieces of the best of all ways to cut a word."""
    @lru_cache(None)
    def cut(end):
        if not end:
            return 0.0, 0
        size = len(word[end - 1].encode())
        ways = [(cut(end - 1)[0] + size * byte, cut(end - 1)[1] + size)]
        ways += [(cut(i)[0] + PIECES[word[i:end]], cut(i)[1] + 1) for i in range(end) if word[i:end] in PIECES]
        return max(ways, key=lambda w: w[0])

    return cut(len(word))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="abé中", min_size=1, max_size=12), max_size=10), st.integers(5, 60))
def test_trie_finds_the_best_cut(words, nodes):
    trie = Trie(PIECES, max_nodes=nodes)
    for word in words:
        assert trie.tokens("▁" + word) == best_cut("▁" + word, trie.byte)[1]


def test_long_words_are_cut_without_being_kept():
    trie = Trie(PIECES)
    for word in ("▁" + "abaébab" * 90, "▁" + "abaébab" * 60 + "中" * 70):
        assert trie.tokens(word) == best_cut(word, trie.byte)[1]
    trie.tokens("▁" + "ab" * 200_000)
    assert len(trie.best) < 1000


def test_documents_add_up(spark):
    texts = ["ab aba\nab", None, "", " \t", "é中 " * 5000, "ab aba\nab"]
    df = spark.createDataFrame([(t, i, 0) for i, t in enumerate(texts)] + [("a", None, 0)],
                               "text string, doc_id long, n_tokens int")
    trie = Trie(PIECES)
    expected = [(i, len((t or "").split()), sum(trie.tokens("▁" + w) for w in (t or "").split()))
                for i, t in [*enumerate(texts), (None, "a")]]
    assert sorted(map(tuple, count_tokens(df, PIECES).collect()), key=str) == sorted(expected, key=str)
    assert count_tokens(df.limit(0), PIECES).collect() == []
