import random
import textwrap

from marquee.llm.quality import QualityRules, clean_lines, judge_documents, keep_clean_documents
from tests.llm.brute import WORD

SENTENCE = "The {0} river runs past the old {1} mill and on to the {2} sea."


def article(seed, lines=6):
    """A made-up article of ordinary sentences."""
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdefghij", k=5))
    return "\n".join(SENTENCE.format(word(), word(), word()) for _ in range(lines))


def expected_figures(text):
    words = WORD.findall(text or "")
    grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_figures_match_plain_counting(spark):
    base = article(1)
    texts = [None, "", " \n\t", "word", base, base + "\n" + base, base + "\nshort line\nshort line",
             "spam " * 50, "é|ü " * 30, base.replace(" ", " "), article(2, 400),
             "a b c d e f g h " * 2 + base]
    df = spark.createDataFrame([(t, i, True) for i, t in enumerate(texts)],
                               "text string, doc_id long, kept boolean")
    got = {r["doc_id"]: tuple(r)[1:7] for r in judge_documents(df).collect()}
    assert got == {i: expected_figures(t) for i, t in enumerate(texts)}


def test_failing_lines_go_and_articles_stay(spark):
    menu = "Home | News | Sport | Weather | Contact"
    rows = [(1, article(1), 0, "a"), (2, article(2) + "\n" + menu + "\nAll rights reserved.", 0, "b"),
            (3, "\n".join([menu + str(k) for k in range(30)]) + "\n" + article(3), 0, "c"),
            (4, None, None, None), (None, article(5), 0, "e")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, key string")
    out = keep_clean_documents(df)
    assert out.schema == df.schema
    got = {r["doc_id"]: r for r in out.collect()}
    assert set(got) == {1, 2, None}
    assert got[1]["text"] == article(1) and got[2]["text"] == article(2)
    assert got[2]["n_chars"] == len(article(2)) and got[2]["key"] == "b"


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, n_chars int")
    assert judge_documents(df).collect() == [] and keep_clean_documents(df).collect() == []


def test_wrapped_sentences_stay_whole():
    text = article(7, 12).replace("\n", " ").replace("sea. The", "sea, and there the").replace("mill", "mill of the privacy policy", 1)
    for width in (40, 72, 90):
        wrapped = textwrap.fill(text, width)
        assert clean_lines(wrapped, QualityRules())[0] == wrapped
        assert clean_lines("Home\nNews\nAbout us\n" + wrapped, QualityRules())[0] == wrapped


def test_sentences_of_other_scripts_end():
    lines = ["नदी पुरानी चक्की के पास से बहती है।", "يجري النهر بجانب الطاحونة القديمة؟", "دریا پرانی چکی کے پاس سے بہتا ہے۔",
             "河水流过旧磨坊。", "Գետը հոսում է ծովը։"]
    assert clean_lines("\n".join(lines), QualityRules())[2] == 0
