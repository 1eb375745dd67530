import hashlib

from marquee.llm.chat import digest_conversations, format_conversations

# Made-up turns; some hold the template's own control strings.
TALKS = {
    1: [("user", "Hi <turn>user<says>"), ("assistant", "\\m \\e </turn> \\"), ("user", ""), ("assistant", "é\n")],
    2: [("system", "Be brief."), ("user", "a" * 50000), ("assistant", "ok")],
    3: [("assistant", "first"), ("user", "wrong order")],
    4: [("user", None)], 5: [(None, "no role"), ("to<ol]", "odd role")], None: [("user", "x"), ("assistant", "y")],
}


def test_digests_match_the_turns(spark):
    rows = [(text, k, role, talk, True) for talk, turns in TALKS.items() for k, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows[::-1], "text string, turn int, role string, conv_id long, valid boolean")
    got = {r["conv_id"]: r for r in digest_conversations(df.repartition(3)).collect()}
    assert set(got) == set(TALKS)
    for talk, turns in TALKS.items():
        said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert tuple(got[talk])[1:5] == (len(turns), sha(said), len(learned), sha(learned))
        assert got[talk]["valid"] == (talk in (1, 2, None))


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert format_conversations(df).collect() == [] and digest_conversations(df).collect() == []
