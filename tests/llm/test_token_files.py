import heapq
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marquee.llm.token_files import Code, code_lengths, piece_encoder, round_trip

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no tokenizer file")


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 5000), min_size=1, max_size=60), st.integers(6, 20))
def test_codes_are_prefix_free_and_within_the_limit(counts, limit):
    counts = np.array(counts)
    lengths = code_lengths(counts, limit)
    used = lengths[counts > 0]
    assert (lengths[counts == 0] == 0).all() and (used <= limit).all() and (used > 0).all()
    assert sum(2.0 ** -used) <= 1
    heap = sorted(int(c) for c in counts if c)
    cost = 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    if limit == 20 and len(used) > 1:
        assert (counts * lengths).sum() == cost


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 1, 1, 2, 7, 300, 70000]), max_size=900))
def test_ids_survive_coding(ids):
    ids = np.array(ids, np.uint32)
    code = Code(code_lengths(np.bincount(ids, minlength=70001) + (np.arange(70001) % 9 == 1)))
    bits, checkpoints = code.write(ids)
    assert code.read(bits, checkpoints, len(ids)).tolist() == ids.tolist()


@needs_tokenizer
@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="aàÀ́ Bs'’tﬁ1٢.,\n\t\r\x0b\x1c  𝒳ǅ中", max_size=30)
       | st.sampled_from(["a <|endoftext|> b", "a<|startoftext|>b", "don't  I'LL", "The end., A.b, B", "É. Σ, ΑΣ. x|>", "İ, İ.", "क़, ড়."]))
def test_pieces_give_the_ids_of_the_whole_text(text):
    whole = Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
    with open(TOKENIZER) as f:
        assert np.frombuffer(piece_encoder(f.read(), 1).encode([text])[0], np.uint32).tolist() == whole + [1]


@needs_tokenizer
def test_files_hold_every_document_in_order(spark):
    texts = ["Some words, some more.", None, "", "long text " * 40000, "é" * 300, " \n"] * 3
    rows = [(f"{t}{i}" if t and len(t) < 100 else t, 1000 - i * 7, i) for i, t in enumerate(texts)]
    rows += [("again", 5, 0), ("again", 5, 0), ("no id", None, 0)]
    df = spark.createDataFrame(rows, "text string, doc_id long, start int").repartition(4)
    got = sorted((tuple(r) for r in round_trip(spark, df).collect()), key=lambda r: r[1])
    tokenizer, before, expected = Tokenizer.from_file(TOKENIZER), 0, []
    for text, key, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1])):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        expected.append((key, before, len(ids), zlib.crc32(ids.tobytes())))
        before += len(ids)
    assert got == expected


@needs_tokenizer
def test_empty_table(spark):
    assert round_trip(spark, spark.createDataFrame([], "doc_id long, text string")).collect() == []
