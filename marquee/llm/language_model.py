"""Score texts with a language model learned from the whole corpus.

The model spells a text byte by byte, and each byte bit by bit. For every bit
several predictors say how often it was set after the last one, two, ... five
bytes. Their log odds are added up under weights, chosen by the place of the bit
and by how long a context the corpus knows. The weights are learned online from
the corpus counts, and the sum is refined by how often predictions of that
strength came true. A bit learned from does not count as evidence for itself.

Contexts are counted over all training texts and named by hashes. No task needs
the whole table: texts are dealt into blocks of bounded size, and each block gets
the corpus-wide counts of the contexts that it holds. So the model grows with the
corpus while the memory of a task does not.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.grouped import sorted_groups
from marquee.llm.words import column_bytes, mix, words_of
from marquee.sources.output import scratch_dir, write_table

_U = np.uint64
ORDER = 5
# Kinds of counts: of a word, of what follows a shorter context, and after the longest.
WORD, SHORT, LONGEST = 0, 1, 2
POSITIONS = 1 << 16
CELLS = 1 << 14
SLICE_BYTES = 1 << 22


@dataclass(frozen=True)
class ContextMixing:
    """``block_bytes``: text in one block. ``prior``: what each bit value has on
    top of its count. ``rate``, ``batch``, ``steps``: size of a learning step, cells
    in one, and the least number of them. ``word_share``: how much of a word's
    probability comes from its frequency as a whole; the rest from its spelling."""

    block_bytes: int = 32 << 20
    prior: float = 0.3
    rate: float = 0.05
    batch: int = 4096
    steps: int = 300
    word_share: float = 0.2


def spelled(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of the texts as the model reads them: A-Z in lower case,
    a space after each word, a line feed at the end. As many line feeds as the
    longest context has bytes stand before each text."""
    # All white space but single spaces, which stay as they are.
    space = "[\\x09-\\x0D][\\x20\\x09-\\x0D]*|\\x20[\\x20\\x09-\\x0D]+"
    words = pc.replace_substring_regex(pc.ascii_lower(texts.fill_null("")), space, " ")
    words = pc.ascii_trim(words, " ")
    closing = pc.if_else(pc.equal(words, ""), "\n", " \n")
    return column_bytes(pc.binary_join_element_wise("\n" * ORDER, words, closing, ""))


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, some megabytes of text at a time."""
    offsets, _ = column_bytes(batch.column("text"))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def cells(offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``data`` and, for each, its byte behind the ``ORDER`` bytes before it
    as one number; some places at a time."""
    begin = np.zeros(len(data) + 1, np.int8)
    begin[offsets[:-1] - offsets[0]] = 1
    for a in range(0, len(data), POSITIONS):
        b = min(a + POSITIONS, len(data))
        low = max(0, a - ORDER)
        near = data[low:b].astype(_U)
        code = near.copy()
        inside = begin[low:b] == 0
        for k in range(1, ORDER + 1):
            code[k:] |= near[:-k] << _U(8 * k)
            if k < ORDER:
                inside[k:] &= begin[low:b - k] == 0
        places = np.flatnonzero(inside[a - low:]) + a
        yield places, code[places - low]


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


class Tally:
    """Counts of keys, put together now and then to keep them small."""

    def __init__(self):
        self.parts, self.size, self.limit = [], 0, 1 << 21

    def add(self, keys: np.ndarray, learn: np.ndarray | bool) -> None:
        marked = np.sort((keys << _U(1)) | np.asarray(learn).astype(_U))
        starts = np.flatnonzero(np.concatenate([[True], marked[1:] != marked[:-1]])) if len(marked) else []
        counts = np.diff(np.append(starts, len(marked))).astype(np.int64)
        found = marked[starts] if len(marked) else marked
        self.parts.append((found >> _U(1), counts * (found & _U(1)).astype(np.int64)))
        self.size += len(found)
        if self.size > self.limit:
            self.limit = max(1 << 21, 2 * len(self.all()[0]))

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(x) for x in zip(*self.parts)) if self.parts else (np.zeros(0, _U), np.zeros(0, np.int64))
        self.parts = [_totals(keys, counts)]
        self.size = len(self.parts[0][0])
        return self.parts[0]


def context_key(last: np.ndarray, order: int) -> np.ndarray:
    """The hash that names a context: the last ``order`` bytes of the number."""
    return mix((last & _U((1 << 8 * order) - 1)) | _U(order << 8 * ORDER))


# ``next`` has a number for each byte that follows a context: its count times 256, and the byte.
GATHERED = "block int, kind int, key long, last long, n long, next array<long>"


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each block holds: every word and context, with counts of the texts to
    learn from (0 where only other texts have it)."""
    for (block,), parts in sorted_groups(batches, "block"):
        words, contexts = Tally(), Tally()
        for batch in (some for part in parts for some in slices(part)):
            learn = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            for cut in words_of(batch.column("text"), lower=True):
                sizes = np.diff(cut.bounds)
                words.add(cut.hashes >> _U(1), np.repeat(learn[cut.first:cut.first + len(sizes)], sizes))
            offsets, data = spelled(batch.column("text"))
            learn = np.repeat(learn, np.diff(offsets))
            for places, code in cells(offsets, data):
                contexts.add(code, learn[places])
        keys, counts = words.all()
        yield from _rows(block, WORD, keys, counts=counts)
        code, counts = contexts.all()
        for order in range(ORDER, 0, -1):
            code, counts = _totals(code & _U((1 << 8 * (order + 1)) - 1), counts)
            last = code >> _U(8)
            starts = np.flatnonzero(np.concatenate([[True], last[1:] != last[:-1]]))
            yield from _rows(block, LONGEST if order == ORDER else SHORT, context_key(last[starts], order),
                             last[starts] if order == ORDER else None,
                             following=(np.append(starts, len(code)), counts << 8 | (code & _U(255)).astype(np.int64)))


def _rows(block: int, kind: int, keys: np.ndarray, last: np.ndarray | None = None, counts: np.ndarray | None = None,
          following: tuple[np.ndarray, np.ndarray] | None = None) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("block", pa.int32()), ("kind", pa.int32()), ("key", pa.int64()), ("last", pa.int64()),
                        ("n", pa.int64()), ("next", pa.list_(pa.int64()))])
    for a in range(0, len(keys), POSITIONS):
        b = min(a + POSITIONS, len(keys))
        pairs = pa.nulls(b - a, schema.field("next").type)
        if following:
            offsets, packed = following
            pairs = pa.ListArray.from_arrays(pa.array((offsets[a:b + 1] - offsets[a]).astype(np.int32)),
                                             pa.array(packed[offsets[a]:offsets[b]]))
        longs = [pa.nulls(b - a, pa.int64()) if x is None else pa.array(x[a:b].view(np.int64)) for x in (keys, last, counts)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(b - a, block, np.int32)), pa.array(np.full(b - a, kind, np.int32)), *longs, pairs], schema=schema)


class Mixer:
    """Log probabilities of every byte after every longest context of a block."""

    def __init__(self, how: ContextMixing, columns: list[np.ndarray]):
        """``columns``: for each context its key, its ``last`` bytes if it is one of the
        longest, whether it is, and how many bytes follow it; then all of those bytes, and
        their counts. The list is emptied, so that its arrays can go before learning."""
        self.how = how
        keys, last, known, sizes, following, counts = columns
        columns.clear()
        order = np.argsort(keys)
        number = np.empty(len(keys), np.int64)
        number[order] = np.arange(len(keys))
        place = np.repeat(number, sizes) << 8 | following
        sort = np.argsort(place)
        place, counts = place[sort], counts[sort]
        del sort, number
        # along[j]: how often the context was followed by a byte that begins with the same j bits.
        along = np.empty((9, len(place)), np.float32)
        for j in range(9):
            begins = place >> (8 - j)
            change = np.concatenate([[True], begins[1:] != begins[:-1]])
            along[j] = np.add.reduceat(counts, np.flatnonzero(change))[np.cumsum(change) - 1]
        self.along = along
        del counts, begins, change
        longest = np.repeat(known, sizes)
        last, following = np.repeat(last, sizes)[longest].view(_U), following[longest]
        self.code = last << _U(8) | following.astype(_U)
        sort = np.argsort(self.code)
        self.code, last, following = self.code[sort], last[sort], following[sort]
        ordered = keys[order].view(_U)
        by_hash = np.argsort(ordered)
        self.at = np.stack([np.searchsorted(place, by_hash[np.searchsorted(
            ordered, context_key(last, k), sorter=by_hash)] << 8 | following).astype(np.int32) for k in range(1, ORDER + 1)])
        del keys, known, sizes, place, longest, last, following, order, ordered, by_hash, sort
        self.weights = np.full((8 * (ORDER + 1), ORDER), 0.3, np.float32)
        self.strengths = 32
        self.learn()
        self.log10 = self.scores()
        del self.along, self.at

    def evidence(self, rows: np.ndarray, without_own: bool) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of the bits of each byte, per predictor, and the gate of each bit."""
        own = np.float32(without_own)
        along = self.along[:, self.at[:, rows]]
        set_, all_ = along[1:], along[:-1]
        odds = np.log((np.maximum(set_ - own, 0) + self.how.prior) / (all_ - set_ + self.how.prior))
        known = (all_ - own > 0).sum(1)
        return odds.transpose(0, 2, 1), known + np.arange(8)[:, None] * (ORDER + 1)

    def learn(self) -> None:
        """Take steps over all cells in a fixed random order, then count how often
        predictions of each strength come true."""
        often = self.along[8, self.at[-1]]
        cells = np.flatnonzero(often > 0)
        shares = np.zeros((len(self.weights), self.strengths), np.float64)
        right = shares.copy()
        if len(cells):
            cells = np.random.default_rng(0).permutation(cells)
            squares = np.full(self.weights.shape, 1e-4, np.float64)
            done = 0
            while done < self.how.steps:
                for a in range(0, len(cells), self.how.batch):
                    some = cells[a:a + self.how.batch]
                    odds, gates = self.evidence(some, True)
                    total = (odds * self.weights[gates]).sum(2)
                    wrong = often[some] / often[some].sum() / (1 + np.exp(np.clip(total, -30, 30)))
                    step = np.stack([np.bincount(gates.ravel(), (wrong * odds[:, :, k]).ravel(), len(self.weights))
                                     for k in range(ORDER)], 1)
                    squares += step ** 2
                    self.weights += (self.how.rate * step / np.sqrt(squares)).astype(np.float32)
                    done += 1
            for a in range(0, len(cells), CELLS):
                some = cells[a:a + CELLS]
                odds, gates = self.evidence(some, True)
                total = (odds * self.weights[gates]).sum(2)
                slot = gates * self.strengths + self.strength(total)
                weight = np.broadcast_to(often[some], total.shape)
                shares += np.bincount(slot.ravel(), weight.ravel(), shares.size).reshape(shares.shape)
                right += np.bincount(slot.ravel(), (weight * (np.sign(total) + 1) / 2).ravel(),
                                     shares.size).reshape(shares.shape)
        expected = 1 / (1 + np.exp(-(np.arange(self.strengths) + 0.5) / 2))
        self.refined = (right + 8 * expected) / (shares + 8)

    def strength(self, total: np.ndarray) -> np.ndarray:
        return np.minimum(np.abs(total) * 2, self.strengths - 1).astype(np.int64)

    def scores(self) -> np.ndarray:
        """log10 of the probability of each cell's byte after its context."""
        found = np.empty(len(self.code))
        for a in range(0, len(found), CELLS):
            odds, gates = self.evidence(np.arange(a, min(a + CELLS, len(found))), False)
            total = (odds * self.weights[gates]).sum(2).astype(np.float64)
            plain = 1 / (1 + np.exp(-np.clip(total, -16, 16)))
            likelier = self.refined[gates, self.strength(total)]
            refined = np.where(total > 0, likelier, np.where(total < 0, 1 - likelier, 0.5))
            found[a:a + CELLS] = np.log10((plain + refined) / 2).sum(0)
        return found

    def token_scores(self, texts: pa.Array, count: int) -> np.ndarray:
        """log10 of the probability of each of ``count`` tokens: of every text its words, then its end."""
        total, done = np.zeros(count), 0
        for _, code in cells(*spelled(texts)):
            order = np.sort(code << _U(16) | np.arange(len(code), dtype=_U))
            known = order >> _U(16)
            new = np.concatenate([[True], known[1:] != known[:-1]])[:len(known)]
            logs = np.empty(len(code))
            logs[(order & _U(POSITIONS - 1)).astype(np.int64)] = self.log10[
                np.searchsorted(self.code, known[new])][np.cumsum(new) - 1]
            last = code & _U(255)
            closes = (last == ord(" ")) | (last == ord("\n"))
            token = np.cumsum(closes) - closes
            if len(code):
                total[done:done + token[-1] + 1] += np.bincount(token, logs)
                done += int(token[-1] + closes[-1])
        return total


def _score(how: ContextMixing, corpus: tuple[int, int, int]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in sorted_groups(batches, "block"):
            model = None  # The last block's model goes before the next is made.
            for (is_text,), rows in sorted_groups(parts, "is_text"):
                if not is_text:
                    model = _model(how, rows)
                    continue
                for batch in rows:
                    for some in slices(batch):
                        yield _scored(some, *model, corpus)

    return scan


def _model(how: ContextMixing, batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, Mixer]:
    """Words with their counts, and the predictions of all contexts."""
    words, contexts = [], []
    for batch in batches:
        is_word = pc.equal(batch.column("kind"), WORD)
        some = batch.filter(is_word)
        words.append((some.column("key").to_numpy().view(_U), some.column("n").to_numpy()))
        some = batch.filter(pc.invert(is_word))
        packed = some.column("next").flatten().to_numpy()
        contexts.append((some.column("key").to_numpy(), some.column("last").fill_null(0).to_numpy(),
                         some.column("kind").to_numpy() == LONGEST, some.column("next").value_lengths().to_numpy(),
                         (packed & 255).astype(np.uint8), packed >> 8))
    keys, counts = (np.concatenate(x) for x in zip(*words))
    order = np.argsort(keys)
    columns = list(map(list, zip(*contexts)))
    contexts.clear()
    for k, parts in enumerate(columns):
        columns[k] = np.concatenate(parts)
        parts.clear()
    return keys[order], counts[order], Mixer(how, columns)


def _scored(batch: pa.RecordBatch, words: np.ndarray, counts: np.ndarray, mixer: Mixer,
            corpus: tuple[int, int, int]) -> pa.RecordBatch:
    texts, (tokens, types, ends) = batch.column("text"), corpus
    sizes, often = [], []
    for cut in words_of(texts, lower=True):
        sizes.append(np.diff(cut.bounds) + 1)
        keys, which = np.unique(cut.hashes >> _U(1), return_inverse=True)
        place = np.minimum(np.searchsorted(words, keys), len(words) - 1)
        # A word that the model leaves out was learned from once.
        found = np.where(words[place] == keys, counts[place], 1) if len(words) else np.ones(len(keys), np.int64)
        often.append(np.insert(found[which], cut.bounds[1:], ends))
    sizes, often = np.concatenate(sizes), np.concatenate(often)
    starts = np.cumsum(sizes) - sizes
    base = np.log10((often + 1) / (tokens + types + 1))
    spelled_out = mixer.token_scores(texts, len(often)) + math.log10(1 - mixer.how.word_share)
    with np.errstate(divide="ignore"):
        drawn = np.log10(often * (mixer.how.word_share / max(tokens, 1)))
    score = np.logaddexp2(spelled_out * math.log2(10), drawn * math.log2(10)) / math.log2(10)
    return pa.RecordBatch.from_arrays(
        [batch.column("id"), batch.column("held_out"), pa.array(sizes),
         pa.array(np.add.reduceat((often > 0).astype(np.int64), starts)), pa.array(np.full(len(texts), tokens)),
         pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(score, starts))],
        ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score_texts(docs: DataFrame, held_out, how: ContextMixing = ContextMixing(),
                key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every text, learned from the rows where ``held_out``
    (a condition on ``docs``) is not true.

    Per row: ``key``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (those that the training texts have), ``train_tokens``, ``base_score`` (words
    drawn by their frequency, with one added to each count) and ``score`` (the
    model described above). Both read A-Z as a-z and any white space as one space.
    A null text is an empty one: only its end is scored. Repeated rows and null
    keys give a row each; other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text).cast("string").alias("text"))
    size, ends = rows.agg(F.sum(F.octet_length("text")), F.count_if(~F.col("held_out"))).first()
    # One block a task: under a hash of the block, some tasks would get several.
    blocks = max(1, math.ceil((size or 0) / how.block_bytes))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))
    gathered = write_table(dealt.repartitionById(blocks, "block").sortWithinPartitions("block").mapInArrow(_gather, GATHERED),
                           scratch_dir(docs.sparkSession, "language-model"))
    # Most words occur once in the corpus; their counts need not travel back to the blocks.
    words = gathered.where(F.col("kind") == WORD).select("block", "kind", "key", "n")
    tokens, types = (words.groupBy("key").agg(F.sum("n").alias("n"))
                     .agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first())
    corpus = tokens + ends, types + int(ends > 0), ends
    known = words.withColumn("n", F.sum("n").over(Window.partitionBy("key"))).where("n <> 1")
    contexts = gathered.where(F.col("kind") != WORD).select("block", "kind", "key", "last", "next")
    # Dealt out by key before the lists are opened: one shuffle, of lists, serves both sums.
    totals = (contexts.select("key", "next").repartition("key").select("key", F.explode("next").alias("next"))
              .groupBy("key", (F.col("next") % 256).alias("byte")).agg(F.sum(F.shiftright("next", 8)).alias("n"))
              .groupBy("key").agg(F.collect_list(F.col("n") * 256 + F.col("byte")).alias("next")))
    model = known.unionByName(contexts.drop("next").join(totals, "key"), allowMissingColumns=True)
    texts = dealt.withColumn("is_text", F.lit(1))
    scored = (model.withColumn("is_text", F.lit(0)).unionByName(texts, allowMissingColumns=True)
              .repartitionById(blocks, "block").sortWithinPartitions("block", "is_text")
              .mapInArrow(_score(how, corpus), T.StructType([
                  rows.schema["id"], rows.schema["held_out"],
                  *(T.StructField(name, T.LongType()) for name in ("n_tokens", "n_known", "train_tokens")),
                  *(T.StructField(name, T.DoubleType()) for name in ("base_score", "score"))])))
    return scored.withColumnRenamed("id", key)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learned from six sevenths of them, chosen by a
    checksum of their ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
