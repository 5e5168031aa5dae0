"""Scoring texts with a language model that mixes several predictors online.

Words are the tokens, followed by one end token. Frequent words and an escape
word have a binary code (Huffman's, from the word counts of the whole corpus),
so a text is a sequence of yes-no questions. Three predictors answer each one:
from the question alone, together with the latest very frequent word (which
tells the language and kind of text), and together with the word before. The
last two read counts from tables addressed by a hash of their context. Their
answers are added up with weights; which set of weights applies depends on how
often the context was seen, and the weights follow each text as it is read,
with a constant input that corrects a lasting bias. All other words cost an
escape and their share of the corpus's rare words.

Edge cases: a null text counts as an empty one, which is the end token alone.
Repeated rows are scored one by one. A corpus without learning documents gives
every word the same probability. An empty table gives an empty result. Columns
of the table that are named like new ones are replaced.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import text as tx
from clickpath.runtime import work_table

VOCABULARY = 1 << 16
SLOTS = 1 << 18
FREQUENT = 256
BLOCK = 128
END = 1
_SMOOTH = 0.1
_GATES = 8
_TRUST = 4.0


class WordCode:
    """Frequent words with their counts and binary codes; number 0 is the escape for all others."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, rest: int):
        order = np.argsort(words)
        self.words, self.counts = words[order], np.concatenate([[max(rest, 1)], counts[order]]).astype(np.int64)
        ranked = np.argsort(-self.counts[1:], kind="stable")[:FREQUENT] + 1
        self.frequent = np.zeros(len(self.counts), bool)
        self.frequent[ranked] = True
        n = len(self.counts)
        heap = [(int(c), i) for i, c in enumerate(self.counts)]
        heapq.heapify(heap)
        parent, side = np.zeros(2 * n, np.int64), np.zeros(2 * n, np.int8)
        self.ones, self.total = np.zeros(n, np.float64), np.zeros(n, np.float64)
        for node in range(n - 1):
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            parent[[left, right]], side[right] = n + node, 1
            self.ones[node], self.total[node] = b, a + b
            heapq.heappush(heap, (a + b, n + node))
        at, steps = np.arange(n), []
        root = 2 * n - 2
        while (open_ := at != root).any():
            who = np.flatnonzero(open_)
            steps.append((who, parent[at[who]] - n, side[at[who]]))
            at[who] = parent[at[who]]
        who = np.concatenate([s[0] for s in steps]) if steps else np.zeros(0, np.int64)
        order = np.argsort(who, kind="stable")
        self.starts = np.searchsorted(who[order], np.arange(n + 1))
        self.nodes = np.concatenate([s[1] for s in steps])[order] if steps else who
        self.bits = np.concatenate([s[2] for s in steps])[order] if steps else who.astype(np.int8)

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The number of each word; 0 for words without a code."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at + 1, 0)


def token_slices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice of texts: hashed words with an end token after each text, and each text's offsets."""
    for low, high, words, at in tx.hashed_words(column):
        yield np.insert(words, at[1:], np.uint64(END)), at + np.arange(high - low + 1)


def questions(code: WordCode, numbers: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
    """All yes-no questions of a slice in order: text, node of the code, answer and table slots."""
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    first = np.zeros(len(numbers), bool)
    first[at[:-1]] = True
    before = np.where(first, 0, np.roll(numbers, 1))
    # The latest frequent word before each word, within the same text.
    place = np.where(code.frequent[before] & ~first, np.arange(len(numbers)), -1)
    place = np.maximum.accumulate(np.where(first, np.arange(len(numbers)), place))
    state = before[place]
    sizes = code.starts[numbers + 1] - code.starts[numbers]
    ends = np.cumsum(sizes)
    each = np.arange(ends[-1] if len(ends) else 0) + np.repeat(code.starts[numbers] - ends + sizes, sizes)
    node = code.nodes[each]
    slots = [
        (((node + context.repeat(sizes)) * 0x2545F4914F6CDD1D).view(np.uint64) >> np.uint64(46)).astype(np.int64)
        for context in ((state + (1 << 20)) * 0x1F123BB5, (before + (1 << 21)) * 0x1F123BB5)
    ]
    return {"text": text.repeat(sizes), "node": node, "bit": code.bits[each], "slots": slots}


class MixedModel:
    """The word code, the two context tables and the first weights."""

    def __init__(self, code: WordCode, tables: np.ndarray):
        self.code, self.tables = code, tables
        share = (code.ones + 0.5) / (code.total + 1)
        self.plain = np.clip(share, 1e-7, 1 - 1e-7)
        self.odds = np.log(self.plain / (1 - self.plain))
        self.start = np.tile(np.array([0.1, 0.45, 0.45, 0.0]), (_GATES, 1))
        self.start[:2] = (0.3, 0.6, 0.1, 0.0)

    def log_likelihood(self, numbers: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Natural log probability of the coded words of each text of a slice, weights adapting as it is read."""
        texts = len(at) - 1
        asked = questions(self.code, numbers, at)
        text = asked["text"]
        if not len(text):
            return np.zeros(texts)
        starts = np.searchsorted(text, np.arange(texts + 1))
        block = (np.arange(len(text)) - starts[text]) // BLOCK
        blocks = int(block.max()) + 1
        # Short integers are sorted in linear time.
        order = np.argsort(block.astype(np.uint16) if blocks <= 1 << 16 else block, kind="stable")
        limits = np.concatenate([[0], np.cumsum(np.bincount(block, minlength=blocks))])
        text, node, bit = text[order], asked["node"][order], asked["bit"][order].astype(np.float64)
        inputs = np.empty((4, len(text)))
        inputs[0], inputs[3] = self.odds[node], 0.3
        one_more, zero_more = _TRUST * self.plain[node], _TRUST * (1 - self.plain)[node]
        for k, slot in enumerate(asked["slots"]):
            slot = slot[order]
            zero, one = self.tables[k, 0][slot], self.tables[k, 1][slot]
            inputs[k + 1] = np.log((one + one_more) / (zero + zero_more))
        gate = np.minimum(np.log2(zero + one + 1).astype(np.int64) // 2, _GATES - 1)
        # The longest texts have the first weights, so that late blocks touch few of them.
        place = np.empty(texts, np.int64)
        place[np.argsort(-np.diff(starts), kind="stable")] = np.arange(texts)
        cell = place[text] * _GATES + gate
        weights = np.tile(self.start, (texts, 1)).T.copy()
        gains = np.empty(len(text))
        for low, high in zip(limits[:-1].tolist(), limits[1:].tolist()):
            own, x = cell[low:high], inputs[:, low:high]
            logit = sum(weights[k].take(own) * x[k] for k in range(4))
            guess = 1 / (1 + np.exp(-np.clip(logit, -20, 20)))
            gains[low:high] = np.log(np.where(bit[low:high] > 0, guess, 1 - guess))
            miss = bit[low:high] - guess
            for k in range(4):
                change = np.bincount(own, miss * x[k])
                weights[k, : len(change)] += 0.002 * change
        return np.bincount(text, gains, texts)


def word_counts(docs: DataFrame) -> DataFrame:
    """word (its hash) and count of every token of the texts, end tokens included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [words for words, _ in token_slices(batch.column(0))]
            if parts:
                words, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("count"))


def context_tables(docs: DataFrame, code: WordCode) -> np.ndarray:
    """How often each answer was given in each table slot, over all texts.

    Every task adds up its own texts in tables of fixed size; Spark adds up the
    tables piece by piece. The result has the same size for any corpus.
    """
    spark = docs.sparkSession
    pieces = 64
    shared = spark.sparkContext.broadcast(code)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros((2, 2, SLOTS), np.int32)
        code = shared.value
        for batch in batches:
            for words, at in token_slices(batch.column(0)):
                asked = questions(code, code.numbers(words), at)
                for k, slot in enumerate(asked["slots"]):
                    both = np.bincount(slot + asked["bit"].astype(np.int64) * SLOTS, minlength=2 * SLOTS)
                    tables[k] += both.reshape(2, SLOTS).astype(np.int32)
        parts = [(k, part.tobytes()) for k, part in enumerate(np.split(tables.ravel(), pieces)) if part.any()]
        if parts:
            number, data = zip(*parts)
            yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(data, pa.binary())], ["part", "data"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(4 * SLOTS // pieces, np.int64)
        part = None
        for batch in batches:
            for number, data in zip(batch["part"], batch["data"]):
                part = number.as_py()
                total += np.frombuffer(data.as_buffer(), np.int32)
        if part is not None:
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([total.tobytes()])], ["part", "data"])

    # One partial table per running task, not one per block of input.
    tasks = 2 * spark.sparkContext.defaultParallelism
    partial = docs.select("text").coalesce(tasks).mapInArrow(gather, "part int, data binary")
    tables = np.zeros((pieces, 4 * SLOTS // pieces), np.int64)
    for row in partial.groupBy("part").applyInArrow(add, "part int, data binary").collect():
        tables[row["part"]] = np.frombuffer(row["data"], np.int64)
    return tables.reshape(2, 2, SLOTS).astype(np.float32)


def with_log_probability(docs: DataFrame, learn: DataFrame, vocabulary: int = VOCABULARY) -> DataFrame:
    """``docs`` with n_tokens, n_known, train_tokens, base_score, score and bits_per_byte.

    ``learn`` holds the texts to learn from. ``base_score`` is the log10
    probability under smoothed word frequencies alone, ``score`` the mixed
    model's. At most ``vocabulary`` words (3 at least) have a code, the end token among them; the counts of all other
    words stay in a table that is joined.
    """
    spark = docs.sparkSession
    counts = work_table(word_counts(learn), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    # The end token always has a code: it is in every text, but may be rare among few long ones.
    top = counts.where(F.col("word") != END).orderBy(F.desc("count"), "word").limit(vocabulary - 2).toArrow()
    ends = counts.where(F.col("word") == END).first()
    words = np.append(top["word"].to_numpy().astype(np.uint64), np.uint64(END))
    known = np.append(top["count"].to_numpy(), ends["count"] if ends else 0)
    rest = int(total - known.sum())
    code = WordCode(words, known, rest)
    model = spark.sparkContext.broadcast(MixedModel(code, context_tables(learn, code)))
    all_words = np.log10(total + _SMOOTH * (distinct + 1))
    rare_words = np.log10(rest + _SMOOTH * (distinct - np.count_nonzero(known) + 1))

    key = F.xxhash64(*[F.col(c) for c in docs.columns if c in ("doc_id", "text")]).alias("_key")
    keyed = docs.select("*", key)

    @F.arrow_udf("struct<n:long,coded:long,base:double,score:double>")
    def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mixed = model.value
        price = np.log10(mixed.code.counts + _SMOOTH) - all_words
        price[0] = 0
        for column in columns:
            fields = ([], [], [], [])
            for own, at in token_slices(column):
                numbers = mixed.code.numbers(own)
                text = np.repeat(np.arange(len(at) - 1), np.diff(at))
                fields[0].append(np.diff(at))
                known = (numbers > 0) & (mixed.code.counts[numbers] > 0)
                fields[1].append(np.bincount(text, known, len(at) - 1).astype(np.int64))
                fields[2].append(np.bincount(text, price[numbers], len(at) - 1))
                fields[3].append(mixed.log_likelihood(numbers, at) / np.log(10))
            arrays = [pa.array(np.concatenate(f) if f else np.zeros(0), t)
                      for f, t in zip(fields, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))]
            yield pa.StructArray.from_arrays(arrays, ["n", "coded", "base", "score"])

    def uncoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = model.value.code
        for batch in batches:
            keys, low = batch.column(0).to_numpy(), 0
            for own, at in token_slices(batch.column(1)):
                number = np.repeat(np.arange(low, low + len(at) - 1), np.diff(at))
                other = (code.numbers(own) == 0) & (own != END)
                # One row without words per text tells how often a repeated row is there.
                rows = np.concatenate([keys[number[other]], keys[low : low + len(at) - 1]])
                marks = np.concatenate([own[other].astype(np.int64), np.full(len(at) - 1, END)])
                low += len(at) - 1
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(marks)], ["_key", "word"])

    rare = keyed.select("_key", "text").mapInArrow(uncoded, "_key long, word long")
    seen = F.coalesce("count", F.lit(0))
    word = F.col("word") != END
    priced = rare.join(counts, "word", "left").groupBy("_key").agg(
        F.count_if(~word).alias("_copies"),
        F.count_if(word).alias("_rare"),
        F.count_if(word & (seen > 0)).alias("_seen"),
        F.sum(F.when(word, F.log10(seen + _SMOOTH)).otherwise(0.0)).alias("_price"),
    ).select("_key", *[(F.col(c) / F.col("_copies")).alias(c) for c in ("_rare", "_seen", "_price")])
    found = keyed.withColumn("_own", scored("text")).join(priced, "_key")
    new = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
    return found.select(
        *[F.col(c) for c in docs.columns if c not in new],
        F.col("_own.n").alias("n_tokens"),
        (F.col("_own.coded") + F.col("_seen")).cast("long").alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("_own.base") + F.col("_price") - F.col("_rare") * float(all_words)).alias("base_score"),
        (F.col("_own.score") + F.col("_price") - F.col("_rare") * float(rare_words)).alias("score"),
    ).withColumn(
        "bits_per_byte",
        F.col("score") * float(-np.log2(10)) / F.greatest(F.octet_length(F.coalesce("text", F.lit(""))), F.lit(1)),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; one tenth of the ids is held out from learning."""
    docs = tx.documents(spark, tables_dir)
    learn = tx.learning_fold("doc_id", 10, 0)
    rows = docs.select("doc_id", "text", (~learn).alias("held_out"))
    return with_log_probability(rows, docs.where(learn)).drop("text")
