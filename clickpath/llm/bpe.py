"""Byte-level BPE encoding and decoding by speculation and verification.

Words are first covered greedily with the longest tokens that fit. That guess
is the true encoding exactly if no merge could have crossed a border between
two neighbouring tokens, which is a property of the pair alone; all pairs of
all new words are checked together with array operations. Only words with a
failing pair go through the merge rules one by one.

Edge cases: a null text counts as an empty one and has no tokens. Special
tokens written out in a text become their own ids, as the tokenizers library
does by default. Repeated rows are encoded one by one.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.llm import text as tx

TOKENIZER_FILE = "byte_bpe_50k.json"
REMEMBERED_WORDS, REMEMBERED_CHARACTERS = 200_000, 4_000_000

# The word pattern of the byte-level pre-tokenizer.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NEVER = np.int64((1 << 31) - 1)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def joined(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> bytes:
    """The byte strings of the given ids, one after another."""
    sizes = (offsets[1:] - offsets[:-1])[ids]
    ends = np.cumsum(sizes)
    if not len(ids) or not ends[-1]:
        return b""
    return data[np.arange(ends[-1]) + np.repeat(offsets[ids] - ends + sizes, sizes)].tobytes()


class Codec:
    """Encoder and decoder for a byte-level BPE vocabulary in the tokenizers library's JSON format."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        vocab = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if all(c in letters for c in token)}
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        rules = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        rules = [tuple(bytes(letters[c] for c in part) for part in rule) for rule in rules]
        rules = {(vocab[a], vocab[b]): vocab[a + b] for a, b in rules}
        self.special = special
        self.words = regex.compile(WORDS)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.single = np.array([vocab[bytes([b])] for b in range(256)])
        size = max([*vocab.values(), *special.values()]) + 1
        strings = [b""] * size
        for token, i in vocab.items():
            strings[i] = token
        for token, i in special.items():
            strings[i] = token.encode()
        self.text_table = self._table(strings)
        self.number_table = self._table([b"%d," % i for i in range(size)])
        ids = np.array(sorted(vocab.values()))
        self._prefix_tables(ids)
        self.longest = max(map(len, vocab))
        self._border_tables(strings, ids, rules, size)
        self.forget()

    def forget(self) -> None:
        """Drop the words met so far, which take more memory than the tables."""
        self.seen: dict[str, bytes] = {}
        self.characters = 0

    @staticmethod
    def _table(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(b"".join(strings), np.uint8), np.cumsum([0, *map(len, strings)])

    def _prefix_tables(self, ids: np.ndarray) -> None:
        """Tokens by the hash of their bytes, for one lookup per length."""
        data, offsets = self.text_table
        hashes = tx.hash_spans(data, offsets[ids], offsets[ids + 1], _PLAIN)
        order = np.argsort(hashes)
        self.hashes, self.hash_ids = hashes[order], ids[order]

    def _border_tables(self, strings: list[bytes], ids: np.ndarray, rules: dict[tuple[int, int], int], size: int) -> None:
        """For each token the smaller tokens on its left and right edge, smallest first, and when each is merged away."""
        keys = np.array([(a << 32) | b for a, b in rules], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged = np.array(list(rules.values()), np.int64)
        coded = self._merge([strings[i] for i in ids])
        self.whole = np.zeros(size, bool)
        self.whole[ids] = [len(c) == 1 and c[0] == i for i, c in zip(ids, coded)]
        made = np.bincount(self.merged, minlength=size)
        self.whole &= made <= 1
        chains = [[[(i, _NEVER)] for i in range(size)] for _ in (0, 1)]
        for rank, ((a, b), token) in enumerate(rules.items()):
            for side, part in ((0, a), (1, b)):
                own = chains[side][part]
                chains[side][token] = [*own[:-1], (part, rank), (token, _NEVER)]
        depth = max(len(c) for side in chains for c in side)
        self.edge = np.full((2, size, depth), -1, np.int32)
        self.until = np.full((2, size, depth), _NEVER, np.int32)
        for side in (0, 1):
            for i, chain in enumerate(chains[side]):
                n = len(chain)
                self.edge[side, i, :n], self.until[side, i, :n] = zip(*chain)

    def _rank(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """When the rule for each pair of tokens applies; never, if there is none."""
        key = (first.astype(np.int64) << 32) | second
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], _NEVER)

    def _merge(self, words: list[bytes]) -> list[list[int]]:
        """Exact encoding: in every word, the earliest rule is applied to its leftmost place until none is left."""
        data, offsets = self._table(words)
        parts = self.single[data].astype(np.int64)
        owner = np.repeat(np.arange(len(words)), np.diff(offsets))
        rank = np.full(len(parts), _NEVER)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner] = self._rank(parts[inner], parts[inner + 1])
        done: list[list[int]] = [[] for _ in words]
        while len(parts):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(parts))
            least = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            final = least == _NEVER
            if final.any():
                ids = parts.tolist()
                for start, size in zip(starts[final[starts]].tolist(), sizes[final[starts]].tolist()):
                    done[owner[start]] = ids[start : start + size]
            here = np.flatnonzero((rank == least) & ~final)
            here = here[np.diff(owner[here], prepend=-1) != 0]
            parts[here] = self.merged[rank[here]]
            kept = ~final
            kept[here + 1] = False
            new = np.cumsum(kept)[here] - 1
            parts, owner, rank = parts[kept], owner[kept], rank[kept]
            for at in (new, new[new > 0] - 1):
                rank[at] = _NEVER
                at = at[at + 1 < len(parts)]
                at = at[owner[at] == owner[at + 1]]
                rank[at] = self._rank(parts[at], parts[at + 1])
        return done

    def _fits(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether no merge crosses the border between each pair of neighbouring tokens."""
        good = self.whole[first] & self.whole[second]
        open_ = np.flatnonzero(good)
        i, j = np.zeros(len(open_), np.int64), np.zeros(len(open_), np.int64)
        while len(open_):
            a, b = first[open_], second[open_]
            x, y = self.edge[1, a, i], self.edge[0, b, j]
            x_until, y_until = self.until[1, a, i], self.until[0, b, j]
            rank = self._rank(x, y)
            # Of equal rules the leftmost is applied first: one inside the left token wins, one in the right loses.
            crossed = (rank < x_until) & (rank <= y_until) & (rank < _NEVER)
            good[open_[crossed]] = False
            go_on = ~crossed & ((x_until < _NEVER) | (y_until < _NEVER))
            step_left = x_until <= y_until
            i, j = (i + step_left)[go_on], (j + ~step_left)[go_on]
            open_ = open_[go_on]
        return good

    def _propose(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Longest tokens that fit, from left to right: the word of each token and the token, in order."""
        up, down = tx.powers(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_PLAIN[data] * up[: len(data)], out=total[1:])
        word = np.flatnonzero(np.diff(offsets))
        at, end, found = offsets[word], offsets[word + 1], []
        while len(word):
            token = self.single[data[at]].astype(np.int64)
            size = np.ones(len(at), np.int64)
            for length in range(2, min(self.longest, int((end - at).max())) + 1):
                rows = np.flatnonzero(at + length <= end)
                start = at[rows]
                key = tx.splitmix((total[start + length] - total[start]) * down[start] + np.uint64(length))
                k = np.minimum(np.searchsorted(self.hashes, key), len(self.hashes) - 1)
                hit = self.hashes[k] == key
                token[rows[hit]], size[rows[hit]] = self.hash_ids[k[hit]], length
            found.append((word, at, token))
            at = at + size
            left = at < end
            word, at, end = word[left], at[left], end[left]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        words, places, tokens = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(places, kind="stable")
        return words[order], tokens[order]

    def _learn(self, words: list[str]) -> None:
        """Encode new words: propose, check every pair, and merge only the words that fail."""
        raw = [w.encode() for w in words]
        data, offsets = self._table(raw)
        owner, tokens = self._propose(data, offsets)
        bad = np.zeros(len(words), bool)
        same = owner[1:] == owner[:-1]
        pairs = np.flatnonzero(same)
        bad[owner[pairs[~self._fits(tokens[pairs], tokens[pairs + 1])]]] = True
        bad[owner[~self.whole[tokens]]] = True
        limits = (np.searchsorted(owner, np.arange(len(words) + 1)) * 4).tolist()
        ids = tokens.astype("<i4").tobytes()
        self.seen.update(zip(words, (ids[a:b] for a, b in zip(limits, limits[1:])), strict=True))
        failed = np.flatnonzero(bad).tolist()
        for k, exact in zip(failed, self._merge([raw[k] for k in failed])):
            self.seen[words[k]] = np.array(exact, "<i4").tobytes()
        self.characters += sum(map(len, words))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.seen) > REMEMBERED_WORDS or self.characters > REMEMBERED_CHARACTERS:
            self.forget()
        split = []
        for text in texts:
            parts = self.specials.split(text) if self.specials else [text]
            split.append([w for k, p in enumerate(parts) for w in ([p] if k % 2 else self.words.findall(p))])
        for token, i in self.special.items():
            self.seen[token] = np.array([i], "<i4").tobytes()
        new = set().union(*split) - self.seen.keys() if split else set()
        if new:
            self._learn(sorted(new))
        get = self.seen.__getitem__
        return [np.frombuffer(b"".join(map(get, words)), "<i4") for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are not valid UTF-8 become replacement characters."""
        return joined(*self.text_table, ids).decode("utf-8", errors="replace")


_PLAIN = tx.splitmix(np.arange(256) + 1000)


@lru_cache(maxsize=1)
def codec_of(definition: str) -> Codec:
    """The codec of a definition; a Python worker builds it once for all its tasks."""
    return Codec(definition)


DIGESTS = "struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>"


def with_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with the token ids of each text and the text decoded from them again (null texts: empty).

    Rows leave a task about a megabyte of text at a time, as they are coded.
    """
    kept = [c for c in docs.columns if c not in ("ids", "decoded")]
    schema = T.StructType([*docs.select(*kept).schema, T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(definition)
        for batch in batches:
            texts, at = batch.column("text"), 0
            for part in _slices(texts):
                found = codec.encode(part)
                ids = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.array(np.concatenate(found), pa.int32())
                )
                rows = batch.slice(at, len(part))
                at += len(part)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, ids, pa.array(map(codec.decode, found), pa.string())], names=schema.names
                )
        codec.forget()

    return docs.select(*kept).mapInArrow(coded, schema)


def with_token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with the number of tokens and checksums of the ids and of the decoded text."""

    @F.arrow_udf(DIGESTS)
    def digested(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_of(definition)
        for column in columns:
            rows = []
            for part in _slices(column):
                for ids in codec.encode(part):
                    numbers = joined(*codec.number_table, ids)[:-1]
                    decoded = codec.decode(ids).encode()
                    rows.append((len(ids), hashlib.sha256(numbers).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            fields = list(zip(*rows)) or [[], [], []]
            yield pa.StructArray.from_arrays(
                [pa.array(fields[0], pa.int64()), pa.array(fields[1], pa.string()), pa.array(fields[2], pa.string())],
                names=["n_tokens", "ids_sha256", "decoded_sha256"],
            )
        codec.forget()

    return docs.withColumn("_digests", digested("text")).select(
        *[F.col(c) for c in docs.columns if c not in ("n_tokens", "ids_sha256", "decoded_sha256")], "_digests.*"
    )


def _slices(column: pa.Array) -> Iterator[list[str]]:
    _, offsets = tx.string_parts(column)
    for low, high in tx.slices(offsets):
        yield column.slice(low, high - low).fill_null("").to_pylist()


def read_definition(tokenizer_dir: str | None = None) -> str:
    """The tokenizer's JSON definition from a folder (default: the one that TOKENIZER_DIR names)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and checksums of every document after encoding and decoding it."""
    docs = tx.documents(spark, tables_dir).select("doc_id", "text")
    return with_token_digests(docs, read_definition(tokenizer_dir)).drop("text")
