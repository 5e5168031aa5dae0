"""Encoding and decoding with a sentencepiece BPE model, by merge rounds over arrays.

The characters of all new words lie one after another in one array. A round
finds the best rule of every piece of a word at once (a minimum by segment),
applies it at its leftmost places and closes the gaps; words without any rule
left drop out. Rounds go on until no word is left. The result is that of the
sentencepiece library, which keeps a queue for each text instead.

A word starts at every space that follows another character. Long words fall
into segments: no token of the vocabulary crosses a border between two
characters that stand side by side in none of its tokens.

Edge cases: a null text counts as an empty one, which has only the end token.
Repeated rows are encoded one by one, an empty table gives an empty result, and
columns of the table that are named like new ones are replaced. Models that
change texts before encoding them are refused.
"""

from __future__ import annotations

import codecs
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import text as tx
from clickpath.llm.bpe import joined

MODEL_FILE = "piece_bpe_32k.model"
REMEMBERED_WORDS, REMEMBERED_CHARACTERS = 200_000, 4_000_000

_SPACE = "▁"
_WORD = regex.compile(f"{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+")
_NEVER = np.int64(1 << 40)
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}"

codecs.register_error("replace each byte", lambda error: (_REPLACEMENT, error.start + 1))


class PieceCodec:
    """Encoder and decoder for the content of a sentencepiece BPE model file."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        probe = "  ﬁ Å\t①  a "
        if library.decode(library.encode(probe)) != probe or library.encode(probe + _SPACE) != library.encode(probe + " "):
            raise ValueError("the model changes texts before encoding them, which is not supported")
        size = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(size)]
        marks = [library.is_control(i) or library.is_unknown(i) for i in range(size)]
        plain = {names[i]: i for i in range(size) if not marks[i] and not library.is_byte(i)}
        self.end, self.unknown = library.eos_id(), library.unk_id()
        self.bytes_at = library.piece_to_id("<0x00>") if any(map(library.is_byte, range(size))) else None

        # Characters of tokens that are no token themselves get numbers after the vocabulary.
        letters = sorted(set("".join(plain)) - plain.keys())
        self.first_letter = size
        symbols = plain | {c: size + k for k, c in enumerate(letters)}
        single = {ord(c): i for c, i in symbols.items() if len(c) == 1}
        # A character outside the vocabulary has its code point as a negative number.
        self.symbol_of = -np.arange(0x110000, dtype=np.int32) - 1
        self.symbol_of[list(single)] = list(single.values())
        self.letter_points = np.array([ord(c) for c in letters], np.int64)
        self._read_rules(plain, symbols, [library.get_score(i) for i in range(size)])

        texts = [b"" if library.is_control(i) else name.replace(_SPACE, " ").encode() for i, name in enumerate(names)]
        texts[self.unknown] = library.decode([self.unknown]).encode()
        if self.bytes_at is not None:
            texts[self.bytes_at : self.bytes_at + 256] = [bytes([b]) for b in range(256)]
        self.texts, self.numbers = _table(texts), _table([b"%d " % i for i in range(size)])
        self.spaced = np.array([name.startswith(_SPACE) for name in names])
        self.silent = np.array([library.is_control(i) for i in range(size)])
        self.forget()

    def forget(self) -> None:
        """Drop the words met so far, which take more memory than the tables."""
        self.seen: dict[str, bytes] = {}
        self.characters = 0

    def _read_rules(self, plain: dict[str, int], symbols: dict[str, int], scores: list[float]) -> None:
        """Every way to join two symbols to a token, ranked by score; equal scores have equal ranks."""
        ranks = dict(zip(sorted({scores[i] for i in plain.values()}, reverse=True), range(len(plain))))
        rules, inner, early = [], set(), set()
        for name, token in plain.items():
            rank = ranks[scores[token]]
            for cut in range(1, len(name)):
                inner.add((ord(name[cut - 1]) << 32) | ord(name[cut]))
                first, second = symbols.get(name[:cut]), symbols.get(name[cut:])
                if first is None or second is None:
                    continue
                rules.append(((first << 32) | second, rank, token))
                # A part may be made later than the whole. It is then made in one place at a time.
                early.update(p for p in (first, second) if p < self.first_letter and ranks[scores[p]] >= rank)
        self.rule_keys, self.rule_ranks, self.rule_tokens = np.array(sorted(rules), np.int64).reshape(-1, 3).T
        self.inner = np.array(sorted(inner), np.int64)
        self.one_by_one = np.zeros(self.first_letter, bool)
        self.one_by_one[list(early)] = True

    def _rules(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and token of the rule for each pair of symbols; never, if there is none."""
        if not len(self.rule_keys):
            return np.full(len(first), _NEVER), np.zeros(len(first), np.int64)
        key = (first << 32) | second
        at = np.minimum(np.searchsorted(self.rule_keys, key), len(self.rule_keys) - 1)
        return np.where(self.rule_keys[at] == key, self.rule_ranks[at], _NEVER), self.rule_tokens[at]

    def _segments(self, points: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The number of the segment each character is in; a segment never runs from one word into the next."""
        new = np.zeros(len(points), bool)
        new[starts] = True
        if len(self.inner):
            pair = (points[:-1] << 32) | points[1:]
            at = np.minimum(np.searchsorted(self.inner, pair), len(self.inner) - 1)
            new[1:] |= self.inner[at] != pair
        return np.cumsum(new) - 1

    def _merge(self, points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols left of the characters of all words, and the place of each symbol's first character."""
        symbols = self.symbol_of[points].astype(np.int64)
        segment, place = self._segments(points, starts), np.arange(len(points))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            rank, token = np.full(len(symbols), _NEVER), np.zeros(len(symbols), np.int64)
            inside = np.flatnonzero((segment[1:] == segment[:-1]) & (symbols[1:] >= 0) & (symbols[:-1] >= 0))
            rank[inside], token[inside] = self._rules(symbols[inside], symbols[inside + 1])
            first = np.flatnonzero(np.diff(segment, prepend=-1))
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(symbols)))
            final = least == _NEVER
            done.append((symbols[final], place[final]))

            hit = np.flatnonzero((rank == least) & ~final)
            leftmost = np.diff(segment[hit], prepend=-1) != 0
            if len(hit):
                # All places of a segment's rule at once, if it is one rule and its token is never needed earlier.
                group = np.cumsum(leftmost) - 1
                lead = np.flatnonzero(leftmost)
                alone = self.one_by_one[token[hit]] | (token[hit] != token[hit][lead][group])
                hit = hit[leftmost | ~np.logical_or.reduceat(alone, lead)[group]]
                # Of places that overlap, every other one from the left.
                run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
                hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))) % 2 == 0]
            symbols[hit] = token[hit]
            kept = ~final
            kept[hit + 1] = False
            symbols, segment, place = symbols[kept], segment[kept], place[kept]
        symbols, place = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(place)
        return symbols[order], place[order]

    def _spell(self, symbols: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the symbols: characters outside the vocabulary become their bytes or the unknown token."""
        strange = np.flatnonzero((symbols < 0) | (symbols >= self.first_letter))
        if not len(strange):
            return symbols, place
        points = -symbols[strange] - 1
        letters = points < 0
        points[letters] = self.letter_points[symbols[strange][letters] - self.first_letter]
        if self.bytes_at is None:
            symbols[strange] = self.unknown
            return symbols, place
        raw = "".join(map(chr, points)).encode()
        sizes = np.ones(len(symbols), np.int64)
        sizes[strange] = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        ids = np.repeat(symbols, sizes)
        is_byte = np.zeros(len(symbols), bool)
        is_byte[strange] = True
        ids[np.repeat(is_byte, sizes)] = np.frombuffer(raw, np.uint8).astype(np.int64) + self.bytes_at
        return ids, np.repeat(place, sizes)

    def _learn(self, words: list[str]) -> None:
        """Encode new words and remember them."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        limits = np.cumsum([0, *map(len, words)])
        ids, place = self._spell(*self._merge(points, limits[:-1]))
        data, ends = ids.astype("<i4").tobytes(), (np.searchsorted(place, limits) * 4).tolist()
        self.seen.update(zip(words, (data[a:b] for a, b in zip(ends, ends[1:])), strict=True))
        self.characters += int(limits[-1])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, with the end token."""
        if len(self.seen) > REMEMBERED_WORDS or self.characters > REMEMBERED_CHARACTERS:
            self.forget()
        words = [_WORD.findall(_SPACE + text.replace(" ", _SPACE)) if text else [] for text in texts]
        new = set().union(*words) - self.seen.keys()
        if new:
            self._learn(list(new))
        end = np.array([self.end], "<i4").tobytes()
        return [np.frombuffer(b"".join([*map(self.seen.__getitem__, w), end]), "<i4") for w in words]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding puts before it."""
        # Bytes on both sides of a control token never form one character.
        runs = [run[~self.silent[run]] for run in np.split(ids, np.flatnonzero(self.silent[ids]))]
        runs = [run for run in runs if len(run)]
        text = "".join(joined(*self.texts, run).decode("utf-8", errors="replace each byte") for run in runs)
        return text[1:] if runs and self.spaced[runs[0][0]] else text


def _table(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(strings), np.uint8), np.cumsum([0, *map(len, strings)])


@lru_cache(maxsize=1)
def codec_of(model: bytes) -> PieceCodec:
    """The codec of a model; a Python worker builds it once for all its tasks."""
    return PieceCodec(model)


def _encoded(codec: PieceCodec, column: pa.Array) -> Iterator[np.ndarray]:
    """Token ids of each text of a column, about a megabyte of text at a time."""
    _, offsets = tx.string_parts(column)
    for low, high in tx.slices(offsets):
        yield from codec.encode(column.slice(low, high - low).fill_null("").to_pylist())


def with_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each text with the end token."""

    @F.arrow_udf("array<int>")
    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_of(model)
        for column in columns:
            yield pa.array(list(_encoded(codec, column)), pa.list_(pa.int32()))
        codec.forget()

    return docs.withColumn("ids", encoded("text"))


def with_decoded(tokens: DataFrame, model: bytes) -> DataFrame:
    """``tokens`` with ``decoded``, the text of the token ids in ``ids`` (null: empty)."""

    @F.arrow_udf("string")
    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_of(model)
        for column in columns:
            yield pa.array([codec.decode(np.array(x or [], np.int64)) for x in column.to_pylist()], pa.string())

    return tokens.withColumn("decoded", decoded("ids"))


def with_piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with the number of tokens and checksums of the ids and of the text decoded from them."""
    fields = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}

    @F.arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digested(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_of(model)
        for column in columns:
            found: list[list] = [[], [], []]
            for ids in _encoded(codec, column):
                found[0].append(len(ids))
                found[1].append(hashlib.sha256(joined(*codec.numbers, ids)[:-1]).hexdigest())
                found[2].append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            yield pa.StructArray.from_arrays(list(map(pa.array, found, fields.values())), names=list(fields))
        codec.forget()

    return docs.withColumn("_digests", digested("text")).select(
        *[F.col(c) for c in docs.columns if c not in fields], "_digests.*"
    )


def read_model(tokenizer_dir: str | None = None) -> bytes:
    """The content of the model file in a folder (default: the one that TOKENIZER_DIR names)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and checksums of every document after encoding and decoding it."""
    docs = tx.documents(spark, tables_dir).select("doc_id", "text")
    return with_piece_digests(docs, read_model(tokenizer_dir)).drop("text")
