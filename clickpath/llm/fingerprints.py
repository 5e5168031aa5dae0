"""Document fingerprints that stay alike under edits: context-triggered piecewise hashing.

A rolling hash of the last seven bytes cuts a text wherever it hits a fixed
remainder, so cuts depend on nearby bytes only and an edit moves few of them.
Each piece adds one letter to the signature. The block size sets how far apart
cuts are: the least of 3, 6, 12, ... that gives about 64 pieces. A fingerprint
holds the block size and the signatures at that size and at twice that size:
``block:signature:signature``. Two fingerprints are compared by the edit
distance of their signatures at a block size that both have.

Edge cases: a null text counts as an empty one, with the fingerprint ``3::``.
Equal texts have equal fingerprints. A very repetitive text can have a cut at
every byte; its last letter then stands for all that follows the 63rd cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpath.llm import text as tx

WINDOW = 7
LENGTH = 64
LEAST_BLOCK = 3

_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_PLAIN = tx.splitmix(np.arange(256) + 2000)


def _signature(total: np.ndarray, down: np.ndarray, cuts: np.ndarray, start: int, end: int) -> str:
    """One letter per piece between cuts."""
    cuts = cuts[: LENGTH - 1]
    limits = np.concatenate([[start], cuts[cuts < end], [end]])
    pieces = tx.splitmix((total[limits[1:]] - total[limits[:-1]]) * down[limits[:-1]])
    return _LETTERS[(pieces >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def fingerprint_texts(column: pa.Array) -> list[str]:
    """The fingerprint of each text."""
    raw, offsets = tx.string_parts(column)
    found = []
    for low, high in tx.slices(offsets):
        part = raw[offsets[low] : offsets[high]]
        at = offsets[low : high + 1] - offsets[low]
        up, down = tx.powers(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_PLAIN[part] * up[: len(part)], out=total[1:])
        ends = np.arange(1, len(part) + 1)
        begins = np.maximum(ends - WINDOW, np.repeat(at[:-1], np.diff(at)))
        rolling = tx.splitmix((total[1:] - total[begins]) * down[begins]) >> np.uint64(32)
        for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
            if start == end:
                found.append(f"{LEAST_BLOCK}::")
                continue
            block = LEAST_BLOCK
            while block * LENGTH < end - start:
                block *= 2
            own = rolling[start:end]
            cuts = start + 1 + np.flatnonzero(own % np.uint64(block) == block - 1)
            while len(cuts) < LENGTH // 2 and block > LEAST_BLOCK:
                block //= 2
                cuts = start + 1 + np.flatnonzero(own % np.uint64(block) == block - 1)
            wide = cuts[rolling[cuts - 1] % np.uint64(2 * block) == 2 * block - 1]
            signatures = (_signature(total, down, c, start, end) for c in (cuts, wide))
            found.append(":".join((str(block), *signatures)))
    return found


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a string column."""

    @F.arrow_udf("string")
    def made(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(fingerprint_texts(column), pa.string())

    return made(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike two fingerprints are, from 0 to 1; 0 if they share no block size."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    left, right = F.split(a, ":"), F.split(b, ":")
    sizes = [F.get(x, F.lit(0)).cast("long") for x in (left, right)]

    def alike(i: int, j: int) -> Column:
        x, y = F.get(left, F.lit(i)), F.get(right, F.lit(j))
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest == 0, 0.0).otherwise(1 - F.levenshtein(x, y) / longest)

    return (
        F.when(a == b, 1.0)
        .when(sizes[0] == sizes[1], F.greatest(alike(1, 1), alike(2, 2)))
        .when(sizes[0] == 2 * sizes[1], alike(1, 2))
        .when(2 * sizes[0] == sizes[1], alike(2, 1))
        .otherwise(0.0)
    )
