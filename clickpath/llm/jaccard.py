"""All groups of documents that share most of their word n-grams.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold. That bounds the number of shingles that only one of them
has. A set dealt into more pieces than this bound therefore has pieces equal to
its partner's, and an equi-join on pieces finds every linked pair.

* Sizes are cut into bands so narrow that linked texts lie in the same band or
  in neighbouring ones; each text is dealt out once for its own band and once for
  the next, for the largest texts of the two bands.
* A piece with no shingle or a single one says little. There are half as many
  pieces again as needed, and each text leaves out that many of its emptiest.
  Both texts of a pair rank equal pieces alike, so the fullest one stays in both.
* Texts with equal sets are one node from the start.
* Nodes that share a piece are compared by a parity sketch of the whole set:
  every shingle flips one bit, so two sketches never differ in more bits than
  the sets in shingles. A first pass keeps only the nearest partner of each node;
  a second one looks at all partners to which a node is still not connected, in
  the pieces that are not within one group yet. So a large group of near copies
  is never written out as pairs, and no link between groups is lost.

Every pair that remains is checked on the exact shingle sets.

Edge cases: null texts and texts without a word have an empty set and are
linked with nothing, not even with each other. A text with fewer words than a
shingle is one shingle. Repeated rows and repeated ids belong to one document.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm import text as tx
from clickpath.runtime import work_table

SHINGLE_WORDS = 4
PERCENT = 85
SKETCH_BITS = 512
GROUP_ROWS = 2_000
_NEIGHBOURS = 12


@lru_cache(maxsize=8)
def size_bands(percent: int) -> np.ndarray:
    """Least size of each band: a text's linked partners are in its own band or the ones beside it."""
    edges = [1, 2]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, (edges[-1] - 1) * 100 // percent + 1))
    return np.array(edges)


def most_apart(largest: int, percent: int) -> int:
    """Shingles that only one of two linked texts can have, for texts of at most ``largest`` shingles."""
    return (100 - percent) * 2 * largest // (100 + percent)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for low, high, words, at in tx.hashed_words(column):
        for k in range(high - low):
            yield np.unique(tx.shingles(words[at[k] : at[k + 1]], size))


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit id that equal sets share."""
    mixed = tx.splitmix(shingles)
    return int(tx.splitmix(np.array([mixed.sum(dtype=np.uint64)]))[0].astype(np.int64))


def set_pieces(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of a text: the fullest pieces of its set, dealt out for its own size band and for the next."""
    edges = size_bands(percent)
    band = int(np.searchsorted(edges, len(shingles), side="right")) - 1
    mixed = tx.splitmix(shingles)
    found = []
    for b in (band, band + 1):
        apart = most_apart(int(edges[b + 1]) - 1, percent)
        if not apart or not len(shingles):
            continue
        spare = 1 + apart // 2
        pieces = apart + 1 + spare
        piece = ((shingles >> np.uint64(32)) * np.uint64(pieces) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        content = np.zeros(pieces, np.uint64)
        content[piece[starts]] = np.bitwise_xor.reduceat(mixed, starts)
        key = tx.splitmix(content ^ tx.splitmix(np.arange(pieces) + (b << 40)))
        rank = (np.bincount(piece, minlength=pieces).astype(np.uint64) << np.uint64(40)) | (key >> np.uint64(24))
        found.append(key[np.argpartition(rank, spare)[spare:]])
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def parity_sketch(shingles: np.ndarray, most_bits: int = 1 << 40) -> bytes:
    """Parity of the number of shingles at each place; from SKETCH_BITS places up to as many as shingles."""
    bits = SKETCH_BITS
    while bits < min(len(shingles), most_bits):
        bits *= 2
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


class Sketches:
    """Parity sketches of many rows; a longer one is folded in half to compare it with a shorter one."""

    def __init__(self, data: list[bytes]):
        self.width = np.array([len(d) for d in data], np.int64)
        self.row = np.zeros(len(data), np.int64)
        self.whole, self.folded = {}, {}
        for width in np.unique(self.width).tolist():
            rows = np.flatnonzero(self.width == width)
            self.row[rows] = np.arange(len(rows))
            whole = np.frombuffer(b"".join(data[k] for k in rows), np.uint64).reshape(len(rows), -1)
            self.whole[width] = whole
            self.folded[width // 2] = whole[:, : whole.shape[1] // 2] ^ whole[:, whole.shape[1] // 2 :]

    def apart(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Hamming distance of rows x and y; 0, which rules nothing out, if one is over twice as long."""
        found = np.zeros(len(x), np.int64)
        least, most = np.minimum(self.width[x], self.width[y]), np.maximum(self.width[x], self.width[y])
        for width in np.unique(least).tolist():
            for other in (width, 2 * width):
                at = np.flatnonzero((least == width) & (most == other))
                if not len(at):
                    continue
                a, b = x[at], y[at]
                a, b = np.where(self.width[a] <= self.width[b], a, b), np.where(self.width[a] <= self.width[b], b, a)
                second = self.whole[width] if other == width else self.folded[width]
                bits = self.whole[width][self.row[a]] ^ second[self.row[b]]
                found[at] = np.bitwise_count(bits).sum(1, dtype=np.int64)
        return found


def with_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, node (the id of the shingle set) and its sketches, a short and a full one, for each row."""

    @F.arrow_udf("struct<n_shingles:long,node:long,sketch:binary,full_sketch:binary>")
    def described(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            sets = [(len(s), set_id(s), parity_sketch(s, SKETCH_BITS), parity_sketch(s)) for s in shingle_sets(column, words)]
            fields = zip(*sets) if sets else ((), (), (), ())
            arrays = [pa.array(f, t) for f, t in zip(fields, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))]
            yield pa.StructArray.from_arrays(arrays, ["n_shingles", "node", "sketch", "full_sketch"])

    return docs.select("doc_id", described("text").alias("_set")).select("doc_id", "_set.*")


def piece_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """One row per sketch piece: its key and the node it belongs to."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(keys: list, nodes: list, sizes: list) -> pa.RecordBatch:
            columns = [np.concatenate(keys).astype(np.int64), np.repeat(np.array(nodes, np.int64), sizes)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["piece", "node"])

        for rows in batches:
            keys, nodes, sizes, waiting = [], [], [], 0
            for shingles in shingle_sets(rows.column(0), words):
                pieces = set_pieces(shingles, percent)
                if len(pieces):
                    keys.append(pieces)
                    nodes.append(set_id(shingles))
                    sizes.append(len(pieces))
                    waiting += len(pieces)
                if waiting > 200_000:
                    yield batch(keys, nodes, sizes)
                    keys, nodes, sizes, waiting = [], [], [], 0
            if waiting:
                yield batch(keys, nodes, sizes)

    return docs.select("text").mapInArrow(cut, "piece long, node long")


def _possible(sketch: Sketches, size: np.ndarray, part: np.ndarray, x: np.ndarray, y: np.ndarray, percent: int):
    """Distance of the sketches of rows x and y, and whether they can be linked and are not connected yet."""
    apart = sketch.apart(x, y)
    both = size[x] + size[y]
    return apart, (part[x] != part[y]) & (apart * (100 + percent) <= (100 - percent) * both)


def near_pairs(members: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of nodes (a, b) that share a piece, are in different parts and whose sketches allow a link.

    ``members`` has piece, node, part, n_shingles, sketch and blocks: the nodes of
    a very frequent piece are dealt into that many blocks, and two blocks at a
    time are compared. With ``nearest`` every node gives only its nearest partner
    of each piece, and nodes are compared with those of their own block alone.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(table: pa.Table) -> pa.RecordBatch:
            table = table.combine_chunks()
            piece, i, j, node, part, size = (table.column(k).to_numpy() for k in range(6))
            sketch = Sketches(table.column(6).to_pylist())
            new = (np.diff(piece, prepend=piece[0]) != 0) | (np.diff(i, prepend=i[0]) != 0) | (np.diff(j, prepend=j[0]) != 0)
            group = np.cumsum(new)
            sizes = np.bincount(group)
            found = []
            # Small groups: every row with the next ones of its group, for all groups at once.
            for step in range(1, min(_NEIGHBOURS, int(sizes.max()))):
                x = np.flatnonzero((group[step:] == group[:-step]) & (sizes[group[step:]] <= _NEIGHBOURS))
                apart, good = _possible(sketch, size, part, x, x + step, percent)
                found.append((x[good], x[good] + step, apart[good]))
            starts = np.concatenate([[0], np.cumsum(sizes)])
            for g in np.flatnonzero(sizes > _NEIGHBOURS).tolist():
                rows = np.arange(starts[g], starts[g + 1])
                # Rows are in order of their part, so those of other parts follow the last one of their own.
                others = starts[g] + np.searchsorted(part[rows], part[rows], side="right")
                for row, other in zip(rows.tolist(), others.tolist()):
                    if other == starts[g + 1]:
                        break
                    partners = np.arange(other, starts[g + 1])
                    apart, good = _possible(sketch, size, part, np.full(len(partners), row), partners, percent)
                    if nearest and good.any():
                        good &= apart == apart[good].min()
                    found.append((np.full(good.sum(), row), partners[good], apart[good]))
            x, y, apart = (np.concatenate(f) for f in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
            if nearest:
                x, y, apart = np.concatenate([x, y]), np.concatenate([y, x]), np.tile(apart, 2)
                order = np.lexsort((y, apart, x))
                order = order[np.diff(x[order], prepend=-1) != 0]
                x, y = x[order], y[order]
            a, b = np.minimum(node[x], node[y]), np.maximum(node[x], node[y])
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if waiting is None else pa.concat_tables([waiting, table])
            piece = table.column(0).to_numpy()
            # The last piece may go on in the next batch.
            full = int(np.searchsorted(piece, piece[-1]))
            if full:
                yield pairs(table.slice(0, full))
            waiting = table.slice(full)
        if waiting is not None and len(waiting):
            yield pairs(waiting)

    own = F.pmod(F.xxhash64("piece", "node"), F.col("blocks")).cast("int")
    others = F.array(own) if nearest else F.sequence(F.lit(0), F.col("blocks") - 1)
    split = members.withColumn("_own", own).withColumn("_other", F.explode(others))
    rows = split.select(
        "piece", F.least("_own", "_other").alias("i"), F.greatest("_own", "_other").alias("j"),
        "node", "part", "n_shingles", "sketch",
    )
    rows = rows.repartition("piece", "i", "j").sortWithinPartitions("piece", "i", "j", "part", "node")
    return rows.mapInArrow(compare, "a long, b long").distinct()


def possible_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those of the node pairs (a, b) whose full sketches allow a link; the short ones say little about long texts."""

    @F.arrow_udf("long")
    def apart(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in batches:
            rows = np.arange(len(a))
            yield pa.array(Sketches(a.to_pylist() + b.to_pylist()).apart(rows, rows + len(a)))

    sides = [nodes.select(F.col("node").alias(k), F.col("full_sketch").alias(f"_{k}"), F.col("n_shingles").alias(f"_n{k}"))
             for k in ("a", "b")]
    both = pairs.join(sides[0], "a").join(sides[1], "b").withColumn("_apart", apart("_a", "_b"))
    return both.where(F.col("_apart") * (100 + percent) <= (F.col("_na") + F.col("_nb")) * (100 - percent)).select("a", "b")


def linked(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the node pairs (a, b) whose exact sets reach the threshold.

    ``nodes`` gives one document and the sketches of each node; only those documents' texts are compared.
    """

    @F.arrow_udf("array<long>")
    def as_set(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            sets = [s.astype(np.int64) for s in shingle_sets(column, words)]
            yield pa.array(sets, pa.list_(pa.int64()))

    pairs = work_table(possible_pairs(pairs, nodes, percent), "candidate-pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # Written out, so that Spark knows how few they are before it plans the join with the texts.
    wanted = work_table(ends.join(nodes, "node").select("doc_id", "node"), "candidate-documents")
    texts = work_table(docs.join(wanted, "doc_id").select("node", as_set("text").alias("items")), "candidate-sets")
    both = (
        pairs.join(texts.select(F.col("node").alias("a"), F.col("items").alias("_a")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("items").alias("_b")), "b")
    )
    shared = F.size(F.array_intersect("_a", "_b"))
    union = F.size("_a") + F.size("_b") - shared
    return both.where(shared * 100 >= union * percent).select("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node that each node is connected to: columns node and component.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, to the least node it knows.
    """
    edges = work_table(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links"
    )
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        joined = edges.join(least, "u")
        edges = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(joined.select("u", F.col("m").alias("v")))
        edges = work_table(edges.where("u != v").distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now


def similar_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id (the least doc_id reachable by links, itself included).

    ``docs`` needs doc_id and text; ``percent`` is the least similarity that links.
    """
    docs = docs.select("doc_id", "text")
    sets = work_table(with_sets(docs, words), "shingle-sets")
    nodes = sets.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "sketch", "full_sketch")]
    )
    piece = Window.partitionBy("piece")
    shared = work_table(
        piece_rows(docs, words, percent)
        .withColumns({"_least": F.min("node").over(piece), "_most": F.max("node").over(piece)})
        .where("_least != _most")
        .select("piece", "node")
        .distinct()  # a repeated text gives the same rows again
        .withColumn("blocks", F.ceil(F.count("*").over(piece) / GROUP_ROWS).cast("int")),
        "shared-pieces",
    )
    sketches = nodes.select("node", "n_shingles", "sketch")
    first = near_pairs(shared.join(sketches, "node").withColumn("part", F.col("node")), percent, nearest=True)
    links = work_table(linked(first, docs, nodes, words, percent), "links")
    parts = shared.join(components(links), "node", "left").withColumn("part", F.coalesce("component", "node"))
    # Most pieces lie within one part by now and have nothing left to compare.
    open_pieces = (
        parts.withColumns({"_least": F.min("part").over(piece), "_most": F.max("part").over(piece)})
        .where("_least != _most")
        .select("piece", "node", "blocks", "part")
    )
    second = near_pairs(open_pieces.join(sketches, "node"), percent, nearest=False)
    links = links.union(linked(second, docs, nodes, words, percent))
    found = sets.select("doc_id", "n_shingles", "node").join(components(links), "node", "left").withColumn(
        "part", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))
    )
    least = found.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("_least"))
    return found.join(least, "part", "left").select(
        "doc_id", "n_shingles", F.coalesce("_least", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near copies of every document: four-word shingles, similarity of at least 0.85."""
    return similar_groups(tx.documents(spark, tables_dir))
