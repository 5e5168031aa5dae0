"""The prefix trie of logged conversations: which starts they share, and what sharing them saves.

Equal conversations are collapsed first. From then on one of them, the one with
the least id, stands for all with its weight, and a separate list keeps the ids
that end there. An anti-join with the starts that go on drops every sequence
that is a proper prefix of another one; the rest are the leaves. Each sequence
then adds its weight, its leaf and its own nodes to all its prefixes in one
grouping, so no step walks the trie level by level.

A node is known by the hash of its turns. It belongs to the sequence with the
least id among those that pass through it. A sequence owns its nodes from some
depth on, so a sum from the end of the sequence back to a turn covers exactly
what it adds to the subtree there, and every node is counted once.

Edge cases: rows without a conversation id are left out; a null role or text is
an empty one. Turns are taken in order of their number, null first, then of role
and text; repeated rows are turns of their own. Other columns are ignored. An
empty table gives an empty result. Two different starts have the same hash with
a chance of about 1 in 10^38.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.operators.skew import salted_join
from clickpath.runtime import work_table

_WORD = r"[^\x20\x09-\x0D]+"


def starts(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per start of each conversation: conv_id, depth, hashes ``a`` and ``b``, ``words`` of its last text.

    Depth 0 is the start without a turn. ``conversations`` adds ids that may have no turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(text).alias("x"), F.xxhash64(F.lit(1), text).alias("y"),
        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"),
    )
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "x", "y")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    placed = hashed.withColumn("depth", F.row_number().over(ordered)).select(
        "conv_id",
        "depth",
        # Each turn's hash covers its place, so their exclusive or depends on the order of the turns.
        F.bit_xor(F.xxhash64("depth", "role", "x")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("depth", "role", "y")).over(so_far).alias("b"),
        "words",
    )
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    roots = ids.where("conv_id is not null").distinct().selectExpr(
        "conv_id", "0 as depth", "0L as a", "0L as b", "0L as words"
    )
    return placed.union(roots)


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first id and the digest of each list of ids; lists come one after another and may be of any length."""
    known, first, digest = None, None, hashlib.sha256()
    for batch in batches:
        ids = batch.column("conv_id").to_numpy()
        keys = np.stack([batch.column(c).to_numpy() for c in ("depth", "a", "b")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), len(ids)]
        done: list[tuple[int, str]] = []
        for low, high in zip(cuts, cuts[1:]):
            if low == high:
                continue
            key, text = tuple(keys[:, low].tolist()), ",".join(map(str, ids[low:high].tolist()))
            if key == known:
                digest.update(b",")
            else:
                if known is not None:
                    done.append((first, digest.hexdigest()))
                known, first, digest = key, int(ids[low]), hashlib.sha256()
            digest.update(text.encode())
        yield _digest_rows(done)
    if known is not None:
        yield _digest_rows([(first, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    ids, digests = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "ends"])


def sequences(found: DataFrame) -> DataFrame:
    """The distinct whole conversations: least ``conv_id``, ``weight``, node, and ``ends``, a digest of their ids.

    A list of ids is read in order and never held as a whole; only its digest is kept.
    """
    last = found.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("conv_id", "end.*")
    last = work_table(last, "conversation-ends")
    keys = ["depth", "a", "b"]
    whole = last.groupBy(keys).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    repeated = whole.where("weight > 1").select(*keys)
    lists = last.join(repeated, keys, "left_semi").repartition(*keys).sortWithinPartitions(*keys, "conv_id")
    digests = lists.select("conv_id", *keys).mapInArrow(_list_digests, "conv_id long, ends string")
    own = F.sha2(F.col("conv_id").cast("string"), 256)
    return whole.join(digests, "conv_id", "left").select("conv_id", "weight", *keys, F.coalesce("ends", own).alias("ends"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations.

    ``turns`` has conv_id, turn, role and text. A node is a distinct start of
    ``depth`` turns; its members are the conversations that begin with it.
    Returned are the least member as ``conv_id``, the parent's as
    ``parent_conv_id``, ``n_convs`` members, ``n_children``, ``n_leaves`` below
    or at the node, ``saved_tokens`` (words not read again if the texts of the
    subtree are processed once per node) and ``ends_sha256``, a digest of the
    ids of the members that end here.
    """
    keys = ["depth", "a", "b"]
    found = work_table(starts(turns, conversations), "conversation-starts")
    whole = work_table(sequences(found), "conversation-sequences")
    # The starts of one conversation for each sequence, with the weight of all.
    kept = found.join(whole.select("conv_id", "weight", F.col("depth").alias("length"), "ends"), "conv_id")
    kept = work_table(kept, "sequence-starts")
    continued = kept.where("depth < length").select(*keys).distinct()
    leaves = whole.join(continued, keys, "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    nodes = kept.groupBy(keys).agg(F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.max("words").alias("words"))
    nodes = work_table(nodes, "trie-nodes")
    # A node is joined to its owner only, so a start that many conversations share is one row here too.
    owned = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    rows = kept.join(owned, ["conv_id", "depth"], "left").join(leaves, "conv_id", "left")
    along = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    rows = rows.select(
        "conv_id", *keys, "leaf",
        F.when(F.col("depth") == F.col("length"), F.col("ends")).alias("ends"),
        F.sum("saved").over(along.rowsBetween(Window.unboundedPreceding, 0)).alias("saved"),
        F.lag("saved").over(along).isNotNull().cast("int").alias("child"),
        # The node above the first one that the conversation owns belongs to another conversation.
        (F.col("saved").isNull() & F.lag("saved").over(along).isNotNull()).alias("above"),
    )
    rows = work_table(rows, "sequence-shares")
    sums = rows.groupBy(keys).agg(
        F.min("conv_id").alias("conv_id"), F.sum("child").alias("n_children"), F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
        F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens"), F.max("ends").alias("ends"),
    )
    sums = sums.join(nodes.select("conv_id", "depth", "n_convs"), ["conv_id", "depth"])

    # One row per conversation looks up its branching point; many may branch off at the same node.
    node = F.struct(*keys).alias("node")
    above = rows.where("above").select("conv_id", F.col("depth").alias("above"), node)
    owners = nodes.select(node, F.col("conv_id").alias("owner"))
    branches = salted_join(above, owners, "node", above.groupBy("node").agg(F.count("*").alias("n")), ["conv_id"], "inner")
    parent = F.when(F.col("depth") == F.col("above") + 1, F.col("owner")).when(F.col("depth") > 0, F.col("conv_id"))
    return sums.join(branches.select("conv_id", "above", "owner"), "conv_id", "left").select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        parent.alias("parent_conv_id"),
        *[F.col(c).cast("long").alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
