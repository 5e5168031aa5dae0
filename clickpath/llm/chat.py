"""Training text from logged conversations, each kept once at its full length.

A chat service logs the whole conversation so far after every exchange, so one
conversation appears as many rows of growing length. Every turn gets a rolling
hash of all turns up to it. A conversation whose last hash is also found before
the end of another one is a prefix of that one and is dropped by an anti-join.
Of equal conversations the one with the least id stays. The rest is rendered
with a marker line before and after each turn.

Edge cases: rows without a conversation id are left out. Repeated rows of a
turn count once; different rows with the same turn number are taken in the
order of role and text. Turns are compared by role and text in order of their
number, not by the number itself. A null role reads ``user``, a null text is
empty. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.runtime import work_table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, its place, the hash of all turns up to it, and whether it is the last.

    The texts themselves are not shuffled, only their hashes.
    """
    role, text = F.coalesce("role", F.lit("user")), F.coalesce("text", F.lit(""))
    hashed = (
        turns.where("conv_id is not null")
        .select("conv_id", "turn", role.alias("role"), F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
        .distinct()
    )
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "a", "b")
    rolling = ordered.rowsBetween(Window.unboundedPreceding, 0)
    placed = hashed.withColumns({"place": F.row_number().over(ordered), "_next": F.lead("conv_id").over(ordered)})
    # Each turn's hash covers its place, so their exclusive or depends on the order of the turns.
    return placed.select(
        "conv_id",
        "place",
        F.bit_xor(F.xxhash64("place", "role", "a")).over(rolling).alias("first_hash"),
        F.bit_xor(F.xxhash64("place", "role", "b")).over(rolling).alias("second_hash"),
        F.col("_next").isNull().alias("last"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids of the conversations that are no prefix of another, with n_turns and n_copies (equal ones)."""
    keys = ["place", "first_hash", "second_hash"]
    placed = work_table(turn_prefixes(turns), "turn-prefixes")
    whole = placed.where("last").groupBy(keys).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    # Distinct, so that a start which many conversations share is one row of the join.
    continued = placed.where("not last").select(*keys).distinct()
    return whole.join(continued, keys, "left_anti").select(
        "conv_id", F.col("place").cast("long").alias("n_turns"), "n_copies"
    )


def render(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and its turns as marked-up text."""
    role, text = F.coalesce("role", F.lit("user")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(text), F.xxhash64(F.lit(1), text), text.alias("text"))
    marked = F.transform(
        F.array_sort(F.collect_set(turn)),
        lambda t: F.concat(F.lit(TURN_START), t["role"], F.lit("\n"), t["text"], F.lit(TURN_END + "\n")),
    )
    return turns.where("conv_id is not null").groupBy("conv_id").agg(F.array_join(marked, "").alias("text"))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered text of every maximal conversation of the log."""
    turns = spark.read.parquet(f"{tables_dir}/conversations.parquet")
    kept = maximal_conversations(turns)
    return render(turns.join(kept, "conv_id", "left_semi")).join(kept, "conv_id").select(
        "conv_id", "n_turns", "n_copies", "text"
    )
