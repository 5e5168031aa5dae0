"""Near copies leave the corpus, and the texts that stay are not moved for it."""

from __future__ import annotations

import random

import corpus_pipeline
from clickpath.runtime import work_table


def test_only_copies_and_repeated_rows_are_joined_with_the_texts(spark):
    draw = random.Random(4)
    # Invented texts of random words; some are copied under a larger id, one row comes twice.
    ids = sorted(draw.sample(range(1 << 60), 4_000))
    docs = [(d, " ".join(f"w{draw.randint(0, 9_999)}" for _ in range(9))) for d in ids]
    copies = [(ids[-1] + 1 + k, text) for k, (_, text) in enumerate(docs[:20])]
    empty = [(-1, None), (-2, "")]
    stored = work_table(spark.createDataFrame([*docs, *copies, *empty, docs[50]], "doc_id long, text string"), "documents")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Room for a table of the copies, not for one of all documents.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    try:
        kept = corpus_pipeline.keep_one_of_near_copies(spark, stored, "")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        found = [tuple(r) for r in kept.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(found, key=lambda r: r[0]) == sorted([*docs, *empty], key=lambda r: r[0])
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
