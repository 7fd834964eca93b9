import zlib
from collections import Counter, defaultdict
from random import Random

from pyspark.sql import functions as F

from onblock.llm.offsets import with_offset
from onblock.llm.queries import balanced_shards
from onblock.llm.sharding import shard_documents
from onblock.operators.joins import BROADCAST_LIMIT_CONF
from onblock.sources.scratch import ScratchSpace
from tests.helpers import collect_dicts, settings, collect_tuples
from tests.llm.corpora import make_documents_df
from tests.samples import table


def assert_balanced_and_contiguous(rows, num_shards, slack=0.0):
    sizes = [row["size"] for row in rows]
    mean_shard_size = sum(sizes) / num_shards
    assert {row["shard"] for row in rows} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row["shard"] == shard]
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        shard_size = sum(row["size"] for row in shard_rows)
        assert abs(shard_size - mean_shard_size) <= slack * mean_shard_size + max(
            sizes, default=0
        )


def test_shards_are_balanced_and_colocate_duplicate_texts(spark, corpus):
    rows = collect_dicts(balanced_shards(spark, corpus.folder))

    contents = [(n, text.encode()) for n, text in corpus.texts()]
    expected = [(n, len(content) + 1, zlib.crc32(content)) for n, content in contents]
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == Counter(
        expected
    )
    assert_balanced_and_contiguous(rows, 16)
    shards_by_checksum = defaultdict(set)
    for row in rows:
        shards_by_checksum[row["text_crc32"]].add(row["shard"])
    assert all(len(shards) == 1 for shards in shards_by_checksum.values())


def test_label_propagation_reduces_edge_cut_within_shard_quotas(spark):
    rng = Random(1)
    edges = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(240) for _ in range(4)
    ]
    edges_df = table(spark, "doc_id long, other_id long", [*edges, (1, None), (2, 999)])
    docs = make_documents_df(spark, *("x" * rng.randrange(20, 40) for _ in range(240)))

    rows = collect_dicts(
        shard_documents(docs, edges_df, shards=4, slack=0.2, max_passes=5)
    )

    shard_by_doc = {row["doc_id"]: row["shard"] for row in rows}
    random_edge_cut = 0.75 * sum(src != dst for src, dst in edges)
    assert (
        sum(shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges)
        < random_edge_cut / 3
    )
    assert_balanced_and_contiguous(rows, 4, slack=0.2)


def test_splits_oversized_group_with_broadcast_disabled(spark):
    docs = make_documents_df(
        spark, *("copy" if n % 3 == 0 else f"{n:04}" for n in range(240))
    )

    with settings(spark, {BROADCAST_LIMIT_CONF: "0"}):
        rows = collect_dicts(shard_documents(docs, shards=8, max_passes=1))

    assert_balanced_and_contiguous(rows, 8)
    duplicates_per_shard = Counter(
        row["shard"] for row in rows if row["doc_id"] % 3 == 0
    )
    assert max(duplicates_per_shard.values()) == 240 // 8


def test_offsets_accumulate_per_key_across_partitions(spark):
    df = spark.range(200).withColumn("key", F.col("id") % 3 == 0)

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        offsets_df = with_offset(
            df, F.col("id"), ["id"], ScratchSpace(spark), keys=["key"]
        )

    expected = [
        sum(m for m in range(n) if (m % 3 == 0) == (n % 3 == 0)) for n in range(200)
    ]
    assert collect_tuples(offsets_df, "id", "offset") == list(enumerate(expected))
