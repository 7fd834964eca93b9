import re
from collections import Counter
from random import Random

import numpy as np
import pytest
import xxhash

from onblock.llm import corpus as tables
from onblock.llm.components import find_connected_components
from onblock.llm.queries import simhash_groups
from onblock.llm.simhash import drop_near_duplicates, group_fingerprints
from onblock.sources.scratch import ScratchSpace
from tests.helpers import settings, collect_tuples
from tests.samples import table


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), 42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_cluster_ids(ids, fingerprints, max_distance=2):
    """Cluster by pairwise Hamming distance and return the minimum id in each row's component."""
    bits = np.array(fingerprints, np.uint64)
    labels = np.arange(len(bits))
    for i, j in np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance):
        labels[labels == labels[i]] = labels[j]
    clusters = [
        [ids[row] for row in np.flatnonzero(labels == label)] for label in labels
    ]
    return [min(set(cluster) - {None}, default=None) for cluster in clusters]


def test_clusters_match_brute_force_comparison(spark, corpus):
    ids = [doc_id for doc_id, _ in corpus.texts()]
    fingerprints = [fingerprint(text) for _, text in corpus.texts()]

    actual = collect_tuples(simhash_groups(spark, corpus.folder))

    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        brute_force_cluster_ids(ids, fingerprints),
    )
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize(("max_distance", "cell_size"), [(0, 1), (2, 40), (3, 1024)])
def test_finds_all_matches_in_skewed_buckets_and_across_batches(
    spark, max_distance, cell_size
):
    rng = Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(700):
        flipped_bits = rng.sample(range(64), rng.randrange(5))
        fingerprints.append(
            rng.choice(fingerprints[:30]) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    rows = [(n, str(n), value) for n, value in enumerate(signed_fingerprints)]
    fingerprints_df = table(
        spark, "doc_id long, doc_key string, fingerprint long", rows
    )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        clusters_df = group_fingerprints(fingerprints_df, max_distance, cell_size)

    expected = brute_force_cluster_ids(
        range(len(fingerprints)), fingerprints, max_distance
    )
    assert collect_tuples(clusters_df, "doc_id", "component_id") == list(
        enumerate(expected)
    )


def test_long_randomly_ordered_chain_forms_one_component(spark):
    chain = Random(1).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (101, 100)
    ] * 2

    roots = find_connected_components(
        table(spark, "node long, lower long", edges), ScratchSpace(spark)
    )

    assert collect_tuples(roots) == [*((node, 0) for node in range(1, 60)), (101, 100)]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(
    spark, odd_corpus
):
    docs = tables.read_documents(spark, odd_corpus.folder)
    rows = odd_corpus.texts()

    deduped_df = drop_near_duplicates(docs)

    first_indices = set(
        brute_force_cluster_ids(
            range(len(rows)), [fingerprint(text) for _, text in rows]
        )
    )
    actual = [
        (doc_id, text or "")
        for doc_id, text in collect_tuples(deduped_df, "doc_id", "text")
    ]
    assert Counter(actual) == Counter(rows[index] for index in first_indices)
    assert deduped_df.columns == docs.columns
