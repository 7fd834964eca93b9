import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from onblock.llm import token_shards
from onblock.llm.corpus import tokenizer_path
from onblock.llm.queries import wavelet_token_shards
from onblock.llm.wavelet import WaveletMatrix
from tests.helpers import list_data_files, settings, collect_tuples
from tests.llm.corpora import PROSE, make_documents_df, packed
from tests.llm.tokenizing import BYTES, reference_token_ids


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 40_000])
@pytest.mark.parametrize("alphabet", [[0], [0, 1, 5, 255], [7, 256, 50_256, 70_000]])
def test_wavelet_matrix_queries_match_numpy(length, alphabet):
    ids = np.random.default_rng(length).choice(alphabet, length)
    bounds = np.array([0, length // 3, length])

    matrix = WaveletMatrix.of(ids)

    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in [*alphabet, 2, -1, 1 << 20]:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        segments = np.split(ids == token, [length // 3])
        assert matrix.count(token, bounds).tolist() == [
            segment.sum() for segment in segments
        ]


def test_shards_store_reference_token_ids_in_document_order(spark, corpus):
    documents = corpus.texts()
    encoded = reference_token_ids(
        tokenizer_path(BYTES), [text for _, text in documents]
    )

    result_df = wavelet_token_shards(spark, corpus.folder)

    actual = collect_tuples(result_df, "start", "doc_id", "n_tokens", "ids_crc32")
    ids_with_eos = [(doc_id, [*ids, 0]) for (doc_id, _), ids in zip(documents, encoded)]
    expected = [
        (doc_id, len(ids), zlib.crc32(packed(ids))) for doc_id, ids in ids_with_eos
    ]
    assert Counter(row[1:] for row in actual) == Counter(expected)
    assert [row[0] for row in actual] == [0, *accumulate(row[2] for row in actual)][:-1]
    doc_ids = [-np.inf if row[1] is None else row[1] for row in actual]
    assert doc_ids == sorted(doc_ids)


def test_get_count_and_find_tokens_across_single_file_shards(spark, folder):
    texts = [PROSE[n:] for n in range(60)]
    path = tokenizer_path(BYTES)
    sequence = [
        (doc_id, token)
        for doc_id, ids in enumerate(reference_token_ids(path, texts))
        for token in [*ids, 7]
    ]
    [[target_token]] = reference_token_ids(path, [" the"])

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        token_shards.write_token_shards(
            make_documents_df(spark, *texts), folder, path, 7, shard_tokens=40
        )

    files = list_data_files(f"{folder}/shards")
    assert len(files) > 8 and all(
        pq.read_metadata(file).num_rows == 1 for file in files
    )
    occurrences = [
        (position, doc_id)
        for position, (doc_id, token) in enumerate(sequence)
        if token == target_token
    ]
    assert (
        collect_tuples(token_shards.find_token(spark, folder, target_token))
        == occurrences
    )
    counts = collect_tuples(token_shards.count_token(spark, folder, target_token))
    assert dict(counts) == Counter(doc_id for _, doc_id in occurrences)
    fetched = collect_tuples(
        token_shards.get_tokens_at(spark, folder, [300, 0, 0, len(sequence), -1])
    )
    assert fetched == [(0, sequence[0][1]), (300, sequence[300][1])]
