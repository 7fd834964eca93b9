from collections import Counter

import pytest
import tiktoken

from onblock.llm import corpus as tables
from onblock.llm.byte_bpe import SPLIT_PATTERN, decode, encode, read_ranks
from onblock.llm.queries import byte_bpe_round_trip
from tests.helpers import get_physical_plan, settings, collect_tuples
from tests.llm.corpora import packed, sha256
from tests.samples import table


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tables.tokenizer_path("byte_bpe_50k.tiktoken"))


def make_reference_encoder(ranks):
    encoder = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoder.encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus, ranks):
    reference_encode = make_reference_encoder(ranks)

    actual = collect_tuples(byte_bpe_round_trip(spark, corpus.folder))

    encoded = [(n, text, reference_encode(text)) for n, text in corpus.texts()]
    expected = [
        (n, len(ids), sha256(packed(ids)), sha256(text)) for n, text, ids in encoded
    ]
    assert Counter(actual) == Counter(expected)


def test_multi_block_encoding_reuses_word_shuffle(spark, odd_corpus):
    ranks = read_ranks(tables.tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    reference_encode = make_reference_encoder(ranks)

    encoded_df = encode(
        tables.read_documents(spark, odd_corpus.folder), ranks, block_bytes=2000
    )

    actual = [
        (n, packed(ids), packed_ids)
        for n, ids, packed_ids in collect_tuples(encoded_df)
    ]
    expected = [
        (n, *[packed(reference_encode(text))] * 2) for n, text in odd_corpus.texts()
    ]
    assert Counter(actual) == Counter(expected)
    assert "ReusedExchange" in get_physical_plan(encoded_df)
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_preserves_rows_with_null_or_empty_text(spark, ranks):
    docs = table(spark, "doc_id long, text string", [(1, None), (2, "")])

    assert collect_tuples(decode(encode(docs, ranks), ranks)) == [
        (1, b"", b""),
        (2, b"", b""),
    ]


def test_decode_handles_multiple_batches_and_returns_null_for_unknown_ids(spark, ranks):
    a, b = ranks[b"a"], ranks[b" b"]
    id_lists = [[a, b] * 9, [], None, [a, 10**6], [None], [b]]
    encoded_df = table(
        spark, "position int, token_ids array<int>", list(enumerate(id_lists))
    ).coalesce(1)

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = collect_tuples(decode(encoded_df, ranks))

    assert actual == list(enumerate([b"a b" * 9, b"", b"", None, None, b" b"]))
