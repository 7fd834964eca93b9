import json
from collections import Counter

import pyarrow as pa
import pytest

from onblock.llm.corpus import tokenizer_path
from onblock.llm.encoders import Encoder, read_tokenizer
from onblock.llm.queries import cached_token_counts
from onblock.llm.token_counts import count_tokens
from tests.helpers import list_data_files, collect_tuples
from tests.llm.corpora import make_documents_df
from tests.llm.tokenizing import BYTES, PIECES, WORDS, reference_token_ids


def test_token_counts_match_reference_tokenizer(spark, corpus):
    rows = corpus.texts()
    counts = map(
        len, reference_token_ids(tokenizer_path(WORDS), [text for _, text in rows])
    )

    actual = collect_tuples(cached_token_counts(spark, corpus.folder))

    expected = [
        (n, len(text.encode()), c, c > 2048) for (n, text), c in zip(rows, counts)
    ]
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize("name", [WORDS, BYTES, PIECES])
def test_cached_word_encoding_matches_full_text_encoding(odd_corpus, name):
    charset_text = " ".join(f"{c} a{c}b {c}\n" for c in map(chr, range(0x400)))
    texts = [*(text for _, text in odd_corpus.texts()), charset_text]
    encoder = Encoder(read_tokenizer(tokenizer_path(name)))

    batches = [
        encoder.encode(pa.array(texts)[a:b]) for a, b in ((0, 2), (2, 99), (99, None))
    ]

    assert pa.concat_arrays(batches).to_pylist() == reference_token_ids(
        tokenizer_path(name), texts
    )


def test_unsupported_tokenizer_steps_fall_back_to_full_text_encoding(tmp_path):
    config = json.loads(tokenizer_path(BYTES).read_text())
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    path = tmp_path / "joining.json"
    path.write_text(json.dumps(config))

    ids = Encoder(read_tokenizer(path)).encode(pa.array(["a b"]))

    assert ids.to_pylist() == reference_token_ids(path, ["c"])


def test_cache_appends_only_distinct_misses_and_is_keyed_by_tokenizer(spark, folder):
    def run_and_get_cache_size(name, *texts):
        counts = count_tokens(
            make_documents_df(spark, *texts), tokenizer_path(name), folder
        )
        expected = map(len, reference_token_ids(tokenizer_path(name), list(texts)))
        assert collect_tuples(counts, "doc_id", "n_tokens") == list(enumerate(expected))
        return spark.read.parquet(folder).count()

    assert (
        run_and_get_cache_size(WORDS, "one two", "one two", "one \n two", "three") == 2
    )
    files_before = list_data_files(folder)
    assert run_and_get_cache_size(WORDS, "three", "one\ttwo") == 2
    assert list_data_files(folder) == files_before
    assert run_and_get_cache_size(WORDS, "three", "four") == 3
    assert run_and_get_cache_size(PIECES, "one two", "one \n two") == 5
