import pyarrow.parquet as pq

import corpus_pipeline
from onblock.llm import corpus as tables
from onblock.sources.scratch import materialize
from tests.helpers import collect_tuples
from tests.llm.corpora import PROSE, QUESTION, sha256, write_corpus


def test_each_stage_handles_its_target_case_and_preserves_clean_documents(
    spark, tmp_path
):
    long_text = " ".join(f"{word}{n}" for n in range(300) for word in PROSE.split())
    # The password is a dummy value.
    texts = [
        PROSE,
        "12 345",
        long_text,
        f"{long_text} end",
        QUESTION,
        "the password=made-up-for-tests leaks",
    ]
    rows = [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)]
    folder = write_corpus(tmp_path, documents=rows, benchmark=[(1, QUESTION)]).folder
    *filters, (_, encode) = corpus_pipeline.STAGES

    docs, ids_by_stage = tables.read_documents(spark, folder), []
    for _, stage in filters:
        docs = materialize(stage(spark, docs, folder))
        ids_by_stage.append([doc_id for (doc_id,) in collect_tuples(docs, "doc_id")])

    assert ids_by_stage == [[0, 2, 3, 4, 5], [0, 2, 4, 5], [0, 2, 5], [0, 2, 5]]
    assert docs.columns == pq.read_schema(f"{folder}/documents.parquet").names
    expected = {0: PROSE, 2: long_text, 5: "the [REDACTED] leaks"}
    assert collect_tuples(docs, "doc_id", "n_chars") == [
        (n, len(text)) for n, text in expected.items()
    ]
    decoded = collect_tuples(encode(spark, docs, folder), "doc_id", "decoded_sha256")
    assert decoded == [(n, sha256(text)) for n, text in expected.items()]


def test_end_to_end_run_encodes_most_documents_without_duplicates(spark, corpus):
    encoded_df = corpus_pipeline.run(spark, corpus.folder)

    rows = collect_tuples(encoded_df, "decoded_sha256", "n_tokens", "packed_ids")
    assert (
        len({digest for digest, *_ in rows}) == len(rows) >= 0.75 * len(corpus.texts())
    )
    assert all(len(packed_ids) == 4 * n_tokens > 0 for _, n_tokens, packed_ids in rows)
