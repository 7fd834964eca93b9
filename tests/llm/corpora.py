"""Small test corpora. All texts, credentials, addresses and numbers are synthetic."""

import hashlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.samples import table

# Input column names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "doc_key spans count size node shard fingerprint score word block row a.b".split()
)

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64()}
        | dict.fromkeys(["text", "lang", "source"], pa.string())
        | dict.fromkeys(["n_chars", *CONFLICTING_COLUMN_NAMES], pa.int64())
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
        | dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.int64())
    ),
}

QUESTION = "Which of the nine rivers that cross the old county runs north for most of its course?"
PROSE = "the weather in the north is often wet and the roads there are narrow and slow to drive on"

_FRAGMENTS = [
    *(
        "a",
        "The",
        "it's",
        "'ll",
        "É",
        "e\u0301",
        "İ",
        "ΟΔΟΣ",
        "日本語",
        "😀",
        "ſecret",
        "\ufeff",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\t",
        "\n",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x00",
        "\xa0",
        "\x85",
        "\u2028",
    ),
    *(
        ",",
        ".",
        "-",
        "_",
        "+",
        "@",
        "=",
        ":",
        '"',
        "(",
        ")",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ),
    *(
        "0",
        "7",
        "255",
        "256",
        "1.2.3.4",
        "007.1",
        "4111 1111 1111 1111",
        "+1 555 010",
        "0199",
    ),
    *(
        "ann@example.org",
        "b.c",
        "TOKEN",
        "api_key=",
        "passwd: ",
        "AKIAEXAMPLE",
        "00ff00ff00",
    ),
]


class Corpus:
    """A directory of corpus tables, with helpers for reading their rows."""

    def __init__(self, folder):
        self.folder = str(folder)

    def rows(self, table_name: str, *columns: str) -> list[tuple]:
        arrow_table = pq.read_table(f"{self.folder}/{table_name}.parquet")
        return list(zip(*(arrow_table[column].to_pylist() for column in columns)))

    def texts(self) -> list[tuple[int | None, str]]:
        """Return ``(doc_id, text)`` pairs, replacing null text with an empty string."""
        return [
            (doc_id, text or "")
            for doc_id, text in self.rows("documents", "doc_id", "text")
        ]


def write_corpus(folder: Path, **rows: list[tuple]) -> Corpus:
    """Write the three tables to Parquet. Omitted columns are null and omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return Corpus(folder)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicate rows and ids, ties, and empty, huge and fuzzed values."""
    rng = Random(3)
    long_runs = [
        "1" * 30_000,
        "1 " * 15_000,
        "a" * 30_000,
        "x@" + "y." * 15_000,
        "+1" + " " * 9000,
    ]
    texts = [
        *(
            None,
            None,
            "",
            " \n",
            "123 !?",
            "\u0301",
            "one",
            "One Two",
            "one  two",
            "東京",
        ),
        *(
            PROSE,
            PROSE,
            PROSE.upper(),
            f"😀 {QUESTION.upper()}",
            f"{PROSE} " * 30 + QUESTION,
        ),
        *("a@b.cd_e@f.gh", "1.2.3.4.5.6.7.8 999.1.1.1.1"),
        "+4111111111111111 4111111111111111@x.yz",
        *(
            'Secret\' : "token=abc" token=0123456789abcdef',
            "AKIAEXAMPLEEXAMPLE AKIAEXAMPLEEXAMPL",
        ),
        f"{PROSE} " * 3000 + " ; ".join(long_runs),
        *("".join(rng.choices(_FRAGMENTS, k=rng.randrange(60))) for _ in range(300)),
    ]
    documents = [
        (n, text, ["en", "en", None][n % 3], "web") for n, text in enumerate(texts, -2)
    ]
    email = "write to bo@example.org"
    duplicates = [
        (500, email),
        (500, email),
        (500, "same id"),
        (None, "no id"),
        (None, email),
        (),
    ]
    questions = [(9, QUESTION), (10, QUESTION), (10, QUESTION)]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, np.nan], [np.inf, 1]]
    return {
        "documents": documents + duplicates,
        "benchmark": [*questions, (2, "two"), (3, "?"), (4, None), (None, "東京")],
        "embeddings": [
            *enumerate([*invalid_vectors, [1, 0], [1, 0], [0, 2], [-3, 1]]),
            *[(20, [1, 1]), (20, [1, 1]), (40, [1, 0]), (None, [5, 5])],
            *[(60, [1, 2, 3]), (61, [1e30, 0, 0]), (80, [7])],
        ],
    }


def make_documents_df(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, "doc_id long, text string", list(enumerate(texts)))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def packed(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def reference_report(
    spans: list[tuple[str, int, int]], kinds: tuple[str, ...]
) -> tuple:
    """Return the span count per kind and a digest of the spans sorted by start, then kind."""
    sorted_spans = sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))
    counts = [sum(span[0] == kind for span in spans) for kind in kinds]
    return *counts, sha256(",".join(":".join(map(str, span)) for span in sorted_spans))
