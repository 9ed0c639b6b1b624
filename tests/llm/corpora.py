"""Small test corpora. All text defined here is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewake.functions.columns import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    row_id text_hash key count n line line_no host leaf shape tokens size pivot shingles digest first part packed
    ids start end found spans kind removed removed_lines clean_text kept depleted n_words component_id class_id
    sketch decoded payload content odd.name""".split()


def generate_text(seed: int, n_words: int, words_per_line: int | None = None) -> str:
    """Generate random text with almost no overlap between different seeds."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]
    step = words_per_line or n_words or 1
    return "\n".join(" ".join(words[i : i + step]) for i in range(0, n_words, step))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(rng.getrandbits(32), 1)
    return " ".join(words)


EDGE_CASE_ROWS = [
    (-7, None, "a"),
    (-6, "", None),
    (-5, " \t\r\n\x0b\x0c ", "a"),
    (-4, "one", "a"),
    (-3, "Ünï çode 😀 日本語  it's\r\n\0 <|endoftext|>  end ", "b"),
    (-2, generate_text(901, 30_000, 40), "b"),
    (-1, "x" * 50_000, None),
    (0, generate_text(902, 70), "a"),
    (0, generate_text(902, 70), "a"),
    (2**40, generate_text(903, 60), "a"),
    (2**40, generate_text(904, 60), "b"),
    (None, generate_text(905, 60), "a"),
    (None, None, None),
]


def make_document_rows(
    texts: Iterable[str], source: str | None = "a", first: int = 1
) -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts, first)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMN_NAMES})


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition ``DOCUMENTS_SCHEMA`` DataFrame, with extra columns that collide with the operators'."""
    return with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    )


def read_sample_rows(
    data_dir: str, table: str = "documents", columns=("doc_id", "text", "source")
) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, width: int = 5) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )
