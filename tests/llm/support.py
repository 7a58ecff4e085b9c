"""Helpers for building small test corpora. All text defined here is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wayline.llm.corpus import SCHEMAS
from wayline.sources.tables import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row_key document id content record leader kept keep_id group_size node rank spans bytes start length score "
    "toxic draw host digest payload original copies shard step language perplexity piece value"
).split()

_SYLLABLES = "ka lo mi ner tus va pre sol din orb eth um ré ñu ßa".split()


def generate_text(seed: object, num_words: int, vocabulary: int = 3000) -> str:
    """Generate text with a skewed word distribution, deterministic for a given seed."""
    rng = random.Random(str(seed))
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(_SYLLABLES[word_id // 15**place % 15] for place in range(3))
        for word_id in word_ids
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, lang)` rows."""
    full_rows = [
        (doc_id, text, *(rest or ["en"]), None, len(text or ""))
        for doc_id, text, *rest in rows
    ]
    return create_local_dataframe(spark, full_rows, SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in [*CONFLICTING_COLUMN_NAMES, "odd name.with a dot"]
        }
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, very long text, duplicate rows and IDs, extreme IDs and unusual characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "one"),
        (5, generate_text("long", 40_000)),
        (6, generate_text("twice", 80)),
        (6, generate_text("twice", 80)),
        (7, generate_text("first under one id", 60)),
        (7, generate_text("second under one id", 60)),
        (None, generate_text("no id", 70)),
        (None, generate_text("no id either", 70)),
        (0, generate_text("id zero", 70)),
        (-(2**63), "Zero\x00byte, 漢字 and 🙂, no break, line break, İ and ſ"),
        (2**63 - 1, "x" * 3000),
    ]


def read_sample_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(data_dir / f"{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[name].to_pylist() for name in columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching `tests.support.collect_sorted`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
