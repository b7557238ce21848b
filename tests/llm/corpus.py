"""Helpers for building small test corpora. All generated text is synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import create_small_dataframe

# Column names the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = "identity fingerprint count words position start length score spans place row payload vector".split()
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "É é\u00a0\u2003 \U0001f6d2\x00\x1c x",
    "x" * 20_000,
    "la " * 30_000,
)


def random_text(rng: Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Build (id, text) rows from ``texts`` and edge cases, plus a duplicate row and duplicate, null and extreme ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    extra_texts = [random_text(Random(seed), 60) for seed in range(9000, 9005)]
    return [*rows, rows[0], *zip([1, None, None, -(2**63), 2**63 - 1], extra_texts)]


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(name)
            for name in (*CONFLICTING_COLUMNS, *extra_columns)
            if name not in df.columns
        }
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, schema)
    ).repartition(3)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def table_rows(sf_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(sf_dir / f"{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
