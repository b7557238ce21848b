"""From raw documents to training sequences: identify, deduplicate, decontaminate, redact and pack.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns, including any extra ones. Every stage accepts an empty DataFrame.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.language_id import filter_by_language_score, train_identifier
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.personal_data import redact_personal_data
from tillhouse.llm.queries import read_table
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.scratch import materialize
from tillhouse.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled rows, then drop texts that are null, have no letters or match no known language."""
    return filter_by_language_score(docs, train_identifier(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Exact duplicate rows are also removed."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a passage from the benchmark table in ``sf_dir``. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and split it into power-of-two-length sequences. Null text is treated as empty."""
    return pack_documents(docs, max_length=2048)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="a new folder for the sequences, with a subfolder for each length",
    )
    arguments = parser.parse_args()
    run(build_session("corpus"), arguments.tables).write.partitionBy("length").parquet(
        arguments.output
    )
