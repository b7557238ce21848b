"""Queries that run the corpus operators on a folder's tables and return compact results for comparison and auditing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import LATEST_RUN
from tillhouse.llm.decontamination import flag_contaminated
from tillhouse.llm.documents import doc_id_column, in_fold
from tillhouse.llm.language_id import train_identifier
from tillhouse.llm.language_model import score_documents, train_language_model
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.personal_data import find_personal_data
from tillhouse.llm.simhash import group_near_duplicates
from tillhouse.llm.substrings import remove_repeated_substrings
from tillhouse.llm.vector_search import (
    quantize_embeddings,
    search_top_k,
    write_approximation_files,
)
from tillhouse.llm.warc import read_archives, write_archives
from tillhouse.scratch import create_scratch_folder

_BASE_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of its email, IP, card and phone spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*_BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a 13-word benchmark passage with at most two word substitutions."""
    return flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained without the 20% marked ``held_out``."""
    docs = read_table(spark, folder, "documents")
    model_folder = create_scratch_folder(spark, "language-model")
    train_language_model(docs.filter(~in_fold(docs, 1, folds=5)), model_folder)
    scores = score_documents(docs, model_folder).withColumnRenamed(
        "unigram_score", "base_score"
    )
    return scores.select(
        "doc_id", in_fold(scores, 1, folds=5).alias("held_out"), *scores.columns[1:]
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and summarize each record."""
    files = write_archives(
        read_table(spark, folder, "pages"),
        create_scratch_folder(spark, "archives"),
        LATEST_RUN,
    )
    payload_size = "bigint(octet_length(payload)) AS payload_bytes"
    columns = (
        "page_id",
        payload_size,
        "payload_digest",
        "record_type",
        "refers_to",
        "segments",
        "fault",
    )
    return read_archives(files).selectExpr(*columns)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five other embeddings by inner product for each embedding whose id is divisible by 50."""
    vectors = quantize_embeddings(read_table(spark, folder, "embeddings"))
    files = write_approximation_files(vectors, create_scratch_folder(spark, "vectors"))
    return search_top_k(vectors.filter("vec_id % 50 = 0"), files, k=5)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component.

    Fingerprints use three-word shingles and are connected when their Hamming distance is at most two.
    """
    groups = group_near_duplicates(read_table(spark, folder, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words in repeated 35-word windows, and a digest of the remaining words."""
    normalized_text = F.array_join(F.regexp_extract_all("text", F.lit(r"\S+"), 0), " ")
    cleaned = remove_repeated_substrings(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    sequences = pack_documents(read_table(spark, folder, "documents"))
    return sequences.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "batch",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a neural network trained without the 25% marked ``held_out``."""
    docs = read_table(spark, folder, "documents")
    is_held_out = in_fold(docs, 2, folds=4)
    prediction_col = train_identifier(docs.filter(~is_held_out)).predict(docs)
    predictions = docs.select(
        doc_id_column(docs),
        is_held_out.alias("held_out"),
        prediction_col.alias("predicted"),
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "predicted.language AS lang_pred", "predicted.score"
    )
