"""Streaming jobs that ingest review files, deduplicate reviews and aggregate weekly ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.reviews import HAS_VALID_RATING, HAS_LOW_RATING
from tillhouse.model import PRODUCTS, REVIEW_FIELDS, REVIEWS
from tillhouse.operators.joins import enable_skew_split
from tillhouse.sources import ChangeFeed
from tillhouse.sources.csv_files import CsvFolder
from tillhouse.sources.csv_records import RecordShape, parse_records
from tillhouse.streaming.batch import MicroBatch
from tillhouse.streaming.job import FeedJob, StreamJob
from tillhouse.warehouse import Layer, Table, Warehouse, scratch_warehouse


class ReviewFiles(StreamJob):
    """Ingests each CSV file from ``inbox`` into the bronze layer exactly once.

    Rows include their source file and line number. Malformed records are quarantined with their raw text.
    ``landed_at`` defaults to the file's modification time; a custom expression may reference ``file_path``.
    """

    name = "review_files"

    def __init__(
        self, inbox: CsvFolder, warehouse: Warehouse, landed_at: Column | None = None
    ):
        super().__init__(warehouse)
        self.inbox = inbox
        self.landed_at = F.col("modified_at") if landed_at is None else landed_at

    def arrivals(self, max_bytes_per_batch: int | None) -> DataFrame:
        return self.inbox.stream_lines(self.warehouse.spark, max_bytes_per_batch)

    def output(self) -> Table:
        return self.warehouse.copy_of(Layer.BRONZE, REVIEWS)

    def rejects(self) -> Table:
        return self.warehouse.table(Layer.QUARANTINE, "reviews_records")

    def apply(self, batch_df: DataFrame, batch_id: int | None) -> None:
        metadata_columns = ("file_path", "line_no", "landed_at")
        shape = RecordShape(REVIEW_FIELDS)
        with MicroBatch(batch_id) as batch:
            records = self.inbox.records(
                batch.keep(self.inbox.mark(batch_df, shape)), shape
            )
            parsed_df = batch.keep(
                parse_records(
                    records.withColumn("landed_at", self.landed_at), REVIEW_FIELDS
                )
            )
            self.rejects().append(
                parsed_df.filter("malformed").select(*metadata_columns, "csv_text"),
                batch_id,
            )
            self.output().append(
                parsed_df.filter("NOT malformed").select(
                    *metadata_columns, *REVIEW_FIELDS
                ),
                batch_id,
            )


class LatestReviews(FeedJob):
    """Maintains the latest record and the delivery count for each review id."""

    name = "latest_reviews"
    tables = (REVIEWS,)

    # Sort order for choosing the latest record. The columns after landed_at break ties deterministically.
    _PRECEDENCE = (
        "landed_at",
        "review_date",
        "rating",
        "product_id",
        "customer_id",
        "review_text",
    )

    def output(self) -> Table:
        return self.warehouse.copy_of(Layer.STAGING, REVIEWS)

    def update(self, batch: MicroBatch, reviews: DataFrame) -> None:
        table = self.output()
        incoming_df = reviews.filter("review_id IS NOT NULL").selectExpr(
            "*", "1L AS deliveries"
        )
        merged_df = (
            incoming_df.unionByName(
                batch.stored(table, incoming_df.select("review_id"), like=incoming_df)
            )
            .groupBy("review_id")
            .agg(
                F.max(F.struct(*self._PRECEDENCE)).alias("last"),
                F.sum("deliveries").alias("deliveries"),
            )
            .select("review_id", "last.*", "deliveries")
        )
        table.merge(
            merged_df.select(incoming_df.columns), ["review_id"], batch=batch.number
        )


class WeeklyRatings(FeedJob):
    """Maintains rating metrics by review week and product category. Duplicate deliveries are counted once.

    Each review is attributed to its product's category at the time the review arrives.
    """

    name = "weekly_ratings"
    tables = (REVIEWS,)

    def output(self) -> Table:
        return self.warehouse.table(Layer.GOLD, self.name)

    def update(self, batch: MicroBatch, reviews: DataFrame) -> None:
        dedup_state = self.warehouse.table(Layer.STATE, "counted_reviews")
        fingerprint_sql = f"unhex(sha2(to_json(struct({', '.join(REVIEW_FIELDS)})), 256)) AS fingerprint"
        incoming_df = reviews.filter(
            f"review_date IS NOT NULL AND {HAS_VALID_RATING}"
        ).selectExpr(
            "review_id",
            fingerprint_sql,
            "product_id",
            "rating",
            "trunc(review_date, 'week') AS week_start",
        )
        dedup_keys = incoming_df.select("review_id", "fingerprint")
        seen_keys = batch.stored(dedup_state, dedup_keys, like=dedup_keys)
        new_reviews = batch.keep(
            incoming_df.distinct().join(seen_keys, "fingerprint", "left_anti")
        )
        # Write metrics first. Otherwise, a retry after a failure between the writes would skip these as duplicates.
        self._add_to_figures(batch, new_reviews)
        dedup_state.append(
            new_reviews.select(dedup_keys.columns), batch.number, order=["review_id"]
        )

    def _add_to_figures(self, batch: MicroBatch, reviews: DataFrame) -> None:
        metrics_table = self.output()
        key_columns = ["week_start", "category"]
        categories = enable_skew_split(
            self.feed.rows(PRODUCTS).select("product_id", "category"), "product_id"
        )
        increments = reviews.join(categories, "product_id", "left").selectExpr(
            *key_columns,
            "1L AS review_count",
            f"bigint({HAS_LOW_RATING}) AS low_reviews",
            "bigint(rating) AS rating_sum",
        )
        totals = (
            increments.unionByName(
                batch.stored(
                    metrics_table, reviews.select("week_start"), like=increments
                )
            )
            .groupBy(key_columns)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("review_count", "low_reviews", "rating_sum")
                )
            )
        )
        metrics_table.merge(
            totals.selectExpr("*", "rating_sum / review_count AS mean_rating"),
            key_columns,
            batch=batch.number,
        )


def reviews_stream_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed's reviews and return the latest record for each review id."""
    return LatestReviews(ChangeFeed(spark, folder), scratch_warehouse(spark)).catch_up()


def reviews_stream_weekly_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed's reviews and return review count, low-rating count and mean rating by week and category."""
    return (
        WeeklyRatings(ChangeFeed(spark, folder), scratch_warehouse(spark))
        .catch_up()
        .drop("rating_sum")
    )
