"""Star rating prediction from review text."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.reviews import HAS_VALID_RATING, deduplicate_reviews
from tillhouse.defaults import PREDICT_FROM
from tillhouse.functions.text import trim_lower_ascii
from tillhouse.model import REVIEWS
from tillhouse.sources import open_source

# Matches a sequence of Unicode letters and digits, or a single symbol such as an emoji.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}']+|\p{So}"
_NUM_HASH_FEATURES = 1 << 16
_NEUTRAL_RATING = 3


def review_rating_from_text(
    spark: SparkSession, folder: str, learn_before: date = PREDICT_FROM
) -> DataFrame:
    """Train on validly rated reviews before ``learn_before`` and score all other reviews that have a date and text.

    ``predicted_rating`` can be used to impute missing ratings or to flag ratings that likely contradict their text.
    """
    raw_reviews = open_source(spark, folder).rows(REVIEWS)
    reviews = deduplicate_reviews(
        raw_reviews.dropna(subset=["review_text", "review_date"])
    )
    is_training = F.expr(
        f"({HAS_VALID_RATING}) IS TRUE AND review_date < DATE '{learn_before}'"
    )
    return predict_ratings(
        reviews.filter(is_training), reviews.filter(~is_training)
    ).select(
        "review_id",
        "product_id",
        "customer_id",
        "review_date",
        "rating",
        "predicted_rating",
    )


def predict_ratings(train_df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Fit a model on ``train_df`` and add the expected rating given ``review_text`` to ``reviews``.

    Naive Bayes trains in a single pass, and feature hashing keeps the model size fixed.
    """
    ratings = sorted(
        row.rating for row in train_df.select("rating").distinct().collect()
    ) or [_NEUTRAL_RATING]
    if len(ratings) == 1:
        return reviews.withColumn("predicted_rating", F.lit(float(ratings[0])))
    label = F.array_position(F.lit(ratings), F.col("rating")) - 1
    model = NaiveBayes(smoothing=0.01).fit(
        _with_word_features(train_df).withColumn("label", label)
    )
    scored = model.transform(_with_word_features(reviews)).withColumn(
        "chances", vector_to_array("probability")
    )
    expected_rating = " + ".join(
        f"{rating} * chances[{i}]" for i, rating in enumerate(ratings)
    )
    return scored.selectExpr(
        *reviews.columns,
        f"least(greatest({expected_rating}, 1), 5) AS predicted_rating",
    )


def _with_word_features(reviews: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(
        trim_lower_ascii("review_text"), F.lit(_WORD_PATTERN), 0
    )
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(reviews.withColumn("words", words))
