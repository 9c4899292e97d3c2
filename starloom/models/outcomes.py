"""Predict order delays and campaign offer uptake."""

import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.cleaning import discount_number
from starloom.operators.columns import SOURCE_ORDER
from starloom.operators.dedupe import get_latest_values
from starloom.operators.joins import join_left_chain, lookup
from starloom.reports import views
from starloom.runtime.scratch import materialize, new_scratch_path
from starloom.sources.feeds import FeedRows

# Categories are hashed into this many features, so model size does not depend on the data.
NUM_HASH_FEATURES = 2**16
# Precision of the Gaussian prior on each weight; it shrinks rare categories towards the mean.
PRIOR_PRECISION = 10.0
MAX_ITERATIONS = 25

# Larger values are data entry errors, such as a date in place of a number of days.
MAX_PLAUSIBLE_DAYS = 365
MAX_PLAUSIBLE_DISCOUNT = 100


def predict_probability(
    df: DataFrame, label: str, features: dict[str, Column], is_training: Column
) -> DataFrame:
    """Fit a logistic regression on the training rows and return the rest with a `probability`.

    Numeric features get one weight each and string features one per value. Null feature values
    contribute nothing.
    """
    df = materialize(df.withColumns({**features, "_is_past": is_training}))
    training_df = df.filter("_is_past")
    scoring_df = df.filter("NOT _is_past")
    num_examples = training_df.count()
    if num_examples == 0:
        return scoring_df.withColumn("probability", F.lit(0.5))

    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES, inputCols=[*features], outputCol="features"
    )
    model = LogisticRegression(
        family="binomial",
        regParam=PRIOR_PRECISION / num_examples,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    ).fit(
        hasher.transform(training_df).select(
            "features", F.col(label).cast("double").alias("label")
        )
    )
    # Save and reload: a newly fitted model references its session, which cannot always be
    # serialized for the executors.
    model_path = new_scratch_path(df.sparkSession, "model")
    model.save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(scoring_df)
    )
    return scored.withColumn("probability", vector_to_array("probability")[1])


def predict_delays(feeds: FeedRows, cutoff_date: datetime.date) -> DataFrame:
    """Predict the probability of delay for orders placed on or after `cutoff_date`.

    The model is trained on earlier orders, using promised delivery days and merchant as features.
    """
    orders = join_left_chain(
        views.get_latest_orders(feeds, "order_date", "promised_days"),
        [
            views.get_latest_assignments(feeds, "merchant_id"),
            views.get_latest_delays(feeds),
        ],
        "order_id",
    ).withColumn("delayed", (F.col("delay_in_days") > 0).eqNullSafe(True))
    days = F.when(
        F.col("promised_days").between(0, MAX_PLAUSIBLE_DAYS), F.col("promised_days")
    )
    features = {
        "promise_length": F.log1p(days),
        "promise": F.coalesce(days.cast("string"), F.lit("unknown")),
        "merchant": F.col("merchant_id"),
    }
    scored = predict_probability(
        orders, "delayed", features, F.col("order_date") < cutoff_date
    )
    return scored.select("order_id", "delayed", "probability")


def predict_offer_uptake(feeds: FeedRows, cutoff_date: datetime.date) -> DataFrame:
    """Predict the probability of uptake for offers delivered on or after `cutoff_date`.

    The model is trained on earlier offers, using discount, campaign and customer features.
    """
    offers = feeds["transactional_campaign_data"].dropna(subset="availed")
    offers = offers.select(
        *SOURCE_ORDER,
        "order_id",
        "campaign_id",
        "delivered_on",
        F.expr("availed != 0 AS availed")
    )
    for feed, join_key, *columns in [
        ("campaign_data", "campaign_id", "discount"),
        ("order_data", "order_id", "user_id"),
        ("user_data", "user_id", "user_type", "country"),
    ]:
        offers = lookup(
            offers, get_latest_values(feeds[feed], join_key, *columns), join_key
        )
    parsed_discount = discount_number(F.col("discount")).try_cast("double")
    discount = F.when(parsed_discount <= MAX_PLAUSIBLE_DISCOUNT, parsed_discount)
    features = {
        "discount_size": F.sqrt(discount),
        "discount_level": F.coalesce(discount.cast("string"), F.lit("unknown")),
        "campaign": F.col("campaign_id"),
        "user_type": F.col("user_type"),
        "country": F.col("country"),
    }
    scored = predict_probability(
        offers, "availed", features, F.col("delivered_on") < cutoff_date
    )
    return scored.select(
        *SOURCE_ORDER, "order_id", "campaign_id", "availed", "probability"
    )
