"""Learned reports: win probability of bids and interest segments of users.

Both train with Spark ML on DataFrames, so fitting is distributed like every
other job; nothing is pulled to the driver except the fitted model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.common import int_or_zero
from adlens.sinks.tables import stored

# Bid features; outcome columns (winprice, adpayment, cnywinprice, iswin) are never used.
NUMERIC_BID_FEATURES = ["bidprice", "bidfloor", "adspacetype", "adplatformproviderid", "client"]
CATEGORICAL_BID_FEATURES = ["networkmannername", "provincename"]


HASHED_TAGS = 2 ** 14


def _num(name: str) -> Column:
    c = F.col(name).cast("double")
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


def bid_features(bids: DataFrame) -> DataFrame:
    """Numeric bid features plus the bid's margin over the floor."""
    price, floor = _num("bidprice"), _num("bidfloor")
    cols = [_num(c).alias(f"f_{c}") for c in NUMERIC_BID_FEATURES]
    cols += [(price - floor).alias("f_margin"),
             F.when(floor > 0, price / floor).otherwise(F.lit(0.0)).alias("f_ratio")]
    # Encoded categories need non-empty names; '' and NULL become one "(none)" level.
    cols += [F.when(F.coalesce(F.col(c), F.lit("")) == "", F.lit("(none)")).otherwise(F.col(c))
             .alias(f"c_{c}") for c in CATEGORICAL_BID_FEATURES]
    return bids.select("*", *cols)


def win_label() -> Column:
    return (int_or_zero("iswin") == 1).cast("double")


def fit_win_model(train: DataFrame, seed: int = 42):
    """Gradient-boosted trees on the bid features; label = won."""
    numeric = [f"f_{c}" for c in NUMERIC_BID_FEATURES] + ["f_margin", "f_ratio"]
    cats = [f"c_{c}" for c in CATEGORICAL_BID_FEATURES]
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats],
                            handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_i" for c in cats],
                            outputCols=[f"{c}_v" for c in cats], handleInvalid="keep"),
              VectorAssembler(inputCols=numeric + [f"{c}_v" for c in cats], outputCol="features"),
              GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4,
                            seed=seed)]
    data = bid_features(train).withColumn("label", win_label())
    return Pipeline(stages=stages).fit(data)


def score_bids(model, bids: DataFrame) -> DataFrame:
    """``sessionid, p_win`` for each bid."""
    scored = model.transform(bid_features(bids))
    return scored.select("sessionid", F.get(vector_to_array("probability"), 1).alias("p_win"))


def win_rate_model(log: DataFrame, score_day: str = "2026-05-07", seed: int = 42) -> DataFrame:
    """Train on bids before ``score_day``; score the bids of that day."""
    bids = log.where(int_or_zero("isbid") == 1)
    train = bids.where(F.col("requestdate") < F.lit(score_day))
    scored = bids.where(F.col("requestdate").startswith(score_day))
    return score_bids(fit_win_model(train, seed), scored)


def interest_features(profiles: DataFrame) -> DataFrame:
    """``user_id, features``: every tag of a user, hashed into one sparse vector of length one.

    A tag counts by the magnitude of its weight (1, 2-3, 4-7, ... events), so that no
    single one drowns the rest. No list of tags is gathered anywhere.
    """
    times = F.floor(F.log2("weight")).cast("int") + 1
    tags = (profiles.where(F.col("weight") > 0)
            .select("user_id", F.array_repeat("tag", times).alias("repeated"))
            .groupBy("user_id").agg(F.flatten(F.collect_list("repeated")).alias("tags")))
    hashed = HashingTF(inputCol="tags", outputCol="counts", numFeatures=HASHED_TAGS).transform(tags)
    return Normalizer(inputCol="counts", outputCol="features").transform(hashed).select("user_id", "features")


def interest_clusters(profiles: DataFrame, k: int = 8, seed: int = 42) -> DataFrame:
    """``user_id, segment, features``: k-means over each user's hashed tags."""
    features = stored(interest_features(profiles), "interest-features")      # read by every step of the fit
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(features)
    return model.transform(features).select("user_id", F.col("segment").cast("int"), "features")
