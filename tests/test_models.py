from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.sql import functions as F

from adlens.operators import models as M
from adlens.plans import estimates as J
from adlens.plans import profiles as P
from tests.helpers import counting_reads


def test_win_model_ranks_held_out_day(spark, sf001):
    log = P.load_log(spark, sf001)
    scored = J.win_rate_model(spark, sf001)
    bids = log.where("isbid = 1 AND requestdate LIKE '2026-05-07%'")
    assert scored.count() == bids.count()
    labels = bids.select("sessionid", F.col("iswin").cast("double").alias("label"))
    joined = scored.join(labels.dropDuplicates(["sessionid"]), "sessionid")
    assert joined.where((F.col("p_win") < 0) | (F.col("p_win") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_win", labelCol="label").evaluate(joined)
    assert auc >= 0.70


def test_win_model_uses_no_outcome_columns():
    forbidden = {"winprice", "adpayment", "cnywinprice", "iswin"}
    assert not forbidden & set(M.NUMERIC_BID_FEATURES + M.CATEGORICAL_BID_FEATURES)


def test_clusters_cover_every_user_once(spark, sf001):
    log = P.load_log(spark, sf001)
    profiles = P.user_tag_profiles(spark, sf001)
    clusters = M.interest_clusters(profiles, k=4)
    users = profiles.select("user_id").distinct().count()
    assert clusters.count() == users == clusters.select("user_id").distinct().count()
    silhouette = ClusteringEvaluator(featuresCol="features", predictionCol="segment").evaluate(clusters)
    assert silhouette > 0


def test_rare_keywords_tell_users_apart(spark):
    # Made-up profiles: all users share 70 common tags, and each half has a rare keyword of its own.
    common = [(f"u{n}", f"common{t}", 9) for n in range(40) for t in range(70)]
    rare = [(f"u{n}", "Kastronomy" if n % 2 else "Kgardening", 1) for n in range(40)]
    profiles = spark.createDataFrame(common + rare, "user_id string, tag string, weight bigint")
    found = {r.user_id: r.segment for r in M.interest_clusters(profiles, k=2).collect()}
    odd, even = ({found[f"u{n}"] for n in range(start, 40, 2)} for start in (1, 0))
    assert len(odd) == len(even) == 1 and odd != even


def test_clusters_compute_profiles_once(spark):
    rows = [(f"u{n}", f"tag{t}", 1 + n % 3) for n in range(40) for t in range(n % 2, 10, 2)]      # made up
    counted, read = counting_reads(spark, spark.createDataFrame(rows, "user_id string, tag string, weight bigint"))
    assert len(M.interest_clusters(counted, k=2).collect()) == 40
    assert read.value == len(rows)
