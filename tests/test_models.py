"""Propensity beats chance on held-out members; clusters cover every member once."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from memberlens.operators import models
from memberlens.plans import jobs
from memberlens.sources.tables import PROFILE_SOURCES, load_tables


def test_propensity_held_out_auc(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    data = models.propensity_training_set(load_tables(spark, folder, PROFILE_SOURCES), "2019-11-30")
    train, test = data.randomSplit([0.7, 0.3], seed=11)
    model = models.fit_propensity(train)
    scored = model.transform(test).withColumn("p", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(scored)
    assert auc > 0.6


def test_propensity_job_scores_every_member(spark, small_dir):
    out = jobs.repeat_purchase_propensity(spark, small_dir)
    members = spark.read.parquet(os.path.join(small_dir, "members.parquet"))
    assert out.count() == members.count() == out.select("member_id").distinct().count()
    stats = out.agg(F.min("score"), F.max("score"), F.min("decile"), F.max("decile")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert 1 <= stats[2] <= stats[3] <= 10


def test_clusters(spark, small_dir):
    out = jobs.member_clusters(spark, small_dir, k=4)
    rows = out.collect()
    members = spark.read.parquet(os.path.join(small_dir, "members.parquet")).count()
    assert len(rows) == members == len({r.member_id for r in rows})
    assert {r.cluster for r in rows} <= {0, 1, 2, 3}
    assert all(r.distance >= 0 for r in rows)


def test_rfm_scores_follow_quantiles(spark, small_dir):
    rows = jobs.rfm_segments(spark, small_dir).collect()
    buyers = jobs.profiles_from(spark, small_dir).where("order_count IS NOT NULL").count()
    assert len(rows) == buyers
    for r in rows:
        assert 1 <= r.r_score <= 5 and 1 <= r.f_score <= 5 and 1 <= r.m_score <= 5
        assert r.rfm == f"{r.r_score}{r.f_score}{r.m_score}"
    # Scores are monotone in their measure.
    by_spend = sorted(rows, key=lambda r: r.spend)
    assert all(a.m_score <= b.m_score for a, b in zip(by_spend, by_spend[1:]))
    by_recency = sorted(rows, key=lambda r: r.recency_days)
    assert all(a.r_score >= b.r_score for a, b in zip(by_recency, by_recency[1:]))


def test_clusters_are_reproducible(spark, small_dir):
    first = {r.member_id: r.cluster for r in jobs.member_clusters(spark, small_dir, k=4).collect()}
    again = {r.member_id: r.cluster for r in jobs.member_clusters(spark, small_dir, k=4).collect()}
    assert first == again
