"""Member models on profile features: repeat-purchase propensity and behavioural clusters.

Both use ``pyspark.ml`` estimators, which train with distributed passes over the feature
table; nothing is collected to the driver except the fitted coefficients and centres.

Propensity is trained on history: features are computed from the source rows before a
cut-off day and the label says whether the member ordered in the ``horizon_days`` after
it.  The fitted model then scores features computed from all rows up to ``as_of``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import QuantileDiscretizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens import config
from memberlens.functions.frames import as_date, date_lit, day_start
from memberlens.operators.profiles import build_profiles
from memberlens.sources.sinks import cut_lineage

FEATURES = (
    "orders",
    "log_spend",
    "log_recency",
    "has_ordered",
    "log_tenure",
    "coupons",
    "has_free_coupon",
    "log_topup",
    "delivery_minutes",
    "has_feedback",
    "is_female",
    "is_male",
    *[f"channel_{c}" for c in config.CHANNEL_CODES],
)

# Columns that hold the time of a source row, used to cut tables at a day.
_TIME_COLUMNS = {
    "members": "create_time",
    "member_orders": "create_time",
    "coupon_grants": "create_time",
    "deliveries": "pick_time",
    "feedback": "create_time",
}


def tables_before(tables: dict[str, DataFrame], cutoff) -> dict[str, DataFrame]:
    """The source tables as they stood at midnight of ``cutoff``: rows with an earlier time.

    Order lines follow their orders and coupons are definitions, so both are kept whole.
    """
    bound = day_start(cutoff)
    out = dict(tables)
    for name, col in _TIME_COLUMNS.items():
        out[name] = tables[name].where(F.col(col) < bound)
    return out


def member_features(profiles: DataFrame, as_of) -> DataFrame:
    """``member_id`` plus the numeric model features of ``FEATURES`` for every profile."""
    day = date_lit(as_of)
    return profiles.select(
        "member_id",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("double").alias("orders"),
        F.log1p(F.coalesce(F.col("order_money"), F.lit(0)).cast("double")).alias("log_spend"),
        F.log1p(F.greatest(F.datediff(day, "order_time"), F.lit(0)).cast("double")).alias("log_recency"),
        F.col("order_count").isNotNull().cast("double").alias("has_ordered"),
        F.log1p(F.greatest(F.datediff(day, "reg_time"), F.lit(0)).cast("double")).alias("log_tenure"),
        F.coalesce(F.size("coupon_times"), F.lit(0)).cast("double").alias("coupons"),
        F.col("free_coupon_time").isNotNull().cast("double").alias("has_free_coupon"),
        F.log1p(F.coalesce(F.col("charge_money"), F.lit(0)).cast("double")).alias("log_topup"),
        (F.coalesce(F.col("over_time"), F.lit(0)) / 60.0).cast("double").alias("delivery_minutes"),
        F.col("feedback").isNotNull().cast("double").alias("has_feedback"),
        (F.col("sex") == 2).cast("double").alias("is_female"),
        (F.col("sex") == 1).cast("double").alias("is_male"),
        *[(F.col("channel") == c).cast("double").alias(f"channel_{c}") for c in config.CHANNEL_CODES],
    ).na.fill(0.0, list(FEATURES))


def propensity_training_set(tables: dict[str, DataFrame], as_of, horizon_days: int = 30) -> DataFrame:
    """Features as of ``as_of - horizon_days`` with ``label`` 1 if the member ordered after."""
    cutoff = as_date(as_of) - _dt.timedelta(days=horizon_days)
    before = tables_before(tables, cutoff)
    features = member_features(build_profiles(before), cutoff)
    later = (
        tables["member_orders"]
        .where((F.col("create_time") >= day_start(cutoff)) & (F.col("create_time") < day_start(as_of)))
        .where(F.col("member_id").isNotNull())
        .select("member_id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    return features.join(later, "member_id", "left").na.fill(0.0, ["label"])


def _assembler_pipeline(*stages) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            *stages,
        ]
    )


def fit_propensity(training: DataFrame, reg_param: float = 0.01):
    """A logistic-regression pipeline fitted on a training set with ``label``."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    return _assembler_pipeline(lr).fit(training)


def repeat_purchase_propensity(tables: dict[str, DataFrame], as_of, horizon_days: int = 30) -> DataFrame:
    """``member_id, score, decile``: chance of ordering within ``horizon_days`` after ``as_of``.

    ``decile`` is 10 for the highest-scoring tenth of members.  Both are null if no member is old enough to learn from.
    """
    training = cut_lineage(propensity_training_set(tables, as_of, horizon_days))
    current = member_features(build_profiles(tables), as_of)
    if training.isEmpty():
        return current.select("member_id", F.lit(None).cast("double").alias("score"), F.lit(None).cast("int").alias("decile"))
    model = fit_propensity(training)
    # Stored once: the decile edges and the result both read it.
    scored = cut_lineage(model.transform(current).select(
        "member_id", vector_to_array("probability")[1].alias("score")
    ))
    # Decile edges come from an approximate-quantile sketch of the scores; bucketing is
    # then a per-row comparison, so no step orders all members in one task.
    deciles = QuantileDiscretizer(inputCol="score", outputCol="bucket", numBuckets=10, relativeError=0.001)
    return deciles.fit(scored).transform(scored).select(
        "member_id", "score", (F.col("bucket") + 1).cast("int").alias("decile")
    )


def member_clusters(profiles: DataFrame, as_of, k: int = 6, seed: int = 7) -> DataFrame:
    """``member_id, cluster, distance``: k-means segments of standardized profile features."""
    features = cut_lineage(member_features(profiles, as_of))
    if features.isEmpty():
        return features.select("member_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    model = _assembler_pipeline(KMeans(featuresCol="features", k=k, seed=seed, predictionCol="cluster")).fit(features)
    centers = model.stages[-1].clusterCenters()
    out = model.transform(features)
    centre = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    feats = vector_to_array("features")
    dist = F.sqrt(
        F.aggregate(
            F.arrays_zip(feats.alias("x"), F.element_at(centre, F.col("cluster") + 1).alias("c")),
            F.lit(0.0),
            lambda acc, p: acc + (p["x"] - p["c"]) * (p["x"] - p["c"]),
        )
    )
    return out.select("member_id", F.col("cluster").cast("int"), dist.alias("distance"))


def rfm_segments(profiles: DataFrame, as_of, bins: int = 5) -> DataFrame:
    """``member_id, recency_days, orders, spend, r_score, f_score, m_score, rfm``.

    Recency, frequency and monetary scores 1..``bins`` for every member with an order:
    quantile edges come from approximate-quantile sketches of the three measures (a few
    numbers per measure), and scoring is then a per-row comparison, so no step sorts all
    members.  A higher score is better: recent, frequent, high spend.  ``rfm`` is the
    three scores as text, such as ``"545"``.
    """
    buyers = profiles.where(F.col("order_count").isNotNull()).select(
        "member_id",
        F.datediff(date_lit(as_of), "order_time").cast("double").alias("recency_days"),
        F.col("order_count").cast("double").alias("orders"),
        F.coalesce(F.col("order_money"), F.lit(0)).cast("double").alias("spend"),
    )
    buyers = cut_lineage(buyers)  # the quantile edges and the scores both read it
    if buyers.isEmpty():
        scores = [F.lit(0).alias(c) for c in ("r_score", "f_score", "m_score")]
        return buyers.select("member_id", "recency_days", F.col("orders").cast("bigint"), "spend", *scores, F.lit("").alias("rfm"))
    model = Pipeline(
        stages=[
            QuantileDiscretizer(
                inputCols=["recency_days", "orders", "spend"],
                outputCols=["r_bin", "f_bin", "m_bin"],
                numBuckets=bins,
                relativeError=0.001,
                handleInvalid="keep",
            )
        ]
    ).fit(buyers)
    scored = model.transform(buyers)
    return scored.select(
        "member_id",
        "recency_days",
        F.col("orders").cast("bigint").alias("orders"),
        "spend",
        (F.lit(bins) - F.col("r_bin")).cast("int").alias("r_score"),
        (F.col("f_bin") + 1).cast("int").alias("f_score"),
        (F.col("m_bin") + 1).cast("int").alias("m_score"),
    ).withColumn("rfm", F.concat_ws("", "r_score", "f_score", "m_score"))
