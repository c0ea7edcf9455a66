"""Customer segments, churn scores and store revenue forecasts.

Training data is always built with DataFrame aggregates over the clean rows,
so its size is one row per customer or per store-day, and every model step
is a distributed job.  Only model parameters (a few centres or
coefficients) reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sales import exclude_guests

#: Passes after which k-means that has not settled is an error.
MOST_PASSES = 500

SEGMENT_FEATURES = ["f_frequency", "f_monetary", "f_recency"]


def segment_features(rfm: DataFrame) -> DataFrame:
    """Features of a customer: ln(1 + frequency), ln(1 + max(monetary, 0)), recency in years."""
    return rfm.select(
        "customer_id",
        F.log1p(F.col("frequency").cast("double")).alias("f_frequency"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("f_monetary"),
        (F.col("recency_days").cast("double") / 365.0).alias("f_recency"),
    )


def kmeans_segments(rfm: DataFrame, k: int = 4, seed: int = 1) -> DataFrame:
    """Customer segments by k-means on :func:`segment_features`, with the distance to the segment's centre.

    Training runs until no centre moves, so every customer sits in the segment of its
    nearest centre and every centre is the mean of its members.
    """
    vector = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="features")
    features = vector.transform(segment_features(rfm)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, seed=seed, tol=0.0, maxIter=MOST_PASSES, predictionCol="segment").fit(features)
        if model.summary.numIter >= MOST_PASSES:
            raise RuntimeError(f"customer segments still moved after {MOST_PASSES} passes")
    finally:
        features.unpersist()
    centres = F.array(*[F.array(*[F.lit(float(v)) for v in centre]) for centre in model.clusterCenters()])
    centre = F.get(centres, F.col("segment"))
    squares = [F.pow(F.col(f) - centre[i], F.lit(2.0)) for i, f in enumerate(SEGMENT_FEATURES)]
    placed = model.transform(vector.transform(segment_features(rfm)))
    return placed.select("customer_id", "segment", F.sqrt(sum(squares[1:], squares[0])).alias("distance"))


CHURN_FEATURES = [
    "recency_days",
    "log_frequency",
    "log_monetary",
    "tenure_days",
    "avg_value",
    "daily_rate",
    "gaps_since_last",
    "active_days",
]


def customer_features(clean: DataFrame, cutoff) -> DataFrame:
    """Per known customer, from dated lines before ``cutoff``: recency, frequency, value, tenure."""
    c = F.lit(cutoff).cast("date")
    rows = exclude_guests(clean).filter(F.col("transaction_date").isNotNull() & (F.col("transaction_date") < c))
    base = rows.groupBy("customer_id").agg(
        F.datediff(c, F.max("transaction_date")).cast("double").alias("recency_days"),
        F.count(F.lit(1)).cast("double").alias("frequency"),
        F.coalesce(F.sum("net_amount").cast("double"), F.lit(0.0)).alias("monetary"),
        F.datediff(c, F.min("transaction_date")).cast("double").alias("tenure_days"),
        F.coalesce(F.avg(F.col("net_amount").cast("double")), F.lit(0.0)).alias("avg_value"),
        F.countDistinct("transaction_date").cast("double").alias("active_days"),
    )
    rate = F.col("active_days") / F.greatest(F.col("tenure_days"), F.lit(1.0))
    return (
        base.withColumn("log_frequency", F.log1p("frequency"))
        .withColumn("log_monetary", F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))))
        .withColumn("daily_rate", rate)
        .withColumn("gaps_since_last", F.col("recency_days") * rate)
    )


def churn_labels(clean: DataFrame, cutoff, horizon_days: int) -> DataFrame:
    """Customers with features before ``cutoff`` and label 1 when they buy nothing in the horizon."""
    c = F.lit(cutoff).cast("date")
    later = (
        exclude_guests(clean)
        .filter((F.col("transaction_date") >= c) & (F.col("transaction_date") < F.date_add(c, horizon_days)))
        .select("customer_id")
        .distinct()
        .withColumn("__bought", F.lit(1))
    )
    return (
        customer_features(clean, cutoff)
        .join(later, "customer_id", "left")
        .withColumn("label", F.when(F.col("__bought").isNull(), 1.0).otherwise(0.0))
        .drop("__bought")
    )


def fit_churn(clean: DataFrame, train_cutoff, horizon_days: int = 30) -> LogisticRegressionModel:
    """Logistic model of 'no purchase within the horizon', trained at ``train_cutoff``."""
    train = churn_labels(clean, train_cutoff, horizon_days)
    vector = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features")
    return LogisticRegression(regParam=1e-6).fit(vector.transform(train))


def with_churn_probability(model: LogisticRegressionModel, customers: DataFrame) -> DataFrame:
    """``customers`` with the modelled probability of buying nothing within the horizon.

    Computed from the coefficients: the model's own ``transform`` sends its training summary,
    and with it the session, to the tasks, which fails once the session has observed a write.
    """
    margin = F.lit(float(model.intercept))
    for name, weight in zip(CHURN_FEATURES, model.coefficients.toArray(), strict=True):
        margin = margin + F.lit(float(weight)) * F.col(name)
    return customers.withColumn("churn_probability", 1 / (1 + F.exp(-margin)))


def churn_scores(clean: DataFrame, as_of, horizon_days: int = 30) -> DataFrame:
    """Each known customer's probability of buying nothing in the ``horizon_days`` after ``as_of``.

    The model is trained one horizon earlier: features before
    ``as_of - horizon`` and labels from the following horizon, so only
    months already observed are used.
    """
    as_of_date = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    model = fit_churn(clean, as_of_date - dt.timedelta(days=horizon_days), horizon_days)
    return with_churn_probability(model, customer_features(clean, as_of_date)).select(
        "customer_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
        "churn_probability",
    )


def auc(df: DataFrame, label: str, score: str) -> float:
    """Area under the ROC curve of the numbers in column ``score``."""
    rows = df.select(F.col(label).cast("double").alias("label"), F.col(score).cast("double").alias("score"))
    # With 0 bins every distinct score is a point of the curve.
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(rows)


def churn_auc(clean: DataFrame, train_cutoff, test_cutoff, horizon_days: int = 30) -> float:
    """Held-out area under the ROC curve: train at one cutoff, evaluate at a later one."""
    model = fit_churn(clean, train_cutoff, horizon_days)
    test = churn_labels(clean, test_cutoff, horizon_days)
    return auc(with_churn_probability(model, test), "label", "churn_probability")


def store_daily_series(clean: DataFrame, end=None) -> DataFrame:
    """Net revenue per store and calendar day from its first sale day to ``end`` (or its last),
    with 0 on days without sales."""
    dated = clean.filter(F.col("transaction_date").isNotNull())
    if end is not None:
        dated = dated.filter(F.col("transaction_date") <= F.lit(end).cast("date"))
    daily = dated.groupBy("store_id", "transaction_date").agg(
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast("double").alias("revenue")
    )
    spans = daily.groupBy("store_id").agg(
        F.min("transaction_date").alias("__first"), F.max("transaction_date").alias("__last")
    )
    last = F.lit(end).cast("date") if end is not None else F.col("__last")
    calendar = spans.select("store_id", F.explode(F.sequence("__first", last)).alias("transaction_date"))
    return calendar.join(daily, ["store_id", "transaction_date"], "left").fillna(0.0, ["revenue"])


def forecast_store_revenue(
    series: DataFrame, horizon_days: int = 28, level_days: int = 28, season_weeks: int = 8
) -> DataFrame:
    """Daily revenue forecast per store for the ``horizon_days`` after its last day.

    forecast = level x weekday factor: the level is the mean over the last
    ``level_days`` days, the factor the weekday's mean over the last
    ``season_weeks`` weeks divided by the mean of those weeks.  All terms are
    grouped aggregates per store.
    """
    last = series.groupBy("store_id").agg(F.max("transaction_date").alias("__last"))
    s = series.join(last, "store_id").withColumn("__age", F.datediff("__last", "transaction_date"))
    level = s.filter(F.col("__age") < level_days).groupBy("store_id").agg(F.avg("revenue").alias("__level"))
    recent = s.filter(F.col("__age") < 7 * season_weeks).withColumn("__dow", F.dayofweek("transaction_date"))
    overall = recent.groupBy("store_id").agg(F.avg("revenue").alias("__season_mean"))
    by_dow = recent.groupBy("store_id", "__dow").agg(F.avg("revenue").alias("__dow_mean"))
    future = last.select(
        "store_id",
        F.explode(F.sequence(F.date_add("__last", 1), F.date_add("__last", horizon_days))).alias("forecast_date"),
    ).withColumn("__dow", F.dayofweek("forecast_date"))
    factor = F.when(F.col("__season_mean") > 0, F.col("__dow_mean") / F.col("__season_mean")).otherwise(1.0)
    return (
        future.join(level, "store_id")
        .join(overall, "store_id")
        .join(by_dow, ["store_id", "__dow"], "left")
        .select(
            "store_id",
            "forecast_date",
            F.greatest(F.col("__level") * F.coalesce(factor, F.lit(1.0)), F.lit(0.0)).alias("forecast_revenue"),
        )
    )
