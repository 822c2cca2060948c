"""Cancellation propensity: a logistic model on what is known at booking time.

Features are the lead time, stay length, nightly booked price, room type,
channel and its type, the property's city and category, the check-in
weekday and how many earlier reservations the guest had made before this
one.  Status, realized money, ratings and later versions are never used.
Training and scoring run on Spark ML, so the fit is distributed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.joins import bounded_broadcast, spread_join

CATEGORICAL = ["room_id", "channel", "channel_type", "city", "category", "check_in_dow"]
# Columns of a clean booking, with its channel's type, that the features are made from.
USED = ["booking_id", "guest_id", "property_id", "room_id", "channel", "channel_type", "booking_date", "check_in_date",
        "nights", "booked_amount", "status"]
NUMERIC = ["lead_days", "nights", "log_nightly_price", "prior_bookings", "has_guest"]


def prior_bookings(bookings: DataFrame) -> DataFrame:
    """Per (guest, booking date): reservations the guest made on earlier days.

    Counted on one row per guest and booking day, so a frequent guest adds a
    row per day, not per reservation.
    """
    per_day = (bookings.filter(F.col("guest_id").isNotNull())
               .groupBy("guest_id", "booking_date").agg(F.count("*").alias("_n")))
    w = (Window.partitionBy("guest_id").orderBy(F.unix_date("booking_date"))
               .rangeBetween(Window.unboundedPreceding, -1))
    return per_day.select("guest_id", "booking_date",
                          F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("prior_bookings"))


def booking_features(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Model features of clean bookings with channel attributes attached."""
    b = spread_join(bookings, hotels.select("property_id", "city", "category"), "property_id", "booking_id")
    b = b.join(prior_bookings(bookings), ["guest_id", "booking_date"], "left")
    nightly = F.col("booked_amount").cast("double") / F.col("nights")
    return b.select(
        "booking_id", "check_in_date",
        (F.col("status") == "cancelled").cast("double").alias("label"),
        F.datediff("check_in_date", "booking_date").cast("double").alias("lead_days"),
        F.col("nights").cast("double").alias("nights"),
        F.log1p(F.greatest(nightly, F.lit(0.0))).alias("log_nightly_price"),
        F.coalesce("prior_bookings", F.lit(0)).cast("double").alias("prior_bookings"),
        F.col("guest_id").isNotNull().cast("double").alias("has_guest"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c)
          for c in ["room_id", "channel", "channel_type", "city", "category"]],
        F.dayofweek("check_in_date").cast("string").alias("check_in_dow"))


def propensity_pipeline(reg_param: float = 0.01) -> Pipeline:
    """Encoding of the categories as one vector, then all features, then the regression."""
    idx = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL],
                        handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                        outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    categories = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL], outputCol="categories")
    vec = VectorAssembler(inputCols=[*NUMERIC, "categories"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            maxIter=50)
    return Pipeline(stages=[idx, ohe, categories, vec, lr])


@dataclass
class PropensityResult:
    model: PipelineModel
    scores: DataFrame
    auc: float
    mean_p: float
    actual_share: float


def fit_and_score(features: DataFrame, train_until: str, score_from: str,
                  score_to: str) -> PropensityResult:
    """Fit on check-ins up to ``train_until`` and score check-ins in
    [``score_from``, ``score_to``]; report area under ROC and calibration.

    Reservations share few combinations of categories, so each combination is encoded once
    and joined to its reservations.  ``features`` is read several times, so it should be a
    stored table.  ``scores`` of the result holds ``booking_id``, ``label`` and ``p_cancel``;
    it is cached, unpersist it when done."""
    day = F.col("check_in_date")
    in_training = day <= F.to_date(F.lit(train_until))
    *encoders, assembler, regression = propensity_pipeline().getStages()
    combinations = features.groupBy(*CATEGORICAL).agg(F.max(in_training).alias("trained")).persist()
    encoding = Pipeline(stages=encoders).fit(combinations.filter("trained"))
    codes = encoding.transform(combinations).select(*CATEGORICAL, "categories")
    encoded = assembler.transform(features.join(bounded_broadcast(codes), CATEGORICAL))

    fitted = regression.fit(encoded.filter(in_training).select("label", "features"))
    # Encoded features take many times the room of a score, so they are not cached.
    pred = (fitted.transform(encoded.filter(day.between(F.to_date(F.lit(score_from)),
                                                        F.to_date(F.lit(score_to)))))
            .select("booking_id", "label", vector_to_array("probability")[1].alias("p_cancel"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    # Scores that agree to six decimals are ranked as one, so the ranking does not grow with them.
    ranked = pred.groupBy(F.round("p_cancel", 6).alias("p_cancel"), "label").agg(F.count("*").alias("n"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p_cancel", weightCol="n",
                                        metricName="areaUnderROC").evaluate(ranked)
    stats = pred.agg(F.avg("p_cancel"), F.avg("label")).first()
    combinations.unpersist()
    return PropensityResult(PipelineModel([*encoding.stages, assembler, fitted]), pred, auc,
                            float(stats[0] or 0.0), float(stats[1] or 0.0))
