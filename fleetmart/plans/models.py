"""Learned models: delay and cancellation risk, flight-hour forecasts and
aircraft usage profiles, all trained with Spark ML on the cluster.

Risk models only use what is known when a flight is scheduled: aircraft,
airports and scheduled times.  Trained pipelines are saved, then loaded
back for scoring, so the scoring step is the same one a later batch would run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.time import MICROS_PER_MINUTE, micros_between
from fleetmart.plans.kpis import daily_flight_kpis, flight_measures, maintenance_flags

HASHED_FEATURES = 1 << 15


def schedule_features(flights: DataFrame) -> DataFrame:
    """Scheduling-time features: hour, weekday, month, cleaned airports and
    aircraft, scheduled block minutes and whether the leg ends where it began."""
    def clean(c: str):
        return F.upper(F.trim(F.col(c)))

    return flights.withColumns(
        {
            "f_hour": F.hour("scheduleddeparture").cast("string"),
            "f_weekday": F.dayofweek("scheduleddeparture").cast("string"),
            "f_month": F.month("scheduleddeparture").cast("string"),
            "f_dep": F.coalesce(clean("departureairport"), F.lit("?")),
            "f_arr": F.coalesce(clean("arrivalairport"), F.lit("?")),
            "f_reg": F.coalesce(clean("aircraftregistration"), F.lit("?")),
            "f_block": F.coalesce(
                micros_between("scheduledarrival", "scheduleddeparture") / F.lit(float(60 * MICROS_PER_MINUTE)), F.lit(0.0)
            ),
        }
    )


def _risk_pipeline(categorical: list[str], label: str) -> Pipeline:
    """Logistic regression on hashed features, whose size does not depend on the
    number of aircraft or airports."""
    hasher = FeatureHasher(inputCols=[*categorical, "f_block"], outputCol="features", numFeatures=HASHED_FEATURES)
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=500, regParam=0.01)
    return Pipeline(stages=[hasher, lr])


def fit_and_score(train: DataFrame, score: DataFrame, categorical: list[str], label: str, model_path: str) -> DataFrame:
    """Fit the risk pipeline on ``train``, save it to ``model_path``, load it
    back and return ``score`` with ``_p``, the predicted probability."""
    model = _risk_pipeline(categorical, label).fit(schedule_features(train))
    model.write().overwrite().save(model_path)
    loaded = PipelineModel.load(model_path)
    scored = loaded.transform(schedule_features(score))
    return scored.withColumn("_p", vector_to_array("probability")[1])


def delay_risk_model(flights: DataFrame, model_path: str, split: str = "2025-11-01") -> DataFrame:
    """Probability that a flight carries a delay code; trained on flights
    before ``split`` and scoring every flight from ``split`` on."""
    labelled = flights.withColumn("_label", F.col("delaycode").isNotNull().cast("double"))
    cut = F.lit(split).cast("timestamp_ntz")
    train = labelled.where(F.col("scheduleddeparture") < cut)
    score = labelled.where(F.col("scheduleddeparture") >= cut)
    out = fit_and_score(train, score, ["f_hour", "f_weekday", "f_dep", "f_arr", "f_reg"], "_label", model_path)
    return out.select("flightid", "scheduleddeparture", F.col("_p").alias("p_delay"))


def cancellation_risk_model(flights: DataFrame, model_path: str, last_training_day: int = 20) -> DataFrame:
    """Probability that a flight is cancelled; trained on days 1 to
    ``last_training_day`` of each month and scoring the later days."""
    known = flights.where(F.col("cancelled").isNotNull()).withColumn("_label", F.col("cancelled").cast("double"))
    day = F.dayofmonth("scheduleddeparture")
    train = known.where(day <= last_training_day)
    score = known.where(day > last_training_day)
    out = fit_and_score(train, score, ["f_hour", "f_weekday", "f_month", "f_dep", "f_arr"], "_label", model_path)
    return out.select("flightid", "scheduleddeparture", F.col("_p").alias("p_cancel"))


def flight_hours_forecast(flights: DataFrame, horizon_start: str = "2025-12-01", horizon_days: int = 31, half_life_days: int = 28) -> DataFrame:
    """Forecast each aircraft's flight hours over the ``horizon_days`` from
    ``horizon_start``: its mean daily hours since its first day (days without
    flights count as zero), times the horizon.  A day's weight halves with every
    ``half_life_days`` before the horizon, so recent use counts most and an
    aircraft that has long stood still keeps a small forecast."""
    daily = daily_flight_kpis(flights)
    start = F.lit(horizon_start).cast("date")
    history = daily.where(F.col("timeID") < start)
    fade = 0.5 ** (1 / half_life_days)
    age = F.datediff(start, F.col("timeID"))
    per = history.groupBy("aircraftID").agg(
        F.sum(F.col("flightHours") * F.pow(F.lit(fade), age)).alias("_hours"), F.max(age).alias("_days")
    )
    weights = F.lit(fade / (1 - fade)) * (1 - F.pow(F.lit(fade), F.col("_days")))
    forecast = F.greatest(F.col("_hours") / weights * F.lit(float(horizon_days)), F.lit(0.0))
    return per.select("aircraftID", forecast.alias("forecast_hours"))


def aircraft_usage_profile(flights: DataFrame, events: DataFrame) -> DataFrame:
    """Per-aircraft usage features from flights and maintenance."""
    legs = flight_measures(flights.where(F.col("aircraftregistration").isNotNull()))
    f = legs.groupBy("aircraftregistration").agg(
        F.count(F.lit(1)).alias("legs"),
        F.countDistinct(F.col("scheduleddeparture").cast("date")).alias("active_days"),
        (F.sum("flight_us") / F.lit(3.6e9)).alias("flight_hours"),
        F.avg("delays").alias("delay_rate"),
        F.avg("cancellations").alias("cancel_rate"),
    )
    m = maintenance_flags(events.where(F.col("aircraftregistration").isNotNull())).groupBy("aircraftregistration").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("scheduledOutOfService").alias("scheduled_events"),
        F.sum("unScheduledOutOfService").alias("unscheduled_events"),
    )
    prof = f.join(m, "aircraftregistration", "full").fillna(0)
    days = F.greatest(F.col("active_days"), F.lit(1))
    return prof.select(
        "aircraftregistration",
        (F.col("legs") / days).alias("legs_per_day"),
        (F.col("flight_hours") / days).alias("hours_per_day"),
        F.col("delay_rate").cast("double").alias("delay_rate"),
        F.col("cancel_rate").cast("double").alias("cancel_rate"),
        F.col("events").cast("double").alias("maintenance_events"),
        (F.col("unscheduled_events") / F.greatest(F.col("events"), F.lit(1))).cast("double").alias("unscheduled_share"),
    )


PROFILE_FEATURES = ["legs_per_day", "hours_per_day", "delay_rate", "cancel_rate", "maintenance_events", "unscheduled_share"]


def aircraft_usage_clusters(flights: DataFrame, events: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group aircraft into ``k`` usage profiles with k-means on standardised
    features.  Returns the aircraft, its ``cluster`` and the features."""
    prof = aircraft_usage_profile(flights, events)
    assembled = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="_raw").transform(prof)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed).fit(scaled)
    return model.transform(scaled).select("aircraftregistration", F.col("cluster").cast("int"), *PROFILE_FEATURES)
