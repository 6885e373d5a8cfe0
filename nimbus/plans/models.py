"""Learned models over observed and forecast weather, trained and applied with Spark.

* ``climate_clusters``: k-means (Spark ML) over per-city climate features.
* ``rain_nowcast_model``: logistic regression (Spark ML) predicting whether a
  city's next reading is rainy from its latest humidity, pressure, clouds and wind.
* ``temp_forecast_correction``: a line of observed on forecast temperature,
  learned on earlier pairs and drawn towards the forecast itself when pairs are few.

Training and scoring are split by time: everything before ``split_date`` trains,
everything on or after it is scored, so reported quality is held-out quality.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.time import epoch_of
from nimbus.operators.series import with_neighbour
from nimbus.plans import params as P
from nimbus.plans.observed import is_wet, valid
from nimbus.plans.skill import temp_pairs
from nimbus.session import job
from nimbus.sources.tables import read_table

CLIMATE_FEATURES = ["mean_temp", "mean_humidity", "rain_frequency"]
NOWCAST_FEATURES = ["humidity", "pressure", "clouds", "speed"]


def city_climate(raw: DataFrame, wet_groups=P.WET_GROUPS) -> DataFrame:
    """Per city: mean temp and humidity over its readings and the share of readings that were wet."""
    readings = valid(raw).groupBy("id", "dt").agg(
        F.avg("temp").alias("temp"),
        F.avg("humidity").alias("humidity"),
        F.max(is_wet(wet_groups).cast("int")).alias("wet"),
    )
    names = valid(raw).select("id", "name").distinct().groupBy("id").agg(F.min("name").alias("name"))
    climate = readings.groupBy("id").agg(
        F.avg("temp").alias("mean_temp"),
        F.avg("humidity").alias("mean_humidity"),
        F.avg("wet").alias("rain_frequency"),
    )
    return climate.join(names, "id", "left").select("id", "name", *CLIMATE_FEATURES)


def climate_clusters(raw: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cities grouped into ``k`` climate types by k-means over standardised climate features.

    A city without one of the features has a null cluster.
    """
    climate = city_climate(raw)
    cities = climate.dropna(subset=CLIMATE_FEATURES)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CLIMATE_FEATURES, outputCol="_raw_features"),
            StandardScaler(inputCol="_raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=100, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(cities)
    found = model.transform(cities).select("id", F.col("cluster").cast("int"))
    return climate.join(found, "id", "left").select("id", "name", *CLIMATE_FEATURES, "cluster")


def nowcast_examples(raw: DataFrame, wet_groups=P.WET_GROUPS) -> DataFrame:
    """One example per reading: its measures, and whether the city's next reading was wet."""
    readings = valid(raw).groupBy("id", "dt").agg(
        *[F.max(c).cast("double").alias(c) for c in NOWCAST_FEATURES],
        F.max(is_wet(wet_groups).cast("int")).alias("wet"),
    )
    nxt = with_neighbour(readings, ["id"], "dt", ["wet"], direction="next")
    return nxt.where(F.col("next_wet").isNotNull()).withColumn("label", F.col("next_wet").cast("double"))


def rain_nowcast_model(raw: DataFrame, split_date) -> DataFrame:
    """Held-out predictions of whether the next reading is rainy, with the predicted probability.

    A reading without one of the measures has a null prediction.
    """
    examples = nowcast_examples(raw)
    split = F.lit(epoch_of(split_date))
    train = examples.where(F.col("dt") < split).dropna(subset=NOWCAST_FEATURES)
    test = examples.where(F.col("dt") >= split)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=NOWCAST_FEATURES, outputCol="_raw_features"),
            StandardScaler(inputCol="_raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(maxIter=100, regParam=0.001, featuresCol="features", labelCol="label"),
        ]
    )
    model = pipeline.fit(train)
    whole = F.lit(True)
    for c in NOWCAST_FEATURES:
        whole = whole & F.col(c).isNotNull()
    scored = model.transform(test.where(whole)).select(*test.columns, vector_to_array("probability")[1].alias("chance"), "prediction")
    scored = scored.unionByName(test.where(~whole), allowMissingColumns=True)
    return scored.select(
        "id",
        F.timestamp_seconds("dt").alias("dt"),
        *NOWCAST_FEATURES,
        F.col("label").cast("int").alias("next_rainy"),
        F.col("chance").alias("rain_probability"),
        F.col("prediction").cast("int").alias("predicted_rainy"),
    )


# Pairs at which a fitted line weighs as much as what it refines.
PRIOR_PAIRS = 50


def _fit(df: DataFrame, *keys) -> DataFrame:
    """Least-squares line observed = a + b * forecast from aggregates (per ``keys``), and its weight."""
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("forecast_temp").alias("mf"),
        F.avg("observed_temp").alias("mo"),
        F.covar_pop("forecast_temp", "observed_temp").alias("cfo"),
        F.var_pop("forecast_temp").alias("vf"),
    )
    slope = F.when(F.col("vf") > 0, F.col("cfo") / F.col("vf")).otherwise(F.lit(0.0))
    weight = F.col("n") / (F.col("n") + PRIOR_PAIRS)
    return agg.select(*keys, weight.alias("w"), slope.alias("b"), (F.col("mo") - slope * F.col("mf")).alias("a"))


def temp_forecast_correction(history: DataFrame, raw: DataFrame, split_date) -> DataFrame:
    """Later forecasts corrected by lines of observed on forecast temp that are fitted to earlier pairs.

    Forecast errors pull towards the forecast value (a high forecast tends to
    be too high), so a line draws each forecast towards typical observed
    temperatures. The line over all pairs refines the forecast, and a city's
    own line refines that, each with a weight that grows with its pairs.
    """
    pairs = temp_pairs(history, raw)
    split = F.lit(epoch_of(split_date))
    train, test = pairs.where(F.col("dt") < split), pairs.where(F.col("dt") >= split)
    overall = _fit(train).first()
    forecast = F.col("forecast_temp")
    line = F.lit(overall["a"] or 0.0) + F.lit(overall["b"] or 0.0) * forecast
    general = forecast + F.lit(overall["w"] or 0.0) * (line - forecast)
    scored = test.join(_fit(train, "city_id"), "city_id", "left").withColumn("general", general)
    own = F.coalesce(F.col("w") * (F.col("a") + F.col("b") * forecast - F.col("general")), F.lit(0.0))
    scored = scored.withColumn("corrected_temp", F.col("general") + own)
    return scored.select("city_id", "issued_at", "dt", "forecast_temp", "observed_temp", "corrected_temp")


@job
def climate_clusters_job(spark, data_dir):
    return climate_clusters(read_table(spark, data_dir, "current_raw"))


@job
def rain_nowcast_model_job(spark, data_dir):
    return rain_nowcast_model(read_table(spark, data_dir, "current_raw"), P.SPLIT_DATE)


@job
def temp_forecast_correction_job(spark, data_dir):
    return temp_forecast_correction(
        read_table(spark, data_dir, "forecast_history"), read_table(spark, data_dir, "current_raw"), P.SPLIT_DATE
    )
