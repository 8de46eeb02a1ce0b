"""Learned models over the stored approaches, trained and applied with Spark MLlib."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.numeric import is_value
from feedflow.sources.tables import APPROACHES, read_table

FEATURES = ("log_diameter_km", "velocity_km_sec", "log_distance_km")


def hazard_features(df: DataFrame) -> DataFrame:
    """Model inputs of each approach: log10 of the maximum diameter, the velocity and
    log10 of the miss distance; ``usable`` marks rows where all three are defined."""
    d, v, m = (F.col(c) for c in ("estimated_diameter_max_km", "relative_velocity_km_sec", "miss_distance_km"))
    usable = is_value(d) & (d > 0) & is_value(v) & is_value(m) & (m > 0)
    return df.select(
        "*",
        F.when(usable, F.log10(d)).alias("log_diameter_km"),
        F.when(usable, v).alias("velocity_km_sec"),
        F.when(usable, F.log10(m)).alias("log_distance_km"),
        usable.alias("usable"),
    )


def hazard_pipeline() -> Pipeline:
    """Standardised features into a logistic regression, whose probabilities stay
    calibrated to the observed hazard rate."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50)
    return Pipeline(stages=[assembler, scaler, model])


def training_rows(features: DataFrame) -> DataFrame:
    """Usable rows with a known flag, labelled 1.0 when hazardous."""
    rows = features.filter(F.col("usable") & F.col("is_potentially_hazardous_asteroid").isNotNull())
    return rows.withColumn("label", F.col("is_potentially_hazardous_asteroid").cast("double"))


def score(model, features: DataFrame) -> DataFrame:
    """``features`` with the hazard probability of every usable approach (null for the
    others), computed row by row without a join."""
    scored = model.transform(features)
    p = vector_to_array("probability")[1]
    out = scored.withColumn("hazard_probability", F.when(F.col("usable"), p))
    return out.drop("raw_features", "features", "rawPrediction", "probability", "prediction")


def hazard_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn the hazard flag from diameter, velocity and distance, then score every
    object: the mean hazard probability of its approaches (``hazard_score``), the
    prediction at 0.5 and whether any of its stored approaches is flagged."""
    features = hazard_features(read_table(spark, tables_dir, APPROACHES))
    model = hazard_pipeline().fit(training_rows(features))
    scored = score(model, features)
    per_object = scored.groupBy("id").agg(
        F.count(F.lit(1)).alias("approaches"),
        F.max("is_potentially_hazardous_asteroid").alias("flagged"),
        F.avg("hazard_probability").alias("hazard_score"),
    )
    return per_object.withColumn("predicted_hazardous", F.col("hazard_score") >= 0.5)
