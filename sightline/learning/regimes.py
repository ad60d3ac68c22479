"""K-means clustering of cached daily weather into regimes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.weather import extract_day_measures
from sightline.schemas import WEATHER_KEY
from sightline.sources.data_folder import DataFolder
from sightline.sources.scratch import materialize_with_metrics

MEASURES = ("temp", "humidity", "cloudcover", "windspeed")


def cluster_weather_regimes(warehouse: DataFolder, num_regimes: int = 6) -> DataFrame:
    """Assign a ``regime`` to each cached day that has all four measures.

    The measures are standardized so that they carry equal weight. Each regime's size and mean
    measures, in their original units, are written to ``weather_regimes``.
    """
    days_df, stats = materialize_with_metrics(
        extract_day_measures(warehouse.current("weather_cache"), *MEASURES).dropna(),
        **{f"mean_{name}": F.avg(name) for name in MEASURES},
        **{f"spread_{name}": F.stddev_pop(name) for name in MEASURES},
    )
    scaled_cols = [
        (F.col(name) - stats[f"mean_{name}"]) / stats[f"spread_{name}"]
        for name in MEASURES
        if stats[f"spread_{name}"]
    ]
    if scaled_cols:
        days_df = days_df.withColumn("features", array_to_vector(F.array(*scaled_cols)))
        kmeans = KMeans(
            k=num_regimes, predictionCol="regime", maxIter=30, tol=0.02, seed=0
        )
        days_df = kmeans.fit(days_df).transform(days_df)
    else:
        days_df = days_df.withColumn("regime", F.lit(0))
    profiles_df = days_df.groupBy("regime").agg(
        F.count("*").alias("days"),
        *(F.avg(name).alias(f"mean_{name}") for name in MEASURES),
    )
    warehouse.store("weather_regimes", profiles_df)
    return days_df.select(*WEATHER_KEY, "regime")
