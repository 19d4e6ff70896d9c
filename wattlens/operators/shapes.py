"""Groups of meters that use energy at the same times of day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUPS = 6
#: Searches for groups, each from other first centres; the one with the closest groups counts.
SEARCHES = 8


def load_shapes(readings: DataFrame) -> DataFrame:
    """Per meter: the share of each hour of day in the sum of its 24 hourly means, 0 for hours without readings.

    Meters that use nothing have no shape. Shares are rounded to 12 places, so that meters with equal habits have equal
    shapes however much they use.
    """
    means = readings.groupBy("meter_id", "hour").agg((F.sum("kwh").cast("double") / F.count("kwh")).alias("mean"))
    by_hour = [F.coalesce(F.sum(F.when(F.col("hour") == hour, F.col("mean"))), F.lit(0.0)) for hour in range(24)]
    used = means.groupBy("meter_id").agg(F.sum("mean").alias("sum"), F.array(*by_hour).alias("means")).where(F.col("sum") > 0)
    return used.select("meter_id", F.transform("means", lambda mean: F.round(mean / F.col("sum"), 12)).alias("shape"))


def load_shape_groups(shapes: DataFrame, groups: int = GROUPS, searches: int = SEARCHES) -> DataFrame:
    """Put every meter into one of ``groups`` groups by its shape, with its distance from the group's mean shape.

    ``shapes`` is read many times, so it should be checkpointed. Up to ``groups`` different shapes make a group each;
    more are grouped by k-means.
    """
    different = shapes.select("shape").distinct()
    if different.limit(groups + 1).count() <= groups:
        numbered = different.withColumn("group_id", F.row_number().over(Window.orderBy("shape")))
        grouped = shapes.join(F.broadcast(numbered), "shape")
    else:
        vectors = shapes.withColumn("features", array_to_vector("shape"))
        found = [KMeans(k=groups, seed=seed, initSteps=5, maxIter=50).fit(vectors) for seed in range(searches)]
        closest = min(found, key=lambda model: model.summary.trainingCost)
        grouped = closest.transform(vectors).withColumn("group_id", F.col("prediction") + 1)
    centre = F.array(*[F.avg(F.col("shape")[hour]) for hour in range(24)])
    # One row for each group.
    centres = grouped.groupBy("group_id").agg(centre.alias("centre"), F.count("*").alias("group_meters"))
    squares = F.zip_with("shape", "centre", lambda share, mean: (share - mean) * (share - mean))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))
    return grouped.join(F.broadcast(centres), "group_id").select(
        "meter_id", F.col("group_id").cast("int").alias("group_id"), distance.alias("distance"), "group_meters"
    )
