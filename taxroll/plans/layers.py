"""Map layers delivered as files, and the tax district of each parcel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll.session import run_dir
from taxroll.sources.gis_layers import read_layers
from taxroll.sources.tables import read_raw


def bounds(points: Column) -> list[Column]:
    """x_min, y_min, x_max and y_max of an array of points; NULL without points."""
    x, y = F.transform(points, lambda p: p[0]), F.transform(points, lambda p: p[1])
    return [F.array_min(x).alias("x_min"), F.array_min(y).alias("y_min"),
            F.array_max(x).alias("x_max"), F.array_max(y).alias("y_max")]


def stored_layers(spark: SparkSession, files: DataFrame, store: str | None = None) -> DataFrame:
    """Decodes all layers among ``files``, every vertex included, and stores them as Parquet."""
    path = store or run_dir(spark, "layers")
    read_layers(files).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def import_gis_layers(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stores every feature of the delivered layers; returns its type, size, bounds and attributes."""
    features = stored_layers(spark, read_raw(spark, root, "gis_files"), store)
    points = F.flatten("parts")
    return features.select(
        "source_file", "feature_index", "geometry_type", F.when(F.col("parts").isNotNull(), F.size("parts")).alias("parts"),
        F.when(F.col("parts").isNotNull(), F.size(points)).cast("bigint").alias("vertices"), *bounds(points), "attributes")


def district_edges(rings: str) -> Column:
    """The edges of all rings as (a, b) pairs of points; an open ring is closed."""
    return F.flatten(F.transform(F.filter(rings, lambda r: F.size(r) > 0), lambda r: F.zip_with(
        r, F.concat(F.slice(r, 2, F.size(r)), F.slice(r, 1, 1)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))))


def odd_crossings(edges: str, x: str, y: str) -> Column:
    """Whether a ray from the point to the right crosses an odd number of edges."""
    def crosses(e: Column) -> Column:
        a, b = e["a"], e["b"]
        at = a[0] + F.try_divide((b[0] - a[0]) * (F.col(y) - a[1]), b[1] - a[1])
        return ((a[1] > F.col(y)) != (b[1] > F.col(y))) & (F.col(x) < at)

    return F.size(F.filter(edges, crosses)) % 2 == 1


def parcel_tax_districts(spark: SparkSession, root: str) -> DataFrame:
    """The tax district around the centre of each parcel's bounding box, the least code if several.

    Parcels meet only districts whose bounding box reaches into their cell of a grid.  Cells are
    as large as the average district, so a district covers few of them.
    """
    files = read_raw(spark, root, "gis_files").where(F.lower("path").rlike(r"(^|/)tax_districts\.[a-z]+$"))
    districts = (stored_layers(spark, files).where("geometry_type = 'polygon'")
                 .select(F.get_json_object("attributes", "$.DIST_CODE").alias("dist_code"),
                         district_edges("parts").alias("edges"), *bounds(F.flatten("parts")))
                 .where("x_min IS NOT NULL AND dist_code IS NOT NULL"))
    size = districts.agg(F.avg(F.expr("x_max - x_min")), F.avg(F.expr("y_max - y_min"))).first()
    width, height = (F.lit(s or 1.0) for s in size)

    def cell(c: str, step: Column) -> Column:
        return F.floor(F.col(c) / step)

    covered = (districts.withColumn("cell_x", F.explode(F.sequence(cell("x_min", width), cell("x_max", width))))
               .withColumn("cell_y", F.explode(F.sequence(cell("y_min", height), cell("y_max", height)))))
    vertices = F.flatten(F.flatten(F.transform("geometry.parts", lambda p: p["rings"])))
    parcels = (read_raw(spark, root, "parcel_features").select("source_file", "feature_index", *bounds(vertices))
               .select("source_file", "feature_index", F.expr("(x_min + x_max) / 2").alias("x"),
                       F.expr("(y_min + y_max) / 2").alias("y")))
    found = (parcels.withColumn("cell_x", cell("x", width)).withColumn("cell_y", cell("y", height))
             .join(covered, ["cell_x", "cell_y"])
             .where("x BETWEEN x_min AND x_max AND y BETWEEN y_min AND y_max").where(odd_crossings("edges", "x", "y"))
             .groupBy("source_file", "feature_index").agg(F.min("dist_code").alias("dist_code")))
    return (parcels.select("source_file", "feature_index").distinct()
            .join(found, ["source_file", "feature_index"], "left"))
