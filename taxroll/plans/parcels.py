"""Parcel feature jobs: reprojection, geometry repair, area checks, GeoJSON and roll links.

Features come one row per shapefile feature (``parcel_features``).  Attributes
are ``(key, value)`` pairs whose values are JSON-encoded.  Parcels link to the
roll through ``PARCELID`` = ``gis_parcel_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll.operators import geometry as geo
from taxroll.operators.projections import in_degrees, projection_name
from taxroll.plans import sqlparts as sq
from taxroll.plans.core import clean_account_info, clean_account_values
from taxroll.sources.tables import read_raw

TABLE = "parcel_features"
FEATURE_KEY = ["source_file", "feature_index"]


def features(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, TABLE)


def prop(key: str, properties: str = "properties") -> Column:
    """The JSON-encoded value of attribute ``key`` (NULL when absent)."""
    return F.get(F.filter(F.col(properties), lambda e: e["key"] == key), 0)["value"]


def json_string(value: Column) -> Column:
    """The text of a JSON string value; NULL for any other JSON value."""
    return F.when(F.ltrim(value).startswith('"'),
                  F.get_json_object(F.concat(F.lit('{"v":'), value, F.lit("}")), "$.v"))


def json_number(value: Column) -> Column:
    """A JSON number as a double; NULL for null, NaN, infinities, text or absence."""
    num = F.trim(value).try_cast("double")
    return F.when(~F.isnan(num) & (F.abs(num) != F.lit(float("inf"))), num)


def parcel_id() -> Column:
    return json_string(prop("PARCELID"))


def reproject_parcels(spark: SparkSession, root: str) -> DataFrame:
    """Feature bounds in longitude and latitude after inverting the layer's projection.

    Layers without a CRS keep their coordinates (``missing``); projections that cannot be
    inverted are flagged ``unsupported`` and kept as they are.
    """
    return feature_bounds(features(spark, root)).drop("projection")


def feature_bounds(feature_rows: DataFrame) -> DataFrame:
    """Projection, conversion status and bounds in degrees of each feature of any layers."""
    degrees, status = in_degrees(F.col("geometry"), F.col("crs_wkt"))
    return (feature_rows.select(*FEATURE_KEY, projection_name(F.col("crs_wkt")).alias("projection"),
                                status.alias("crs_status"), degrees.alias("g"))
            .select(*FEATURE_KEY, "projection", "crs_status", *geo.bounds(F.col("g"))))


def repair_parcel_geometry(spark: SparkSession, root: str,
                           rejects_root: str | None = None) -> DataFrame:
    """Status (valid, repaired, dropped, null) and even-odd area of every parcel geometry.

    Dropped features are written aside with their status before the result is
    returned.
    """
    from taxroll.session import run_dir

    classified = geo.classify_features(features(spark, root))
    target = rejects_root or run_dir(spark, "parcel_rejects")
    (features(spark, root).join(classified.where(F.col("status") == "dropped")
                                .select(*FEATURE_KEY, "status"), FEATURE_KEY, "left_semi")
     .write.mode("overwrite").parquet(target))
    return classified


def parcel_area_check(spark: SparkSession, root: str, tolerance: float = 0.01) -> DataFrame:
    """Drawn area (outer minus holes, square feet to acres) against the stated acreage."""
    f = features(spark, root).where(F.col("geometry").isNotNull())
    computed = geo.outer_minus_holes_area(F.col("geometry")) / geo.SQ_FEET_PER_ACRE
    stated = json_number(prop("ACRES"))
    out = f.select(*FEATURE_KEY, parcel_id().alias("parcel_id"),
                   computed.alias("computed_acres"), stated.alias("stated_acres"))
    mismatch = (F.col("stated_acres").isNull()
                | (F.abs(F.col("stated_acres") - F.col("computed_acres"))
                   > F.abs(F.col("stated_acres")) * tolerance))
    return out.withColumn("mismatch", mismatch)


def parcel_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per year: accounts with a parcel id, those matching a feature, and unmatched parcel ids.

    Unmatched parcel ids per year are the distinct feature ids minus the
    distinct ids that year's accounts match, which needs no pairing of every
    year with every parcel.
    """
    info = (clean_account_info(spark, root).where(F.col("gis_parcel_id") != "")
            .select("appraisal_yr", "gis_parcel_id"))
    ids = features(spark, root).select(parcel_id().alias("gis_parcel_id")).dropna().distinct()
    total_ids = ids.count()  # one number
    matched = info.join(ids.withColumn("_hit", F.lit(True)), "gis_parcel_id", "left")
    per_year = matched.groupBy("appraisal_yr").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count("_hit").alias("with_parcel"),
        F.count_distinct(F.when(F.col("_hit"), F.col("gis_parcel_id"))).alias("matched_ids"))
    return per_year.select("appraisal_yr", F.col("accounts").cast("bigint"),
                           F.col("with_parcel").cast("bigint"),
                           (F.lit(total_ids) - F.col("matched_ids")).cast("bigint")
                           .alias("orphan_parcels"))


def parcel_values(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Each feature with the ``year`` account(s) and value its parcel id points to."""
    f = features(spark, root).select(*FEATURE_KEY, parcel_id().alias("parcel_id"))
    info = (clean_account_info(spark, root).where(F.col("appraisal_yr") == year)
            .where(F.col("gis_parcel_id") != "")
            .select("account_num", "appraisal_yr", F.col("gis_parcel_id").alias("parcel_id")))
    values = (clean_account_values(spark, root).where(F.col("appraisal_yr") == year)
              .select("account_num", "appraisal_yr", "tot_val"))
    accounts = info.join(values, ["account_num", "appraisal_yr"], "left")
    return (f.join(accounts, "parcel_id", "left")
            .select(*FEATURE_KEY, "parcel_id", "account_num", "tot_val"))


def properties_json(properties: Column) -> Column:
    """Attributes as one JSON object; NaN and infinities become null."""
    def member(e: Column) -> Column:
        key = F.regexp_replace(F.to_json(F.array(e["key"])), r"^\[|\]$", "")
        value = F.trim(e["value"])
        value = F.when(value.isNull() | value.isin("NaN", "Infinity", "-Infinity", ""),
                       F.lit("null")).otherwise(value)
        return F.concat(key, F.lit(":"), value)

    return F.concat(F.lit("{"), F.array_join(F.transform(properties, member), ","), F.lit("}"))


def parcel_properties_json(spark: SparkSession, root: str) -> DataFrame:
    """Each feature's attributes as one JSON object."""
    return features(spark, root).select(*FEATURE_KEY,
                                        properties_json(F.col("properties"))
                                        .alias("properties_json"))


def geometry_json(g: Column) -> Column:
    """GeoJSON geometry text: one part alone, several as a Multi type, null for none."""
    rings = F.transform(g["parts"], lambda p: p["rings"])
    lines = F.transform(rings, lambda r: F.get(r, 0))

    def text(name: str, coordinates: Column) -> Column:
        return F.to_json(F.struct(F.lit(name).alias("type"), coordinates.alias("coordinates")))

    kind, single = F.get(g["parts"], 0)["kind"], F.size(g["parts"]) == 1
    return (F.when(g.isNull() | (F.size(g["parts"]) == 0), F.lit("null"))
            .when(kind == "point", text("Point", F.get(F.get(lines, 0), 0)))
            .when((kind == "line") & single, text("LineString", F.get(lines, 0)))
            .when(kind == "line", text("MultiLineString", lines))
            .when(single, text("Polygon", F.get(rings, 0))).otherwise(text("MultiPolygon", rings)))


def parcel_geojson(spark: SparkSession, root: str, now: str | None = None) -> DataFrame:
    """Repaired, WGS84, rounded GeoJSON Feature text per kept parcel feature."""
    return features_to_geojson(features(spark, root), now)


def features_to_geojson(feature_rows: DataFrame, now: str | None = None) -> DataFrame:
    """Repaired, WGS84, rounded GeoJSON Feature text per kept feature, with lineage fields.

    Geometry is repaired in layer coordinates (planar), then converted to
    longitude and latitude and rounded to six decimals.  Dropped features are
    left out; a NULL geometry is kept as ``null``.
    """
    repaired = geo.repair_features(feature_rows).where(F.col("status") != "dropped")
    wgs84, _ = in_degrees(F.col("geometry"), F.col("crs_wkt"))
    rounded = geo.round_vertices(wgs84, 6)
    stamp = F.lit(now) if now else F.date_format(F.current_timestamp(),
                                                 "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    fid = F.sha2(F.concat_ws("#", "source_file", F.col("feature_index").cast("string")), 256)
    lineage = F.to_json(F.struct(
        fid.alias("id"), F.col("source_file").alias("_source_file"),
        F.col("shapefile_name").alias("_shapefile_name"),
        F.col("folder_name").alias("_folder_name"),
        F.col("feature_index").alias("_feature_index"),
        stamp.alias("_processed_timestamp")))
    doc = F.concat(
        F.lit('{"type":"Feature",'), F.regexp_replace(lineage, r"^\{|\}$", ""),
        F.lit(',"geometry":'), geometry_json(rounded),
        F.lit(',"properties":'), properties_json(F.col("properties")), F.lit("}"))
    return repaired.select(*FEATURE_KEY, "folder_name", "shapefile_name", fid.alias("feature_id"),
                         "status", doc.alias("document"))


def export_parcel_geojson(spark: SparkSession, root: str, out_root: str | None = None,
                          now: str | None = None) -> DataFrame:
    """Write one ``{folder}/{layer}/{id}.geojson`` document per kept feature.

    Returns the documents; the files are written by the executors first, and
    a rerun overwrites the same paths.
    """
    return write_geojson(spark, parcel_geojson(spark, root, now), out_root)


def export_shapefile_geojson(spark: SparkSession, shapefile_root: str,
                             out_root: str | None = None, now: str | None = None) -> DataFrame:
    """Every feature of every shapefile layer under a folder, written as GeoJSON documents."""
    from taxroll.sources.shapefiles import scan_shapefiles

    docs = features_to_geojson(scan_shapefiles(spark, shapefile_root), now)
    return write_geojson(spark, docs, out_root)


def write_geojson(spark: SparkSession, docs: DataFrame, out_root: str | None = None
                  ) -> DataFrame:
    """Write each document to ``{folder}/{layer}/{id}.geojson`` and return the documents."""
    from taxroll.operators.documents import write_documents
    from taxroll.session import run_dir

    target = out_root or run_dir(spark, "geojson")
    rel = F.concat_ws("/", "folder_name", "shapefile_name",
                      F.concat(F.col("feature_id"), F.lit(".geojson")))
    write_documents(docs.select(rel.alias("relpath"), "document"), target).count()
    return docs.select(*FEATURE_KEY, "feature_id", "status", "document")


# Reference SQL (DuckDB) for the parcel links.
_PARCEL_ID = ("CASE WHEN starts_with(ltrim(list_filter(properties, lambda e: e.key = 'PARCELID')"
              "[1].value), '\"') THEN json_extract_string(list_filter(properties, "
              "lambda e: e.key = 'PARCELID')[1].value, '$') END")

PARCEL_COVERAGE_SQL = f"""
WITH ids AS (SELECT DISTINCT {_PARCEL_ID} AS pid FROM parcel_features WHERE {_PARCEL_ID} IS NOT NULL),
info AS (SELECT appraisal_yr, gis_parcel_id FROM ({sq.CLEAN_ACCOUNT_INFO_BODY})
         WHERE gis_parcel_id <> '')
SELECT y.appraisal_yr, y.accounts, y.with_parcel,
       (SELECT count(*) FROM ids) - y.matched AS orphan_parcels
FROM (SELECT appraisal_yr, count(*) AS accounts,
             count(*) FILTER (WHERE gis_parcel_id IN (SELECT pid FROM ids)) AS with_parcel,
             count(DISTINCT gis_parcel_id) FILTER (WHERE gis_parcel_id IN (SELECT pid FROM ids))
             AS matched
      FROM info GROUP BY 1) y
"""

PARCEL_VALUES_SQL = f"""
WITH f AS (SELECT source_file, feature_index, {_PARCEL_ID} AS parcel_id FROM parcel_features),
a AS (SELECT i.account_num, i.gis_parcel_id, v.tot_val
      FROM ({sq.CLEAN_ACCOUNT_INFO_BODY}) i
      LEFT JOIN ({sq.clean_account_values_body()}) v
        ON v.account_num = i.account_num AND v.appraisal_yr = i.appraisal_yr
      WHERE i.appraisal_yr = 2025 AND i.gis_parcel_id <> '')
SELECT f.source_file, f.feature_index, f.parcel_id, a.account_num, a.tot_val
FROM f LEFT JOIN a ON a.gis_parcel_id = f.parcel_id
"""
