"""Comparison of homes with similar ones nearby, the evidence in an unequal-appraisal protest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll import specs
from taxroll.operators.quantiles import with_percentiles
from taxroll.plans.core import CoreTables, clean_account_info, clean_account_values
from taxroll.session import shared_dir

A, Y = specs.ACCOUNT, specs.YEAR
SIMILAR = ["nbhd_cd", "bldg_class_desc", "decade", "area_band"]
AREA_BAND_SF = 500


def equity_comparables(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Each home's value per square foot beside the median of similar homes.

    Similar homes share neighbourhood, building class, decade of construction and a band of
    living area.  Accounts with several residential structures are left out, since their value
    can't be split.
    """
    def of_year(df: DataFrame, *columns: str) -> DataFrame:
        return df.where(F.col(Y) == year).select(A, *columns)

    details = ("bldg_class_desc", "yr_built", "tot_living_area_sf")
    single = (of_year(CoreTables(spark, root).kept("res_detail"), *details).groupBy(A)
              .agg(F.count("*").alias("structures"), *[F.first(c).alias(c) for c in details]).where("structures = 1"))
    shared_dir(spark)
    homes = (single.join(of_year(clean_account_values(spark, root), "tot_val"), A)
             .join(of_year(clean_account_info(spark, root), "nbhd_cd"), A)
             .where("tot_val IS NOT NULL AND yr_built IS NOT NULL AND tot_living_area_sf > 0")
             .where("nbhd_cd NOT IN ('', ' ') AND bldg_class_desc NOT IN ('', ' ')")
             .select(A, "nbhd_cd", "bldg_class_desc", F.floor(F.col("yr_built") / 10).alias("decade"),
                     F.floor(F.col("tot_living_area_sf") / AREA_BAND_SF).alias("area_band"),
                     (F.col("tot_val").cast("double") / F.col("tot_living_area_sf")).alias("value_per_sf"))
             .checkpoint())  # read three times below
    groups = with_percentiles(homes.groupBy(*SIMILAR).agg(F.count("*").alias("similar_homes")), homes, SIMILAR,
                              "value_per_sf", [0.5], ["median_per_sf"])
    return homes.join(groups, SIMILAR).select(
        A, "value_per_sf", "similar_homes", "median_per_sf",
        F.when(F.col("median_per_sf") != 0, F.try_divide("value_per_sf", "median_per_sf")).alias("ratio"))
