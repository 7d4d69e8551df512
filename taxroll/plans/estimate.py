"""Mass-appraisal estimate of each account's 2025 total value, as a check on the roll.

The estimate uses only what is known before the 2025 values: each account's
value history up to 2024 and its 2025 characteristics (neighbourhood, living
area).  It is a comparable-sales style model built from grouped aggregates:

1. trend: per neighbourhood, the median year-over-year value ratio of
   accounts present in consecutive years (``percentile_approx``, a bounded
   summary per group);
2. carry-forward: the account's latest known value times the trend raised to
   the number of years since;
3. fallback for accounts with no history: the neighbourhood's median value
   per square foot of living area times the account's area, else the
   neighbourhood's median value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxroll.plans.analytics import blank_group
from taxroll.plans.core import CoreTables, clean_account_info, clean_account_values

A, Y = "account_num", "appraisal_yr"


def living_area(spark: SparkSession, root: str) -> DataFrame:
    """Total residential living area per account-year (loaded detail rows)."""
    return (CoreTables(spark, root).kept("res_detail").groupBy(A, Y)
            .agg(F.sum("tot_living_area_sf").cast("double").alias("area")))


def mass_appraisal_estimate(spark: SparkSession, root: str, target_year: int = 2025,
                            min_value: int = 1000) -> DataFrame:
    """Predicted ``target_year`` total value for every account valued at ``min_value`` or more."""
    values = clean_account_values(spark, root).select(A, Y, F.col("tot_val").cast("double")
                                                      .alias("v"))
    history = values.where((F.col(Y) < target_year) & (F.col("v") > 0))
    info = clean_account_info(spark, root).select(A, Y, blank_group("nbhd_cd").alias("nbhd"))
    area = living_area(spark, root)

    # 1. neighbourhood trend from consecutive years before the target year
    w = Window.partitionBy(A).orderBy(Y)
    steps = (history.select(A, Y, "v", F.lag(Y).over(w).alias("py"), F.lag("v").over(w)
                            .alias("pv"))
             .where(F.col("py") == F.col(Y) - 1)
             .select(A, Y, (F.col("v") / F.col("pv")).alias("ratio")))
    target_nbhd = info.where(F.col(Y) == target_year).select(A, "nbhd")
    trend = (steps.join(target_nbhd, A).groupBy("nbhd")
             .agg(F.percentile_approx("ratio", 0.5, 1000).alias("trend")))
    global_trend = steps.agg(F.percentile_approx("ratio", 0.5, 1000)).first()[0]  # one number

    # 2. latest known value per account, and the living area now
    latest = (history.withColumn("_r", F.row_number().over(
        Window.partitionBy(A).orderBy(F.col(Y).desc()))).where("_r = 1")
        .select(A, F.col(Y).alias("base_year"), F.col("v").alias("base")))
    now_area = area.where(F.col(Y) == target_year).select(A, F.col("area").alias("now_area"))

    # 3. neighbourhood value per square foot and median value, from the latest year before
    prior = target_year - 1
    priced = (values.where(F.col(Y) == prior).join(info.where(F.col(Y) == prior), [A, Y])
              .join(area, [A, Y], "left"))
    nbhd_stats = priced.groupBy("nbhd").agg(
        F.percentile_approx(F.when(F.col("area") > 0, F.col("v") / F.col("area")), 0.5, 1000)
        .alias("per_sqft"),
        F.percentile_approx("v", 0.5, 1000).alias("nbhd_median"))
    global_median = priced.agg(F.percentile_approx("v", 0.5, 1000)).first()[0]  # one number

    targets = (values.where((F.col(Y) == target_year) & (F.col("v") >= min_value))
               .select(A).join(target_nbhd, A, "left"))
    j = (targets.join(latest, A, "left")
         .join(now_area, A, "left")
         .join(trend, "nbhd", "left")
         .join(nbhd_stats, "nbhd", "left"))
    g_trend = F.lit(global_trend).cast("double")
    g_median = F.lit(global_median).cast("double")
    growth = F.pow(F.coalesce(F.col("trend"), g_trend, F.lit(1.0)),
                   F.lit(target_year) - F.col("base_year"))
    carried = F.col("base") * growth
    fresh = F.coalesce(F.when(F.col("now_area") > 0, F.col("per_sqft") * F.col("now_area")),
                       F.col("nbhd_median"), g_median)
    predicted = F.greatest(F.coalesce(carried, fresh, F.lit(float(min_value))), F.lit(1.0))
    return j.select(A, predicted.cast("double").alias("predicted_val"))
