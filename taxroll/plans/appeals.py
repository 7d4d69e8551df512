"""What open protests may still take from the roll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll import specs
from taxroll.plans import sqlparts as sq
from taxroll.plans.core import CoreTables, clean_account_info
from taxroll.plans.protests import loaded_protests

A, Y = specs.ACCOUNT, specs.YEAR


def value_under_protest(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Value of ``year`` under protest per taxing jurisdiction, and how much of it will likely remain.

    Settled protests of all years tell, for each division of the roll, which share of the notified
    value remained.  Protests without a division form one of their own.
    """
    division = F.when(F.col("division_cd") != "", F.col("division_cd"))
    owners = clean_account_info(spark, root).select(A, F.col(Y).alias("protest_yr"), division.alias("division"))
    protests = (loaded_protests(spark, root).where("notified_val > 0")
                .select(A, "protest_yr", "notified_val", "resolved_dt",
                        F.coalesce("panel_val", "new_val", "notified_val").alias("final_val"))
                .join(owners, [A, "protest_yr"], "left"))
    remaining = (protests.where("resolved_dt IS NOT NULL").groupBy("division")
                 .agg((F.sum("final_val").cast("double") / F.sum("notified_val").cast("double")).alias("ratio"))
                 .withColumnRenamed("division", "settled_division"))
    waiting = (protests.where((F.col("protest_yr") == year) & F.col("resolved_dt").isNull())
               .join(remaining, F.col("division").eqNullSafe(F.col("settled_division")), "left")
               .select(A, "notified_val", F.coalesce("ratio", F.lit(1.0)).alias("ratio")))
    places = (CoreTables(spark, root).kept("account_apprl_year").where(F.col(Y) == year)
              .select(A, F.explode(F.array(*[
                  F.struct(F.lit(e).alias("entity"), F.trim(f"{e}_juris_desc").alias("jurisdiction"))
                  for e in specs.VALUE_ENTITIES])).alias("p")).where("p.jurisdiction <> ''"))
    return (waiting.join(places, A).groupBy("p.entity", "p.jurisdiction")
            .agg(F.count("*").alias("open_protests"), F.sum("notified_val").cast("decimal(25,2)").alias("notified_total"),
                 F.sum(F.col("notified_val").cast("double") * F.col("ratio")).alias("expected_total")))


VALUE_UNDER_PROTEST_SQL = f"""
WITH {sq.core_loaded_ctes(("account_apprl_year",))},
p AS (SELECT l.account_num, l.protest_yr, l.notified_val, l.resolved_dt,
             coalesce(l.panel_val, l.new_val, l.notified_val) AS final_val, nullif(i.division_cd, '') AS division
      FROM ({sq.loaded_protests_body()}) l LEFT JOIN ({sq.CLEAN_ACCOUNT_INFO_BODY}) i
        ON i.account_num = l.account_num AND i.appraisal_yr = l.protest_yr
      WHERE l.notified_val > 0),
r AS (SELECT division, sum(final_val)::DOUBLE / sum(notified_val)::DOUBLE AS ratio
      FROM p WHERE resolved_dt IS NOT NULL GROUP BY division),
v AS ({" UNION ALL ".join(f"SELECT account_num, '{e}' AS entity, trim({e}_juris_desc) AS jurisdiction "
                          f"FROM account_apprl_year_kept WHERE appraisal_yr = 2025" for e in specs.VALUE_ENTITIES)})
SELECT v.entity, v.jurisdiction, count(*) AS open_protests, sum(p.notified_val) AS notified_total,
       sum(p.notified_val::DOUBLE * coalesce(r.ratio, 1)) AS expected_total
FROM p JOIN v ON v.account_num = p.account_num LEFT JOIN r ON r.division IS NOT DISTINCT FROM p.division
WHERE p.protest_yr = 2025 AND p.resolved_dt IS NULL AND v.jurisdiction <> ''
GROUP BY v.entity, v.jurisdiction
"""
