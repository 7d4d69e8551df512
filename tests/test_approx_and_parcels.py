"""Approximate answers within their stated bounds; parcel areas against a plain computation."""

import json
import math

from pyspark.sql import functions as F

from taxroll.functions.cleaning import norm_name
from taxroll.plans import analytics, parcels
from taxroll.plans.core import clean_account_info
from taxroll.plans.protests import loaded_protests


def test_distinct_owners_within_bound(spark, root):
    owner = norm_name("owner_name1")
    exact = (clean_account_info(spark, root)
             .select("appraisal_yr", analytics.blank_group("nbhd_cd").alias("nbhd_cd"),
                     F.when(owner != "", owner).alias("o"))
             .groupBy("appraisal_yr", "nbhd_cd").agg(F.count_distinct("o").alias("exact")))
    got = analytics.approx_distinct_owners_by_nbhd(spark, root)
    for r in got.join(exact, ["appraisal_yr", "nbhd_cd"], "full_outer").collect():
        bound = 2 if r.exact < 40 else 0.05 * r.exact
        assert abs(r.distinct_owners - r.exact) <= bound


def test_value_quantiles_are_values_near_the_target_rank(spark, root):
    got = {(r.appraisal_yr, r.nbhd_cd): r for r in
           analytics.approx_value_quantiles_by_nbhd(spark, root).collect()}
    values = (analytics.roll(spark, root).where(F.col("tot_val").isNotNull())
              .select("appraisal_yr", analytics.blank_group("nbhd_cd").alias("nbhd_cd"),
                      "tot_val").groupBy("appraisal_yr", "nbhd_cd")
              .agg(F.sort_array(F.collect_list("tot_val")).alias("v")).collect())
    for r in values:
        g = got[(r.appraisal_yr, r.nbhd_cd)]
        n = len(r.v)
        assert g.accounts == n
        slack = max(1, 0.01 * n)
        for est, q in ((g.approx_median, 0.5), (g.approx_p90, 0.9)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(r.v) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_heavy_hitters_reported(spark, root):
    p = loaded_protests(spark, root)
    totals = {r.protest_yr: r.n for r in p.groupBy("protest_yr").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    exact = {(r.protest_yr, r.auth_tax_rep_id): r.n for r in
             p.where(F.col("auth_tax_rep_id").isNotNull())
             .groupBy("protest_yr", "auth_tax_rep_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {(r.protest_yr, r.auth_tax_rep_id): r.est_protests for r in
           analytics.approx_heavy_hitter_agents(spark, root).collect()}
    for key, n in exact.items():
        if n >= 0.05 * totals[key[0]]:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.04 * totals[key[0]]
        assert abs(est - exact[key]) <= 0.01 * totals[key[0]]


def test_parcel_acres_match_plain_shoelace(spark, root):
    rows = parcels.features(spark, root).where(F.col("geometry").isNotNull()).collect()
    got = {(r.source_file, r.feature_index): r for r in
           parcels.parcel_area_check(spark, root).collect()}
    for r in rows:
        area = 0.0
        for part in r.geometry.parts:
            for k, ring in enumerate(part.rings):
                a = abs(sum(ring[i][0] * ring[(i + 1) % len(ring)][1]
                            - ring[(i + 1) % len(ring)][0] * ring[i][1]
                            for i in range(len(ring))) / 2)
                area += a if k == 0 else -a
        g = got[(r.source_file, r.feature_index)]
        assert math.isclose(g.computed_acres, area / 43560.0, rel_tol=1e-9, abs_tol=1e-12)
        acres = {e.key: e.value for e in r.properties}.get("ACRES")
        stated = None if acres in (None, "null", "NaN") else float(json.loads(acres))
        assert g.stated_acres == stated
        assert g.mismatch == (stated is None or abs(stated - g.computed_acres) > 0.01 * abs(stated))
