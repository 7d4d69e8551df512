"""Valuation, ownership, exemption and protest analyses over the loaded roll.

Each analysis is one DataFrame plan over the tables as the loads keep them
(typed, one row per key, orphans removed where stated).  Children are
aggregated to their join key before they are joined, so joins never multiply
rows, and every join is an equi-join on ``(account_num, appraisal_yr, ...)``.
Medians are exact; large groups are answered without gathering them into one
task (see :mod:`taxroll.operators.quantiles`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxroll import specs
from taxroll.functions import cleaning as fx
from taxroll.operators.quantiles import with_percentiles
from taxroll.plans import sqlparts as sq
from taxroll.plans.core import CoreTables, clean_account_info, clean_account_values
from taxroll.plans.notices import loaded_notices, notice_typed_column, type_notices
from taxroll.plans.protests import final_value, loaded_protests, reduction
from taxroll.sources.tables import read_raw
from taxroll.store import stored_table

A, Y = specs.ACCOUNT, specs.YEAR


def blank_group(c: str) -> Column:
    """A grouping code exactly as exported, with empty text grouped as NULL."""
    return F.when(F.col(c) != "", F.col(c))


def roll(spark: SparkSession, root: str) -> DataFrame:
    """Owner rows joined to value rows on (account_num, appraisal_yr)."""
    return clean_account_info(spark, root).join(
        clean_account_values(spark, root).select(A, Y, "tot_val", "land_val", "impr_val",
                                                 "hmstd_cap_val"), [A, Y])


# Account whose value history the support lookup shows.
LOOKUP_ACCOUNT = "00000000000000000"


def account_lookup(spark: SparkSession, root: str, account: str = LOOKUP_ACCOUNT) -> DataFrame:
    """All typed value rows of one account across years, newest first.

    The account filter is on the window's partition key, so Catalyst pushes it
    below the deduplication into the Parquet scan.
    """
    return (clean_account_values(spark, root).where(F.col(A) == account)
            .select(A, Y, "tot_val", "land_val", "impr_val").orderBy(F.col(Y).desc()))


def current_values(spark: SparkSession, root: str) -> DataFrame:
    """Owner, situs address and values for each account's latest year with both rows."""
    latest = Window.partitionBy(A).orderBy(F.col(Y).desc())
    return (roll(spark, root).withColumn("_r", F.row_number().over(latest)).where("_r = 1")
            .select(A, Y, "owner_name1", "full_street_name", "property_city", "tot_val",
                    "land_val", "impr_val"))


def total_exemptions(spark: SparkSession, root: str) -> DataFrame:
    """Applied exemption per account, year and entity, summed over codes, with a homestead flag.

    One aggregation per account-year computes all six entity sums; the row is
    then split into one row per entity.
    """
    ex = CoreTables(spark, root).kept("acct_exempt_value")
    agg = ex.groupBy(A, Y).agg(
        F.count(F.lit(1)).alias("codes"),
        F.bool_or(F.col("exemption_cd") == "HS").alias("has_homestead"),
        *[F.sum(c).alias(c) for c, _ in specs.EXEMPT_VALUE_ENTITIES])
    per_entity = F.explode(F.array(*[
        F.struct(F.lit(entity).alias("entity"), F.col(c).cast("decimal(18,2)").alias("total"))
        for c, entity in specs.EXEMPT_VALUE_ENTITIES]))
    return (agg.select(A, Y, "codes", "has_homestead", per_entity.alias("e"))
            .select(A, Y, F.col("e.entity").alias("entity"),
                    F.col("e.total").alias("exemption_total"),
                    F.col("codes").cast("bigint"),
                    F.coalesce("has_homestead", F.lit(False)).alias("has_homestead")))


def owner_roster(spark: SparkSession, root: str) -> DataFrame:
    """Owners per account-year: co-owners where listed, else the primary owner at 100%."""
    info = clean_account_info(spark, root).select(A, Y, "owner_name1")
    co = (CoreTables(spark, root).kept("multi_owner")
          .select(A, Y, "owner_seq_num", "owner_name", "ownership_pct"))
    joined = info.join(co, [A, Y], "left")
    listed = F.col("owner_seq_num").isNotNull()
    return joined.select(
        A, Y,
        F.when(listed, F.col("owner_seq_num")).otherwise(F.lit(1)).cast("int")
        .alias("owner_seq_num"),
        F.when(listed, F.col("owner_name")).otherwise(F.col("owner_name1")).alias("owner_name"),
        F.when(listed, F.col("ownership_pct")).otherwise(F.lit(100).cast("decimal(5,2)"))
        .cast("decimal(5,2)").alias("ownership_pct"),
        listed.alias("from_multi_owner"))


def property_picture(spark: SparkSession, root: str) -> DataFrame:
    """One flat row per account-year: value, structures, land, improvements, exemptions.

    Each child is aggregated to (account_num, appraisal_yr) first; all sides
    then share one hash partitioning, so the left joins add no shuffle of
    their own and cannot multiply rows.
    """
    core = CoreTables(spark, root)
    key = [A, Y]
    values = core.kept("account_apprl_year").select(A, Y, "tot_val")
    res = core.kept("res_detail").groupBy(*key).agg(
        F.count(F.lit(1)).alias("res_structures"),
        F.sum("tot_living_area_sf").alias("living_area_sf"))
    com = core.kept("com_detail").groupBy(*key).agg(F.count(F.lit(1)).alias("com_structures"))
    land = core.kept("land").groupBy(*key).agg(F.count(F.lit(1)).alias("land_sections"),
                                              F.sum("val_amt").alias("land_value"))
    addl = core.kept("res_addl").groupBy(*key).agg(F.count(F.lit(1)).alias("addl_improvements"),
                                                  F.sum("val_amt").alias("addl_value"))
    ex = core.kept("acct_exempt_value").groupBy(*key).agg(
        F.count(F.lit(1)).alias("exemption_codes"))
    out = core.kept("account_info").select(*key)
    for side in (values, res, com, land, addl, ex):
        out = out.join(side, key, "left")
    zero = F.lit(0)
    return out.select(
        A, Y, "tot_val",
        F.coalesce("res_structures", zero).cast("bigint").alias("res_structures"),
        F.coalesce("com_structures", zero).cast("bigint").alias("com_structures"),
        F.col("living_area_sf").cast("bigint"),
        F.coalesce("land_sections", zero).cast("bigint").alias("land_sections"),
        F.col("land_value").cast("decimal(18,2)"),
        F.coalesce("addl_improvements", zero).cast("bigint").alias("addl_improvements"),
        F.col("addl_value").cast("decimal(18,2)"),
        F.coalesce("exemption_codes", zero).cast("bigint").alias("exemption_codes"))


def protest_progression(spark: SparkSession, root: str) -> DataFrame:
    """Each protest's value from notice to notified, new and panel value, with each change."""
    p = loaded_protests(spark, root)
    n = loaded_notices(spark, root).select(
        F.col(A).alias("_a"), F.col(Y).alias("_y"), "property_type",
        F.col("tot_val").alias("notice_val"))
    j = p.join(n, (p[A] == n["_a"]) & (p["protest_yr"] == n["_y"]), "left")
    return j.select(
        "protest_yr", A, "property_type", "notice_val", "notified_val", "new_val", "panel_val",
        (F.col("notified_val") - F.col("notice_val")).alias("notice_to_notified"),
        (F.col("new_val") - F.col("notified_val")).alias("notified_to_new"),
        (F.col("panel_val") - F.col("new_val")).alias("new_to_panel"),
        final_value().alias("final_val"), reduction().alias("reduction"))


def notice_years(spark: SparkSession, root: str) -> DataFrame:
    """The appraisal years present in the loaded notices (a handful of rows).

    Deduplication never removes a year, so the years come from a one-column
    scan of the raw notices rather than from the deduplicated table.
    """
    years = (stored_table(spark, root, "appraisal_notices", type_notices)
             or read_raw(spark, root, "appraisal_notices").select(notice_typed_column(Y).alias(Y)))
    return years.select(Y).where(F.col(Y).isNotNull()).distinct()


def reconcile_notices(spark: SparkSession, root: str) -> DataFrame:
    """Notice value against the roll's value per account-year: equal, different or one-sided."""
    notices = (loaded_notices(spark, root).groupBy(A, Y)
               .agg(F.sum("tot_val").cast("decimal(25,2)").alias("notice_val"))
               .withColumn("_n", F.lit(True)))
    rollv = (clean_account_values(spark, root).join(notice_years(spark, root),
                                                    [Y], "left_semi")
             .select(A, Y, F.col("tot_val").alias("roll_val")).withColumn("_r", F.lit(True)))
    j = notices.join(rollv, [A, Y], "full_outer")
    status = (F.when(F.col("_r").isNull(), "notice_only")
              .when(F.col("_n").isNull(), "roll_only")
              .when(F.col("notice_val").eqNullSafe(F.col("roll_val")), "equal")
              .otherwise("different"))
    return j.select(A, Y, "notice_val", "roll_val", status.alias("status"))


def deadline_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Each protest as on time, late or unknown against the latest notice deadline that year."""
    deadlines = (loaded_notices(spark, root).groupBy(A, Y)
                 .agg(F.max("protest_deadline_date").alias("deadline"))
                 .withColumnRenamed(Y, "protest_yr"))
    p = loaded_protests(spark, root).select("protest_yr", A, "protest_rcvd_dt")
    j = p.join(deadlines, ["protest_yr", A], "left")
    status = (F.when(F.col("deadline").isNull() | F.col("protest_rcvd_dt").isNull(), "unknown")
              .when(F.to_date("protest_rcvd_dt") <= F.col("deadline"), "on_time")
              .otherwise("late"))
    return j.select("protest_yr", A, "deadline", F.col("protest_rcvd_dt").alias("received"),
                    status.alias("status"))


def late_flag_check(spark: SparkSession, root: str) -> DataFrame:
    """Protests whose late-filing code disagrees with the lateness computed from the deadline."""
    dc = deadline_compliance(spark, root).where(F.col("status").isin("on_time", "late"))
    flags = loaded_protests(spark, root).select(
        "protest_yr", A,
        F.coalesce(F.trim("late_protest_cdx") != "", F.lit(False)).alias("flagged"))
    j = dc.join(flags, ["protest_yr", A])
    disagree = ((F.col("flagged") & (F.col("status") == "on_time"))
                | (~F.col("flagged") & (F.col("status") == "late")))
    return j.where(disagree).select("protest_yr", A, "status", "flagged")


def value_trends(spark: SparkSession, root: str) -> DataFrame:
    """Change in total value from the account's previous appraisal year (NULL across a gap)."""
    v = clean_account_values(spark, root).select(A, Y, "tot_val")
    w = Window.partitionBy(A).orderBy(Y)
    prev_year = F.lag(Y).over(w)
    prev_val = F.lag("tot_val").over(w)
    t = v.select(A, Y, "tot_val",
                 F.when(prev_year == F.col(Y) - 1, prev_val).alias("prev_tot_val"))
    change = F.col("tot_val") - F.col("prev_tot_val")
    pct = F.when(F.col("prev_tot_val") != 0,
                 change.cast("double") / F.col("prev_tot_val").cast("double"))
    return t.select(A, Y, "tot_val", "prev_tot_val", change.alias("change"),
                    pct.alias("change_pct"))


def value_change_outliers(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Accounts whose total value moved by more than ``threshold`` from the previous year."""
    return (value_trends(spark, root).where(F.abs("change_pct") > threshold)
            .select(A, Y, "tot_val", "prev_tot_val", "change_pct"))


def area_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Count, total and exact median total value per year and neighbourhood."""
    r = roll(spark, root).select(Y, blank_group("nbhd_cd").alias("nbhd_cd"), "tot_val")
    agg = r.groupBy(Y, "nbhd_cd").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        F.sum("tot_val").cast("decimal(25,2)").alias("total_value"))
    return with_percentiles(agg, r, [Y, "nbhd_cd"], "tot_val", [0.5], ["median_value"])


# The search the roll's indexes serve: 2025 homes in one city, by value, bedrooms and pool.
SEARCH_YEAR = 2025
SEARCH_CITY = "northgate"
SEARCH_MIN_VALUE = 300000
SEARCH_MAX_VALUE = 900000
SEARCH_MIN_BEDROOMS = 4


def property_search(spark: SparkSession, root: str, year: int = SEARCH_YEAR,
                    city: str = SEARCH_CITY, min_value: int = SEARCH_MIN_VALUE,
                    max_value: int = SEARCH_MAX_VALUE,
                    min_bedrooms: int = SEARCH_MIN_BEDROOMS) -> DataFrame:
    """Homes of ``year`` in ``city`` within a value range, with enough bedrooms and a pool."""
    info = (clean_account_info(spark, root).where(F.col(Y) == year)
            .where(F.lower(F.trim("property_city")) == city.lower()).select(A, Y))
    values = (clean_account_values(spark, root).where(F.col(Y) == year)
              .where(F.col("tot_val").between(min_value, max_value)).select(A, Y, "tot_val"))
    homes = (CoreTables(spark, root).kept("res_detail").where(F.col(Y) == year)
             .where((F.col("num_bedrooms") >= min_bedrooms)
                    & (F.upper(F.trim("pool_ind")) == "Y"))
             .groupBy(A, Y).agg(F.max("num_bedrooms").alias("bedrooms")))
    return (info.join(values, [A, Y]).join(homes, [A, Y])
            .select(A, "tot_val", F.col("bedrooms").cast("int")))


def owner_portfolios(spark: SparkSession, root: str) -> DataFrame:
    """Owners (names compared loosely) holding more than one account in a year."""
    r = roll(spark, root).select(Y, fx.norm_name("owner_name1").alias("owner"), "tot_val")
    return (r.where(F.col("owner") != "").groupBy(Y, "owner")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.sum("tot_val").cast("decimal(25,2)").alias("total_value"))
            .where(F.col("accounts") >= 2)
            .select(Y, "owner", F.col("accounts").cast("bigint"), "total_value"))


def ownership_changes(spark: SparkSession, root: str) -> DataFrame:
    """Years in which an account's primary owner differs from its previous recorded year."""
    owner = fx.norm_name("owner_name1")
    info = clean_account_info(spark, root).select(
        A, Y, F.when(owner != "", owner).alias("owner"))
    w = Window.partitionBy(A).orderBy(Y)
    t = info.select(A, Y, "owner", F.lag(Y).over(w).alias("previous_year"),
                    F.lag("owner").over(w).alias("previous_owner"))
    return (t.where(F.col("previous_year").isNotNull()
                    & ~F.col("owner").eqNullSafe(F.col("previous_owner")))
            .select(A, Y, "previous_year", "previous_owner", F.col("owner").alias("new_owner")))


def protest_rate_by_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    """Per year and neighbourhood: accounts, protested accounts and the protest rate."""
    info = clean_account_info(spark, root).select(A, Y, blank_group("nbhd_cd").alias("nbhd_cd"))
    protested = (loaded_protests(spark, root)
                 .select(A, F.col("protest_yr").alias(Y), F.lit(True).alias("_p")))
    j = info.join(protested, [A, Y], "left")
    return (j.groupBy(Y, "nbhd_cd")
            .agg(F.count(F.lit(1)).alias("accounts"), F.count("_p").alias("protested"))
            .select(Y, "nbhd_cd", F.col("accounts").cast("bigint"),
                    F.col("protested").cast("bigint"),
                    (F.col("protested") / F.col("accounts")).cast("double")
                    .alias("protest_rate")))


def notice_protest_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per year: accounts noticed, protested, resolved and reduced."""
    noticed = loaded_notices(spark, root).groupBy(Y).agg(
        F.count_distinct(A).alias("noticed"))
    p = loaded_protests(spark, root).withColumn("reduction", reduction())
    protested = p.groupBy(F.col("protest_yr").alias(Y)).agg(
        F.count(F.lit(1)).alias("protested"),
        F.count("resolved_dt").alias("resolved"),
        F.count_if(F.col("reduction") > 0).alias("reduced"))
    j = noticed.join(protested, [Y], "full_outer")
    zero = F.lit(0)
    return j.select(Y, *[F.coalesce(c, zero).cast("bigint").alias(c)
                         for c in ("noticed", "protested", "resolved", "reduced")])


def co_owner_share_check(spark: SparkSession, root: str) -> DataFrame:
    """Account-years whose co-owner shares are incomplete or do not add up to 100."""
    mo = CoreTables(spark, root).kept("multi_owner")
    agg = mo.groupBy(A, Y).agg(
        F.count(F.lit(1)).alias("owners"),
        F.sum("ownership_pct").cast("decimal(18,2)").alias("share_total"),
        F.count_if(F.col("ownership_pct").isNull()).alias("missing_shares"))
    bad = (F.col("missing_shares") > 0) | (F.col("share_total") != F.lit(100))
    return agg.where(bad).select(A, Y, F.col("owners").cast("bigint"), "share_total",
                                 F.col("missing_shares").cast("bigint"))


def land_value_per_area(spark: SparkSession, root: str) -> DataFrame:
    """Median land value per square foot by year and zoning, for land priced by square foot."""
    land = CoreTables(spark, root).kept("land")
    zoning = fx.norm_name("zoning")
    rows = (land.where((F.upper(F.trim("area_uom_desc")) == "SQUARE FEET")
                       & (F.col("area_size") > 0) & F.col("val_amt").isNotNull())
            .select(Y, F.when(zoning != "", zoning).alias("zoning"),
                    (F.col("val_amt").cast("double") / F.col("area_size").cast("double"))
                    .alias("per_sqft")))
    agg = rows.groupBy(Y, "zoning").agg(F.count(F.lit(1)).cast("bigint").alias("sections"))
    return with_percentiles(agg, rows, [Y, "zoning"], "per_sqft", [0.5], ["median_per_sqft"])


def mobile_home_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Mobile homes per account-year with their additional improvements and value.

    Improvements are summed per structure before the join, so the
    manufactured-home community (one account holding a large share of all
    improvements) reaches the join as one row per home.
    """
    core = CoreTables(spark, root)
    key3 = [A, Y, "tax_obj_id"]
    homes = (core.kept("res_detail").where(F.trim("mbl_home_ser_num") != "")
             .select(*key3))
    addl = core.kept("res_addl").groupBy(*key3).agg(F.count(F.lit(1)).alias("n"),
                                                    F.sum("val_amt").alias("v"))
    j = homes.join(addl, key3, "left")
    return (j.groupBy(A, Y)
            .agg(F.count(F.lit(1)).alias("homes"),
                 F.coalesce(F.sum("n"), F.lit(0)).alias("addl_improvements"),
                 F.coalesce(F.sum("v"), F.lit(0)).alias("addl_value"))
            .select(A, Y, F.col("homes").cast("bigint"),
                    F.col("addl_improvements").cast("bigint"),
                    F.col("addl_value").cast("decimal(18,2)")))


def homestead_cap_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per year: accounts, accounts with a homestead cap and the value the caps remove."""
    v = CoreTables(spark, root).kept("account_apprl_year")
    capped = F.col("hmstd_cap_val") > 0
    return v.groupBy(Y).agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        F.count_if(capped).cast("bigint").alias("capped"),
        F.coalesce(F.sum(F.when(capped, F.col("hmstd_cap_val"))), F.lit(0))
        .cast("decimal(25,2)").alias("cap_total"))


def bpp_accounts_without_notice(spark: SparkSession, root: str) -> DataFrame:
    """Business personal property accounts with no business personal property notice that year."""
    info = (clean_account_info(spark, root)
            .where(F.upper(F.trim("division_cd")) == "BPP")
            .join(notice_years(spark, root), [Y], "left_semi"))
    bpp = loaded_notices(spark, root).where(F.col("property_type") == "BPP").select(A, Y)
    return info.join(bpp, [A, Y], "left_anti").select(A, Y, "owner_name1")


def exemption_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The roll's county homestead exemption against the amount printed on notices."""
    years = notice_years(spark, root)
    rollx = (CoreTables(spark, root).kept("acct_exempt_value")
             .where(F.col("exemption_cd") == "HS").join(years, [Y], "left_semi")
             .select(A, Y, F.col("cnty_appld_val").alias("roll_hs"), F.lit(True).alias("_r")))
    notice = (loaded_notices(spark, root).groupBy(A, Y)
              .agg(F.sum("county_hs_amt").cast("decimal(25,2)").alias("notice_hs"))
              .where(F.col("notice_hs").isNotNull()).withColumn("_n", F.lit(True)))
    j = rollx.join(notice, [A, Y], "full_outer")
    status = (F.when(F.col("_n").isNull(), "roll_only")
              .when(F.col("_r").isNull(), "notice_only")
              .when(F.col("roll_hs") == F.col("notice_hs"), "equal")
              .otherwise("different"))
    return j.select(A, Y, "roll_hs", "notice_hs", status.alias("status"))


def jurisdiction_taxable_totals(spark: SparkSession, root: str) -> DataFrame:
    """Accounts and taxable value per year, taxing entity and jurisdiction."""
    v = CoreTables(spark, root).kept("account_apprl_year")
    per_entity = F.explode(F.array(*[
        F.struct(F.lit(e).alias("entity"), F.trim(f"{e}_juris_desc").alias("jurisdiction"),
                 F.col(f"{e}_taxable_val").alias("taxable"))
        for e in specs.VALUE_ENTITIES]))
    rows = v.select(Y, per_entity.alias("e")).select(Y, "e.*")
    return (rows.where(F.col("jurisdiction") != "")
            .groupBy(Y, "entity", "jurisdiction")
            .agg(F.count(F.lit(1)).cast("bigint").alias("accounts"),
                 F.sum("taxable").cast("decimal(25,2)").alias("taxable_total")))


def commercial_value_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Commercial structures, market value and median value per square foot by class."""
    com = CoreTables(spark, root).kept("com_detail")
    per_sqft = F.when((F.col("gross_bldg_area") > 0) & F.col("mkt_val").isNotNull(),
                      F.col("mkt_val").cast("double") / F.col("gross_bldg_area").cast("double"))
    rows = com.select(Y, F.when(F.col("bldg_class_desc") != "", F.col("bldg_class_desc"))
                      .alias("bldg_class_desc"), "mkt_val", per_sqft.alias("per_sqft"))
    agg = rows.groupBy(Y, "bldg_class_desc").agg(
        F.count(F.lit(1)).cast("bigint").alias("structures"),
        F.sum("mkt_val").cast("decimal(25,2)").alias("total_mkt_val"))
    return with_percentiles(agg, rows, [Y, "bldg_class_desc"], "per_sqft", [0.5],
                            ["median_per_sqft"])


def account_year_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Accounts missing from the value roll in some year between their first and last year."""
    v = clean_account_values(spark, root)
    per = v.groupBy(A).agg(F.min(Y).alias("first_year"), F.max(Y).alias("last_year"),
                           F.collect_set(Y).alias("_years"))
    missing = F.array_sort(F.array_except(F.sequence("first_year", "last_year"), "_years"))
    return (per.select(A, F.col("first_year").cast("int"), F.col("last_year").cast("int"),
                       missing.alias("missing_years"))
            .where(F.size("missing_years") > 0))


def approx_distinct_owners_by_nbhd(spark: SparkSession, root: str,
                                   rsd: float = 0.01) -> DataFrame:
    """Approximate distinct owners per year and neighbourhood (HyperLogLog++, ~1% error)."""
    owner = fx.norm_name("owner_name1")
    info = clean_account_info(spark, root).select(
        Y, blank_group("nbhd_cd").alias("nbhd_cd"), F.when(owner != "", owner).alias("owner"))
    return info.groupBy(Y, "nbhd_cd").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        F.approx_count_distinct("owner", rsd).cast("bigint").alias("distinct_owners"))


def approx_value_quantiles_by_nbhd(spark: SparkSession, root: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of total value per year and neighbourhood.

    ``percentile_approx`` keeps a bounded summary per group, so a neighbourhood
    holding most accounts costs no more memory than a small one; its rank error
    is at most ``1/accuracy`` of the group.
    """
    r = (roll(spark, root).where(F.col("tot_val").isNotNull())
         .select(Y, blank_group("nbhd_cd").alias("nbhd_cd"), "tot_val"))
    q = F.percentile_approx("tot_val", [0.5, 0.9], accuracy)
    return (r.groupBy(Y, "nbhd_cd")
            .agg(F.count(F.lit(1)).cast("bigint").alias("accounts"), q.alias("_q"))
            .select(Y, "nbhd_cd", "accounts",
                    F.col("_q")[0].cast("decimal(15,2)").alias("approx_median"),
                    F.col("_q")[1].cast("decimal(15,2)").alias("approx_p90")))


def approx_heavy_hitter_agents(spark: SparkSession, root: str,
                               share: float = 0.05) -> DataFrame:
    """Tax representatives filing at least ``share`` of a year's protests.

    Counts per (year, agent) are combined map-side, so the scan is one pass
    and each task ships one partial count per agent it saw; the per-year
    totals ride along in the same aggregation tree.
    """
    p = loaded_protests(spark, root).select("protest_yr", "auth_tax_rep_id")
    per_agent = p.groupBy("protest_yr", "auth_tax_rep_id").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("protest_yr"))
    return (per_agent.withColumn("_total", total)
            .where(F.col("auth_tax_rep_id").isNotNull() & (F.col("n") >= F.col("_total") * share))
            .select("protest_yr", "auth_tax_rep_id", F.col("n").cast("bigint")
                    .alias("est_protests")))


# Reference SQL (DuckDB) for the analyses.
_CI = f"({sq.CLEAN_ACCOUNT_INFO_BODY})"
_CV = f"({sq.clean_account_values_body()})"
_ROLL = (f"(SELECT i.*, v.tot_val, v.land_val, v.impr_val, v.hmstd_cap_val "
         f"FROM {_CI} i JOIN {_CV} v USING (account_num, appraisal_yr))")
_LP = f"({sq.loaded_protests_body()})"
_LN = f"({sq.loaded_notices_body()})"


def _kept(*tables: str) -> str:
    return "WITH " + sq.core_loaded_ctes(tables)


def _blank(c: str) -> str:
    return f"CASE WHEN {c} <> '' THEN {c} END"


ACCOUNT_LOOKUP_SQL = f"""
SELECT account_num, appraisal_yr, tot_val, land_val, impr_val FROM {_CV}
WHERE account_num = '{LOOKUP_ACCOUNT}' ORDER BY appraisal_yr DESC
"""

CURRENT_VALUES_SQL = f"""
SELECT account_num, appraisal_yr, owner_name1, full_street_name, property_city, tot_val,
       land_val, impr_val
FROM {_ROLL} QUALIFY row_number() OVER (PARTITION BY account_num ORDER BY appraisal_yr DESC) = 1
"""

TOTAL_EXEMPTIONS_SQL = _kept("acct_exempt_value") + "\n" + "\nUNION ALL\n".join(
    f"SELECT account_num, appraisal_yr, '{entity}' AS entity, sum({c}) AS exemption_total, "
    f"count(*) AS codes, bool_or(exemption_cd = 'HS') AS has_homestead "
    f"FROM acct_exempt_value_kept GROUP BY ALL"
    for c, entity in specs.EXEMPT_VALUE_ENTITIES)

OWNER_ROSTER_SQL = f"""{_kept("multi_owner")}
SELECT i.account_num, i.appraisal_yr,
       CAST(CASE WHEN m.owner_seq_num IS NULL THEN 1 ELSE m.owner_seq_num END AS INT),
       CASE WHEN m.owner_seq_num IS NULL THEN i.owner_name1 ELSE m.owner_name END,
       CASE WHEN m.owner_seq_num IS NULL THEN 100.00 ELSE m.ownership_pct END,
       m.owner_seq_num IS NOT NULL
FROM {_CI} i LEFT JOIN multi_owner_kept m USING (account_num, appraisal_yr)
"""

PROPERTY_PICTURE_SQL = f"""{_kept("account_apprl_year", "res_detail", "com_detail", "land",
                                  "res_addl", "acct_exempt_value")}
SELECT a.account_num, a.appraisal_yr, v.tot_val,
       (SELECT count(*) FROM res_detail_kept r WHERE r.account_num = a.account_num
          AND r.appraisal_yr = a.appraisal_yr),
       (SELECT count(*) FROM com_detail_kept r WHERE r.account_num = a.account_num
          AND r.appraisal_yr = a.appraisal_yr),
       (SELECT sum(tot_living_area_sf) FROM res_detail_kept r WHERE r.account_num = a.account_num
          AND r.appraisal_yr = a.appraisal_yr),
       (SELECT count(*) FROM land_kept r WHERE r.account_num = a.account_num
          AND r.appraisal_yr = a.appraisal_yr),
       (SELECT sum(val_amt) FROM land_kept r WHERE r.account_num = a.account_num
          AND r.appraisal_yr = a.appraisal_yr),
       (SELECT count(*) FROM res_addl_kept r WHERE r.account_num = a.account_num
          AND r.appraisal_yr = a.appraisal_yr),
       (SELECT sum(val_amt) FROM res_addl_kept r WHERE r.account_num = a.account_num
          AND r.appraisal_yr = a.appraisal_yr),
       (SELECT count(*) FROM acct_exempt_value_kept r WHERE r.account_num = a.account_num
          AND r.appraisal_yr = a.appraisal_yr)
FROM account_info_kept a LEFT JOIN account_apprl_year_kept v USING (account_num, appraisal_yr)
"""

PROTEST_PROGRESSION_SQL = f"""
SELECT p.protest_yr, p.account_num, n.property_type, n.tot_val AS notice_val, p.notified_val,
       p.new_val, p.panel_val, p.notified_val - n.tot_val, p.new_val - p.notified_val,
       p.panel_val - p.new_val, coalesce(p.panel_val, p.new_val, p.notified_val),
       p.notified_val - coalesce(p.panel_val, p.new_val, p.notified_val)
FROM {_LP} p LEFT JOIN {_LN} n ON n.account_num = p.account_num AND n.appraisal_yr = p.protest_yr
"""

RECONCILE_NOTICES_SQL = f"""
WITH n AS (SELECT account_num, appraisal_yr, sum(tot_val) AS notice_val FROM {_LN} GROUP BY ALL),
r AS (SELECT account_num, appraisal_yr, tot_val AS roll_val FROM {_CV}
      WHERE appraisal_yr IN (SELECT appraisal_yr FROM {_LN}))
SELECT coalesce(n.account_num, r.account_num), coalesce(n.appraisal_yr, r.appraisal_yr),
       n.notice_val, r.roll_val,
       CASE WHEN r.account_num IS NULL THEN 'notice_only' WHEN n.account_num IS NULL
            THEN 'roll_only' WHEN n.notice_val IS NOT DISTINCT FROM r.roll_val THEN 'equal'
            ELSE 'different' END
FROM n FULL OUTER JOIN r ON n.account_num = r.account_num AND n.appraisal_yr = r.appraisal_yr
"""

_DEADLINES = f"""
SELECT p.protest_yr, p.account_num, d.deadline, p.protest_rcvd_dt AS received,
       CASE WHEN d.deadline IS NULL OR p.protest_rcvd_dt IS NULL THEN 'unknown'
            WHEN CAST(p.protest_rcvd_dt AS DATE) <= d.deadline THEN 'on_time' ELSE 'late' END
            AS status, p.late_protest_cdx
FROM {_LP} p LEFT JOIN (SELECT account_num, appraisal_yr, max(protest_deadline_date) AS deadline
                        FROM {_LN} GROUP BY ALL) d
  ON d.account_num = p.account_num AND d.appraisal_yr = p.protest_yr
"""

DEADLINE_COMPLIANCE_SQL = (f"SELECT protest_yr, account_num, deadline, received, status "
                           f"FROM ({_DEADLINES})")

LATE_FLAG_CHECK_SQL = f"""
SELECT protest_yr, account_num, status, flagged FROM (
  SELECT *, coalesce(trim(late_protest_cdx) <> '', false) AS flagged FROM ({_DEADLINES}))
WHERE (flagged AND status = 'on_time') OR (NOT flagged AND status = 'late')
"""

VALUE_TRENDS_SQL = f"""
SELECT v.account_num, v.appraisal_yr, v.tot_val, p.tot_val AS prev_tot_val,
       v.tot_val - p.tot_val AS change,
       CASE WHEN p.tot_val <> 0 THEN CAST(v.tot_val - p.tot_val AS DOUBLE) / CAST(p.tot_val AS DOUBLE)
            END AS change_pct
FROM {_CV} v LEFT JOIN {_CV} p ON p.account_num = v.account_num
  AND p.appraisal_yr = v.appraisal_yr - 1
"""

VALUE_CHANGE_OUTLIERS_SQL = f"""
SELECT account_num, appraisal_yr, tot_val, prev_tot_val, change_pct FROM ({VALUE_TRENDS_SQL})
WHERE abs(change_pct) > 0.5
"""

AREA_COMPARISON_SQL = f"""
SELECT appraisal_yr, {_blank('nbhd_cd')} AS nbhd, count(*) AS accounts, sum(tot_val),
       quantile_cont(CAST(tot_val AS DOUBLE), 0.5)
FROM {_ROLL} GROUP BY appraisal_yr, nbhd
"""

PROPERTY_SEARCH_SQL = f"""{_kept("res_detail")}
SELECT i.account_num, v.tot_val, CAST(max(r.num_bedrooms) AS INT)
FROM {_CI} i JOIN {_CV} v USING (account_num, appraisal_yr)
JOIN res_detail_kept r USING (account_num, appraisal_yr)
WHERE i.appraisal_yr = 2025 AND lower(trim(i.property_city)) = 'northgate'
  AND v.tot_val BETWEEN 300000 AND 900000 AND r.num_bedrooms >= 4
  AND upper(trim(r.pool_ind)) = 'Y'
GROUP BY ALL
"""

OWNER_PORTFOLIOS_SQL = f"""
SELECT appraisal_yr, {sq.norm_name('owner_name1')} AS owner, count(*) AS accounts,
       sum(tot_val) AS total_value
FROM {_ROLL} WHERE {sq.norm_name('owner_name1')} <> '' GROUP BY ALL HAVING count(*) >= 2
"""

OWNERSHIP_CHANGES_SQL = f"""
SELECT account_num, appraisal_yr, previous_year, previous_owner, owner FROM (
  SELECT account_num, appraisal_yr, owner,
         lag(appraisal_yr) OVER (PARTITION BY account_num ORDER BY appraisal_yr) AS previous_year,
         lag(owner) OVER (PARTITION BY account_num ORDER BY appraisal_yr) AS previous_owner
  FROM (SELECT account_num, appraisal_yr,
               CASE WHEN {sq.norm_name('owner_name1')} <> '' THEN {sq.norm_name('owner_name1')}
               END AS owner FROM {_CI}))
WHERE previous_year IS NOT NULL AND owner IS DISTINCT FROM previous_owner
"""

PROTEST_RATE_BY_NEIGHBOURHOOD_SQL = f"""
SELECT i.appraisal_yr, {_blank('i.nbhd_cd')} AS nbhd, count(*) AS accounts,
       count(p.account_num) AS protested, count(p.account_num) / count(*) AS protest_rate
FROM {_CI} i LEFT JOIN {_LP} p ON p.account_num = i.account_num
  AND p.protest_yr = i.appraisal_yr
GROUP BY i.appraisal_yr, nbhd
"""

NOTICE_PROTEST_FUNNEL_SQL = f"""
WITH n AS (SELECT appraisal_yr, count(DISTINCT account_num) AS noticed FROM {_LN} GROUP BY 1),
p AS (SELECT protest_yr AS appraisal_yr, count(*) AS protested, count(resolved_dt) AS resolved,
             count(*) FILTER (WHERE notified_val - coalesce(panel_val, new_val, notified_val) > 0)
             AS reduced FROM {_LP} GROUP BY 1)
SELECT coalesce(n.appraisal_yr, p.appraisal_yr), coalesce(noticed, 0), coalesce(protested, 0),
       coalesce(resolved, 0), coalesce(reduced, 0)
FROM n FULL OUTER JOIN p ON n.appraisal_yr = p.appraisal_yr
"""

CO_OWNER_SHARE_CHECK_SQL = f"""{_kept("multi_owner")}
SELECT account_num, appraisal_yr, count(*) AS owners, sum(ownership_pct) AS share_total,
       count(*) FILTER (WHERE ownership_pct IS NULL) AS missing_shares
FROM multi_owner_kept GROUP BY ALL
HAVING count(*) FILTER (WHERE ownership_pct IS NULL) > 0 OR sum(ownership_pct) <> 100
"""

LAND_VALUE_PER_AREA_SQL = f"""{_kept("land")}
SELECT appraisal_yr, z, count(*), quantile_cont(CAST(val_amt AS DOUBLE) /
       CAST(area_size AS DOUBLE), 0.5)
FROM (SELECT *, CASE WHEN {sq.norm_name('zoning')} <> '' THEN {sq.norm_name('zoning')} END AS z
      FROM land_kept WHERE upper(trim(area_uom_desc)) = 'SQUARE FEET' AND area_size > 0
        AND val_amt IS NOT NULL)
GROUP BY appraisal_yr, z
"""

MOBILE_HOME_INVENTORY_SQL = f"""{_kept("res_detail", "res_addl")}
SELECT h.account_num, h.appraisal_yr, count(DISTINCT h.tax_obj_id) AS homes,
       count(a.seq_num) AS addl_improvements, coalesce(sum(a.val_amt), 0) AS addl_value
FROM (SELECT * FROM res_detail_kept WHERE trim(mbl_home_ser_num) <> '') h
LEFT JOIN res_addl_kept a USING (account_num, appraisal_yr, tax_obj_id)
GROUP BY ALL
"""

HOMESTEAD_CAP_IMPACT_SQL = f"""{_kept("account_apprl_year")}
SELECT appraisal_yr, count(*), count(*) FILTER (WHERE hmstd_cap_val > 0),
       coalesce(sum(hmstd_cap_val) FILTER (WHERE hmstd_cap_val > 0), 0)
FROM account_apprl_year_kept GROUP BY 1
"""

BPP_ACCOUNTS_WITHOUT_NOTICE_SQL = f"""
SELECT account_num, appraisal_yr, owner_name1 FROM {_CI} i
WHERE upper(trim(division_cd)) = 'BPP' AND appraisal_yr IN (SELECT appraisal_yr FROM {_LN})
  AND NOT EXISTS (SELECT 1 FROM {_LN} n WHERE n.account_num = i.account_num
                  AND n.appraisal_yr = i.appraisal_yr AND n.property_type = 'BPP')
"""

EXEMPTION_RECONCILIATION_SQL = f"""{_kept("acct_exempt_value")},
r AS (SELECT account_num, appraisal_yr, cnty_appld_val AS roll_hs FROM acct_exempt_value_kept
      WHERE exemption_cd = 'HS' AND appraisal_yr IN (SELECT appraisal_yr FROM {_LN})),
n AS (SELECT account_num, appraisal_yr, sum(county_hs_amt) AS notice_hs FROM {_LN}
      GROUP BY ALL HAVING sum(county_hs_amt) IS NOT NULL)
SELECT coalesce(r.account_num, n.account_num), coalesce(r.appraisal_yr, n.appraisal_yr),
       r.roll_hs, n.notice_hs,
       CASE WHEN n.account_num IS NULL THEN 'roll_only' WHEN r.account_num IS NULL
            THEN 'notice_only' WHEN r.roll_hs = n.notice_hs THEN 'equal' ELSE 'different' END
FROM r FULL OUTER JOIN n ON r.account_num = n.account_num AND r.appraisal_yr = n.appraisal_yr
"""

JURISDICTION_TAXABLE_TOTALS_SQL = _kept("account_apprl_year") + "\n" + "\nUNION ALL\n".join(
    f"SELECT appraisal_yr, '{e}' AS entity, trim({e}_juris_desc) AS jurisdiction, count(*), "
    f"sum({e}_taxable_val) FROM account_apprl_year_kept WHERE trim({e}_juris_desc) <> '' "
    f"GROUP BY ALL" for e in specs.VALUE_ENTITIES)

COMMERCIAL_VALUE_BY_CLASS_SQL = f"""{_kept("com_detail")}
SELECT appraisal_yr, CASE WHEN bldg_class_desc <> '' THEN bldg_class_desc END AS c, count(*),
       sum(mkt_val),
       quantile_cont(CAST(mkt_val AS DOUBLE) / CAST(gross_bldg_area AS DOUBLE), 0.5)
         FILTER (WHERE gross_bldg_area > 0 AND mkt_val IS NOT NULL)
FROM com_detail_kept GROUP BY appraisal_yr, c
"""

ACCOUNT_YEAR_GAPS_SQL = f"""
SELECT account_num, min(appraisal_yr), max(appraisal_yr),
       list_sort(list_filter(range(min(appraisal_yr), max(appraisal_yr) + 1),
                             lambda x: NOT list_contains(list(appraisal_yr), x))) AS missing
FROM {_CV} GROUP BY account_num
HAVING len(list_filter(range(min(appraisal_yr), max(appraisal_yr) + 1),
                       lambda x: NOT list_contains(list(appraisal_yr), x))) > 0
"""


def exemption_totals_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Roll-wide applied exemptions per year, exemption code and taxing entity.

    Tracks how much taxable value each kind of exemption removes, year by
    year: accounts carrying the code and the summed applied amount.
    """
    ex = CoreTables(spark, root).kept("acct_exempt_value")
    per_entity = F.explode(F.array(*[
        F.struct(F.lit(entity).alias("entity"), F.col(c).alias("amount"))
        for c, entity in specs.EXEMPT_VALUE_ENTITIES]))
    rows = ex.select(Y, "exemption_cd", per_entity.alias("e")).select(Y, "exemption_cd", "e.*")
    return (rows.groupBy(Y, "exemption_cd", "entity")
            .agg(F.count(F.lit(1)).cast("bigint").alias("accounts"),
                 F.sum("amount").cast("decimal(25,2)").alias("applied_total")))


def protest_reduction_by_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    """Per protest year and neighbourhood: protests, protests reduced and value reduced.

    Protests are matched to the account's owner row of the same year; a
    protest with no such row falls in the NULL neighbourhood.
    """
    p = loaded_protests(spark, root).withColumn("reduction", reduction())
    info = clean_account_info(spark, root).select(
        A, F.col(Y).alias("protest_yr"), blank_group("nbhd_cd").alias("nbhd_cd"))
    j = p.join(info, [A, "protest_yr"], "left")
    return (j.groupBy("protest_yr", "nbhd_cd")
            .agg(F.count(F.lit(1)).cast("bigint").alias("protests"),
                 F.count_if(F.col("reduction") > 0).cast("bigint").alias("reduced"),
                 F.sum("reduction").cast("decimal(25,2)").alias("total_reduction")))


def protest_agent_outcomes_by_nbhd(spark: SparkSession, root: str) -> DataFrame:
    """Where each tax representative wins: reduction rate per agent and neighbourhood, all years.

    Protests without an owner row of their year, or without a code there, count in the NULL
    neighbourhood, so an agent's protests add up.
    """
    p = (loaded_protests(spark, root).where(F.col("auth_tax_rep_id").isNotNull())
         .select(A, F.col("protest_yr").alias(Y), "auth_tax_rep_id", reduction().alias("reduction")))
    info = clean_account_info(spark, root).select(A, Y, blank_group("nbhd_cd").alias("nbhd_cd"))
    reduced = F.count_if(F.col("reduction") > 0)
    return (p.join(info, [A, Y], "left").groupBy("auth_tax_rep_id", "nbhd_cd")
            .agg(F.count("*").alias("protests"), reduced.alias("reduced"),
                 (reduced / F.count("*")).alias("reduction_rate"),
                 F.coalesce(F.sum("reduction"), F.lit(0)).cast("decimal(25,2)").alias("total_reduction")))


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """The yearly snapshots as periods in which owner, neighbourhood and division stay the same.

    A missing year ends a period, and values that return start a new one.
    """
    owner = fx.norm_name("owner_name1")
    info = (clean_account_info(spark, root).where(F.col(Y).isNotNull())
            .select(A, Y, F.when(owner != "", owner).alias("owner"), "nbhd_cd", "division_cd"))
    kept = F.struct("owner", "nbhd_cd", "division_cd")
    years = Window.partitionBy(A).orderBy(Y)
    begins = ~((F.lag(Y).over(years) == F.col(Y) - 1) & F.lag(kept).over(years).eqNullSafe(kept))
    latest = info.agg(F.max(Y)).first()[0]
    return (info.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int"))
            .withColumn("period", F.sum("begins").over(years))
            .groupBy(A, "period", "owner", "nbhd_cd", "division_cd")
            .agg(F.min(Y).alias("from_year"), F.max(Y).alias("to_year"))
            .select(A, "from_year", "to_year", "owner", "nbhd_cd", "division_cd",
                    (F.col("to_year") == F.lit(latest)).alias("is_current")))


EXEMPTION_TOTALS_BY_CODE_SQL = _kept("acct_exempt_value") + "\n" + "\nUNION ALL\n".join(
    f"SELECT appraisal_yr, exemption_cd, '{entity}' AS entity, count(*) AS accounts, "
    f"sum({c}) AS applied_total FROM acct_exempt_value_kept GROUP BY ALL"
    for c, entity in specs.EXEMPT_VALUE_ENTITIES)

PROTEST_REDUCTION_BY_NEIGHBOURHOOD_SQL = f"""
SELECT p.protest_yr, {_blank('i.nbhd_cd')} AS nbhd, count(*) AS protests,
       count(*) FILTER (WHERE p.notified_val - coalesce(p.panel_val, p.new_val, p.notified_val)
                        > 0) AS reduced,
       sum(p.notified_val - coalesce(p.panel_val, p.new_val, p.notified_val)) AS total_reduction
FROM {_LP} p LEFT JOIN {_CI} i ON i.account_num = p.account_num AND i.appraisal_yr = p.protest_yr
GROUP BY p.protest_yr, nbhd
"""
