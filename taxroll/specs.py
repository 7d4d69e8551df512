"""Table definitions for the appraisal roll.

Every raw export arrives as text.  A ``TableSpec`` records, per table, which
columns are typed (integers, decimals, dates) and how, the primary key, the
parent relation, and the width cuts applied on load.  The cleaning plans derive
their projections from these specs, so each table is typed in one ``select``.

Type codes: ``int``; ``dec:P`` for ``DECIMAL(P,2)``; ``date``; ``ts`` for a
timestamp without zone.  Unlisted columns stay text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

ACCOUNT = "account_num"
YEAR = "appraisal_yr"


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: tuple[str, ...]
    types: dict[str, str] = field(default_factory=dict)
    widths: dict[str, int] = field(default_factory=dict)
    parent: str | None = None
    parent_key: tuple[str, ...] = ()
    year_column: str = YEAR

    def type_of(self, column: str) -> str:
        return self.types.get(column, "str")


def _same(code: str, *columns: str) -> dict[str, str]:
    return {c: code for c in columns}


# The six taxing entities as they prefix the value columns of account_apprl_year.
VALUE_ENTITIES = ("city", "county", "isd", "hospital", "college", "special_dist")

ACCOUNT_INFO = TableSpec(
    name="account_info",
    key=(ACCOUNT, YEAR),
    types={YEAR: "int", "deed_txfr_date": "date"},
    # Width cuts of the core load for owner and address columns.
    widths={
        "exclude_owner": 1,
        "division_cd": 10, "owner_zipcode": 10, "property_zipcode": 10, "nbhd_cd": 10,
        "phone_num": 15,
        "owner_state": 20, "mapsco": 20, "lma": 20, "ima": 20,
    },
)

ACCOUNT_APPRL_YEAR = TableSpec(
    name="account_apprl_year",
    key=(ACCOUNT, YEAR),
    types={
        YEAR: "int", "reval_yr": "int", "prev_reval_yr": "int",
        **_same("dec:15", "impr_val", "land_val", "land_ag_exempt", "ag_use_val", "tot_val",
                "hmstd_cap_val", "prev_mkt_val", "tot_contrib_amt", "rendition_penalty"),
        **_same("dec:5", *(f"{e}_split_pct" for e in VALUE_ENTITIES)),
        **_same("dec:15", *(f"{e}_taxable_val" for e in VALUE_ENTITIES)),
        **_same("dec:15", *(f"{e}_ceiling_value" for e in VALUE_ENTITIES)),
    },
    parent="account_info",
    parent_key=(ACCOUNT, YEAR),
)

TAXABLE_OBJECT = TableSpec(
    name="taxable_object",
    key=(ACCOUNT, YEAR, "tax_obj_id"),
    types={YEAR: "int"},
    parent="account_info",
    parent_key=(ACCOUNT, YEAR),
)

RES_DETAIL = TableSpec(
    name="res_detail",
    key=(ACCOUNT, YEAR, "tax_obj_id"),
    types={
        YEAR: "int",
        **_same("int", "yr_built", "eff_yr_built", "act_age", "tot_main_sf", "tot_living_area_sf",
                "num_fireplaces", "num_kitchens", "num_full_baths", "num_half_baths",
                "num_wet_bars", "num_bedrooms"),
        **_same("dec:5", "pct_complete", "depreciation_pct"),
        **_same("dec:8", "mbl_home_length", "mbl_home_width"),
    },
    parent="taxable_object",
    parent_key=(ACCOUNT, YEAR, "tax_obj_id"),
)

COM_DETAIL = TableSpec(
    name="com_detail",
    key=("tax_obj_id", ACCOUNT, YEAR),
    types={
        YEAR: "int",
        **_same("int", "year_built", "remodel_yr", "gross_bldg_area", "foundation_area",
                "basement_area", "num_stories", "num_units", "net_lease_area"),
        **_same("dec:5", "phys_depr_pct", "funct_depr_pct", "extrnl_depr_pct", "tot_depr_pct",
                "pct_complete"),
        **_same("dec:15", "imp_val", "land_val", "mkt_val"),
    },
    parent="taxable_object",
    parent_key=(ACCOUNT, YEAR, "tax_obj_id"),
)

LAND = TableSpec(
    name="land",
    key=(ACCOUNT, YEAR, "section_num"),
    types={
        YEAR: "int", "section_num": "int",
        **_same("dec:10", "front_dim", "depth_dim", "cost_per_uom"),
        **_same("dec:15", "area_size", "val_amt", "acct_ag_val_amt"),
        "market_adj_pct": "dec:5",
    },
    parent="account_info",
    parent_key=(ACCOUNT, YEAR),
)

RES_ADDL = TableSpec(
    name="res_addl",
    key=(ACCOUNT, YEAR, "tax_obj_id", "seq_num"),
    types={
        YEAR: "int", "seq_num": "int", "yr_built": "int", "num_stories": "int",
        "area_size": "dec:10", "val_amt": "dec:15", "depreciation_pct": "dec:5",
    },
    parent="taxable_object",
    parent_key=(ACCOUNT, YEAR, "tax_obj_id"),
)

MULTI_OWNER = TableSpec(
    name="multi_owner",
    key=(YEAR, ACCOUNT, "owner_seq_num"),
    types={YEAR: "int", "owner_seq_num": "int", "ownership_pct": "dec:5"},
    parent="account_info",
    parent_key=(ACCOUNT, YEAR),
)

# Exemption amount columns of acct_exempt_value and the entity each belongs to.
EXEMPT_VALUE_ENTITIES = (
    ("city_appld_val", "city"),
    ("cnty_appld_val", "county"),
    ("isd_appld_val", "isd"),
    ("hospital_appld_val", "hospital"),
    ("college_appld_val", "college"),
    ("spcl_applied_val", "special"),
)

ACCT_EXEMPT_VALUE = TableSpec(
    name="acct_exempt_value",
    key=(ACCOUNT, YEAR, "exemption_cd"),
    types={YEAR: "int", "sortorder": "int",
           **_same("dec:15", *(c for c, _ in EXEMPT_VALUE_ENTITIES))},
    parent="account_info",
    parent_key=(ACCOUNT, YEAR),
)

# The nine core tables, parents before children.
CORE_TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in (ACCOUNT_INFO, ACCOUNT_APPRL_YEAR, TAXABLE_OBJECT, LAND, MULTI_OWNER,
              ACCT_EXEMPT_VALUE, RES_DETAIL, COM_DETAIL, RES_ADDL)
}
CORE_ORDER = tuple(CORE_TABLES)

# Five more core tables, exported together in one feed.  Their many columns follow one naming
# rule, which gives the types.
EXEMPTION_KEYS = {
    "applied_std_exempt": (ACCOUNT, YEAR, "owner_seq_num"),
    "abatement_exempt": (ACCOUNT, YEAR),
    "freeport_exemption": (ACCOUNT, YEAR),
    "total_exemption": (ACCOUNT, YEAR),
    "account_tif": (ACCOUNT, YEAR),
}


def type_by_name(column: str) -> str:
    """Type code of an exemption column, from the ending of its name."""
    if column.endswith("_yr") or column in ("owner_seq_num", "days_taxable"):
        return "int"
    if column.endswith("_dt"):
        return "date"
    money = ("pct", "_amt", "_val", "_val_dif", "_mkt", "_taxable")
    return "dec:15" if column.endswith(money) else "str"


def exemption_spec(table: str, columns: list[str]) -> TableSpec:
    return TableSpec(name=table, key=EXEMPTION_KEYS[table], types={c: type_by_name(c) for c in columns},
                     parent="account_info", parent_key=(ACCOUNT, YEAR))


ACCOUNT_LEVEL_CHILDREN = ("account_apprl_year", "taxable_object", "land", "multi_owner",
                          "acct_exempt_value")
DETAIL_CHILDREN = ("res_detail", "com_detail", "res_addl")
# (child, parent) for every foreign key among the core tables.
RELATIONS = tuple((c, CORE_TABLES[c].parent) for c in ACCOUNT_LEVEL_CHILDREN + DETAIL_CHILDREN)

# Protest feed.  The load adds the boolean ``active`` (current feed).
PROTEST_TIMESTAMPS = ("protest_sent_dt", "protest_rcvd_dt", "consent_dt", "reinspect_dt",
                      "resolved_dt")
PROTEST_DATES = ("prev_hearing_dt", "hearing_dt", "cert_mail_dt")
PROTEST_MONEY = ("notified_val", "new_val", "panel_val")
APPRAISAL_REVIEW_BOARD = TableSpec(
    name="appraisal_review_board",
    key=("protest_yr", ACCOUNT),
    types={"protest_yr": "int", **_same("ts", *PROTEST_TIMESTAMPS),
           **_same("date", *PROTEST_DATES), **_same("money", *PROTEST_MONEY)},
    # Width cuts of the protest load.
    widths={
        "mail_state_cd": 10,
        "mail_zipcode": 20, "acct_type": 20,
        "account_num": 50, "cert_mail_num": 50, "audio_account_num": 50, "auth_tax_rep_id": 50,
        "taxpayer_rep_id": 50,
        "mail_city": 100,
        "mail_name": 255, "mail_addr_l1": 255, "mail_addr_l2": 255, "mail_addr_l3": 255,
        "name": 255,
        "exempt_protest_desc": 500,
        "final_order_comment": 1000,
    },
    year_column="protest_yr",
)
# Columns the current protest feed lacks; they are NULL for its rows.
ARCHIVE_ONLY_COLUMNS = ("value_protest_ind", "name", "taxpayer_rep_id")

# Notice feed: 80 exemption amounts named {entity}_{type}_amt.
NOTICE_ENTITIES = ("county", "college", "hospital", "city", "isd", "special")
NOTICE_EXEMPTION_TYPES = ("hs", "disabled", "disabled_vet", "ag", "freeport", "pc", "low_income",
                          "git", "vet100", "abatement", "historic", "vet_home", "other")
# child_care exists for county and city only, placed before "other".
NOTICE_CHILD_CARE_ENTITIES = ("county", "city")


def notice_amount_columns() -> list[str]:
    cols = []
    for entity in NOTICE_ENTITIES:
        for kind in NOTICE_EXEMPTION_TYPES:
            if kind == "other" and entity in NOTICE_CHILD_CARE_ENTITIES:
                cols.append(f"{entity}_child_care_amt")
            cols.append(f"{entity}_{kind}_amt")
    return cols


NOTICE_AMOUNTS = tuple(notice_amount_columns())
NOTICE_DATES = ("hearings_start_date", "protest_deadline_date", "hearings_conclude_date")
NOTICE_VALUES = ("tot_val", "land_val", "appraised_val", "cap_value", "contributory_amt")
APPRAISAL_NOTICES = TableSpec(
    name="appraisal_notices",
    key=(YEAR, ACCOUNT, "property_type"),
    types={YEAR: "int", **_same("money", *NOTICE_VALUES), **_same("notice_date", *NOTICE_DATES),
           **_same("money", *NOTICE_AMOUNTS)},
    # Width cuts of the notice load; the three flags keep their first character.
    widths={"bpp_penalty_ind": 1, "special_inv_penalty_ind": 1, "homestead_ind": 1,
            "property_type": 20, "account_num": 50, "mailing_number": 50},
)

# Raw export columns per table, in file order (lower-cased export headers).
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "account_info": tuple("""
        account_num appraisal_yr division_cd biz_name owner_name1 owner_name2 exclude_owner
        owner_address_line1 owner_address_line2 owner_address_line3 owner_address_line4
        owner_city owner_state owner_zipcode owner_country street_num street_half_num
        full_street_name bldg_id unit_id property_city property_zipcode mapsco nbhd_cd legal1
        legal2 legal3 legal4 legal5 deed_txfr_date gis_parcel_id phone_num lma ima
    """.split()),
    "account_apprl_year": tuple("""
        account_num appraisal_yr impr_val land_val land_ag_exempt ag_use_val tot_val
        hmstd_cap_val reval_yr prev_reval_yr prev_mkt_val tot_contrib_amt taxpayer_rep
        city_juris_desc county_juris_desc isd_juris_desc hospital_juris_desc college_juris_desc
        special_dist_juris_desc city_split_pct county_split_pct isd_split_pct hospital_split_pct
        college_split_pct special_dist_split_pct city_taxable_val county_taxable_val
        isd_taxable_val hospital_taxable_val college_taxable_val special_dist_taxable_val
        city_ceiling_value county_ceiling_value isd_ceiling_value hospital_ceiling_value
        college_ceiling_value special_dist_ceiling_value vid_ind gis_parcel_id appraisal_meth_cd
        rendition_penalty division_cd extrnl_cnty_acct extrnl_city_acct p_bus_typ_cd
        bldg_class_cd sptd_code
    """.split()),
    "taxable_object": tuple("""
        account_num appraisal_yr tax_obj_id
    """.split()),
    "res_detail": tuple("""
        account_num appraisal_yr tax_obj_id bldg_class_desc yr_built eff_yr_built act_age
        cdu_rating_desc tot_main_sf tot_living_area_sf pct_complete num_stories_desc
        constr_fram_typ_desc foundation_typ_desc heating_typ_desc ac_typ_desc fence_typ_desc
        ext_wall_desc basement_desc roof_typ_desc roof_mat_desc num_fireplaces num_kitchens
        num_full_baths num_half_baths num_wet_bars num_bedrooms sprinkler_sys_ind deck_ind
        spa_ind pool_ind sauna_ind mbl_home_ser_num mbl_home_manufctr mbl_home_length
        mbl_home_width mbl_home_space depreciation_pct
    """.split()),
    "com_detail": tuple("""
        tax_obj_id account_num appraisal_yr bldg_class_desc year_built remodel_yr
        gross_bldg_area foundation_typ_desc foundation_area basement_desc basement_area
        num_stories constr_typ_desc heating_typ_desc ac_typ_desc num_units net_lease_area
        property_name property_qual_desc property_cond_desc phys_depr_pct funct_depr_pct
        extrnl_depr_pct tot_depr_pct imp_val land_val mkt_val appr_method_desc comparability_cd
        pct_complete
    """.split()),
    "land": tuple("""
        account_num appraisal_yr section_num sptd_cd sptd_desc zoning front_dim depth_dim
        area_size area_uom_desc pricing_meth_desc cost_per_uom market_adj_pct val_amt ag_use_ind
        acct_ag_val_amt
    """.split()),
    "res_addl": tuple("""
        account_num appraisal_yr tax_obj_id seq_num impr_typ_desc impr_desc yr_built
        constr_typ_desc floor_typ_desc ext_wall_desc num_stories area_size val_amt
        depreciation_pct
    """.split()),
    "multi_owner": tuple("""
        appraisal_yr account_num owner_seq_num owner_name ownership_pct
    """.split()),
    "acct_exempt_value": tuple("""
        account_num appraisal_yr sortorder exemption_cd exemption city_appld_val cnty_appld_val
        isd_appld_val hospital_appld_val college_appld_val spcl_applied_val
    """.split()),
    "appraisal_review_board": tuple("""
        protest_yr account_num owner_protest_ind mail_name mail_addr_l1 mail_addr_l2
        mail_addr_l3 mail_city mail_state_cd mail_zipcode not_present_ind late_protest_cdx
        protest_sent_cdx protest_sent_dt protest_wd_cdx protest_rcvd_cdx protest_rcvd_dt
        consent_cdx consent_dt reinspect_req_cdx reinspect_dt resolved_cdx resolved_dt
        exempt_protest_desc prev_sch_cdx prev_hearing_dt prev_hearing_tm prev_arb_panel
        cert_mail_num value_protest_ind lessee_ind hb201_req_ind arb_protest_ind p2525c1_ind
        p2525d_ind p41411_ind p4208_ind taxpayer_info_ind consent_onreq_ind exempt_ind
        auth_tax_rep_id arb_panel hearing_dt hearing_tm exempt_ag_final_orders_cd
        audio_account_num final_order_comment p2525h_ind p2525c2_ind p2525c3_ind p2525b_ind
        cert_mail_dt notified_val new_val panel_val acct_type name taxpayer_rep_id source_file
    """.split()),
    "appraisal_notices": ("appraisal_yr", "account_num", "mailing_number", "tot_val", "land_val", "appraised_val", "hearings_start_date",
                          "protest_deadline_date", "hearings_conclude_date", "cap_value",
                          "contributory_amt", "bpp_penalty_ind", "special_inv_penalty_ind",
                          "homestead_ind", *NOTICE_AMOUNTS, "source_file"),
}

ALL_RAW_TABLES = CORE_ORDER + ("appraisal_review_board", "appraisal_notices")
