"""Row documents, parcel GeoJSON and dossiers: content, stability and reruns."""

import json
import os
import tempfile

from pyspark.sql import functions as F
from taxroll.plans import  parcels


def test_geojson_features_parse(spark, root):
    docs = parcels.parcel_geojson(spark, root, now="2026-01-01T00:00:00+00:00").collect()
    for d in docs:
        f = json.loads(d.document)
        assert f["type"] == "Feature" and f["id"] == d.feature_id
        assert f["_feature_index"] == d.feature_index
        if f["geometry"] is not None:
            ring = (f["geometry"]["coordinates"][0] if f["geometry"]["type"] == "Polygon"
                    else f["geometry"]["coordinates"][0][0])
            assert -180 <= ring[0][0] <= 180 and -90 <= ring[0][1] <= 90
            assert ring[0] == ring[-1]
        assert all(not isinstance(v, float) or v == v for v in f["properties"].values())


def test_properties_json_nan_becomes_null(spark):
    # made-up attributes, including a not-a-number acreage
    df = spark.createDataFrame([([("PARCELID", '"0001"'), ("ACRES", "NaN"),
                                  ("ZONE_NAME", '"Zoné"')],)],
                               "properties array<struct<key:string,value:string>>")
    text = df.select(parcels.properties_json(F.col("properties"))).first()[0]
    assert json.loads(text) == {"PARCELID": "0001", "ACRES": None, "ZONE_NAME": "Zoné"}


def small_tables(spark):
    info = spark.createDataFrame([("A1", 2024, "OWNER ONE"), ("A2", 2025, "OWNER TWO")],
                                 "account_num string, appraisal_yr int, owner_name1 string")
    protests = spark.createDataFrame([("A2", 2019, "x")],
                                     "account_num string, protest_yr int, note string")
    empty = {}
    names = ["account_apprl_year", "taxable_object", "land", "acct_exempt_value", "multi_owner",
             "appraisal_notices", "res_detail", "com_detail", "applied_std_exempt", "abatement_exempt",
             "freeport_exemption", "account_tif"]
    for n in names:
        empty[n] = spark.createDataFrame([], "account_num string, appraisal_yr int, "
                                             "tax_obj_id string, section_num int, "
                                             "exemption_cd string, owner_seq_num int, "
                                             "property_type string, seq_num int")
    addl = spark.createDataFrame([("A2", 2025, f"T{i % 3}", i, float(i)) for i in range(25)],
                                 "account_num string, appraisal_yr int, tax_obj_id string, "
                                 "seq_num int, val_amt double")
    exempt = spark.createDataFrame([("A2", 2025)], "account_num string, appraisal_yr int")
    return {"account_info": info, "appraisal_review_board": protests, "res_addl": addl, "total_exemption": exempt, **empty}


def documents_of(fragments):
    """Puts the fragments of each account together, as a reader of the dossiers does."""
    found = {}
    for f in sorted(fragments, key=lambda f: (-(f.year or 0), f.item or "")):
        content = json.loads(f.content)
        document = found.setdefault(f.account_num, {})
        document[f.path] = document.get(f.path, []) + content if isinstance(content, list) else content
    return found
