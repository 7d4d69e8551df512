"""CSV exports and map layers that are kept as rows of a table; all files here are made up for the tests."""

import json
import struct

from taxroll import specs
from taxroll.plans import export_files, layers
from taxroll.sources.csv_texts import records
from taxroll.sources.gis_layers import attribute_rows, shapes
from taxroll.streaming.export_files import load_export_files


def test_records_of_a_csv_text():
    text = '\ufeffA,"B"\r\n\r\n1,"x, ""y"" \\"z\\"\nnext"\r\n  \r\n"",\n2,5" pipe\n3,"a\\b",c'
    assert list(records(text)) == [["A", "B"], ["1", 'x, "y" "z"\nnext'], ["", ""], ["2", '5" pipe'], ["3", "a\\b", "c"]]
    assert list(records("")) == []


def write_files(spark, small, *files):
    path = small(csv_export_files=[dict(zip(("path", "content"), f)) for f in files], exemption_exports=[],
                 **{t: [] for t in specs.CORE_ORDER})
    return path


def test_scan_and_header_drift(spark, small):
    path = write_files(
        spark, small,
        ("e/ROLL2024_CURRENT/RES_ADDL.CSV", "Account-Num,SEQ NUM,other,IMPR_DESC\n01, 2,x,\"\"\n01,3\n01,3,x,d,e\n"),
        ("e/ROLL2024_CURRENT/OLD_RES_ADDL.CSV", "ACCOUNT_NUM\n9\n"), ("e/BACKUP2024/RES_ADDL.CSV", "ACCOUNT_NUM\n9\n"),
        ("e/ROLL2023/res_addl.csv", ""), ("e/ROLL2023/multi_owner.csv", '"account num",APPRAISAL_YR,owner_seq_num,owner_name,ownership_pct\r\n'),
        ("e/ROLL2023/Total_Exemption.CSV", "account_num,appraisal_yr"))
    rows = export_files.scan_csv_exports(spark, path).collect()
    assert [(r.account_num, r.appraisal_yr, r.seq_num, r.impr_desc) for r in rows] == [
        ("01", "2024", " 2", None), ("01", "2024", "3", None), ("01", "2024", "3", "d")]
    assert len({r._record_id for r in rows}) == 3
    drift = {r.table_name: r for r in export_files.csv_header_drift(spark, path).collect()}
    assert {t: (r.status, r.extra_columns, r.moved_positions) for t, r in drift.items()} == {
        "res_addl": ("different", ["other"], 0), "multi_owner": ("reordered", [], 2), "total_exemption": ("identical", [], 0)}
    assert "appraisal_yr" in drift["res_addl"].missing_columns


def test_files_that_arrive_later_count_once(spark, small, tmp_path):
    store, checkpoint = str(tmp_path / "store"), str(tmp_path / "checkpoint")
    header = "account_num,appraisal_yr,tax_obj_id\n"
    root = write_files(spark, small, ("ROLL2024/TAXABLE_OBJECT.CSV", header + "A,2024,1\nA,2024,1\nB,x,1\nA,2023,1\n"))
    load_export_files(spark, root, store, checkpoint)
    more = spark.createDataFrame([("ROLL2023/TAXABLE_OBJECT.CSV", header + "A,2024,1\nC,2024,1\n")], "path string, content string")
    more.write.mode("append").parquet(f"{root}/csv_export_files.parquet")
    for _ in range(2):  # the second run finds nothing new
        counts = load_export_files(spark, root, store, checkpoint).collect()
        assert {tuple(r) for r in counts} == {
            ("taxable_object", 2024, 4, 2, 2), ("taxable_object", 2023, 1, 1, 0), ("taxable_object", None, 1, 1, 0)}


def shp(*contents):
    body = b"".join(struct.pack(">2i", i + 1, len(c) // 2) + c for i, c in enumerate(contents))
    return struct.pack(">i", 9994) + bytes(96) + body


def multipart(code, parts, claimed=None):
    points = [p for part in parts for p in part]
    starts = [sum(map(len, parts[:i])) for i in range(len(parts))]
    return (struct.pack("<i", code) + bytes(32) + struct.pack("<2i", len(parts), claimed or len(points))
            + struct.pack(f"<{len(parts)}i", *starts) + b"".join(struct.pack("<2d", *p) for p in points))


def dbf(name, width, *values):
    field = name.encode().ljust(11, b"\0") + b"C" + bytes(4) + bytes([width]) + bytes(15)
    return (bytes(4) + struct.pack("<IHH", len(values), 65, width + 1) + bytes(20) + field + b"\r"
            + b"".join(b" " + v.ljust(width) for v in values))


def square(x, y, size):
    return [(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)]


def test_damaged_records_cost_only_themselves():
    layer = shp(struct.pack("<i2d", 1, 3, 4), struct.pack("<i", 0), multipart(3, [[(0, 0), (1, 1)]], claimed=99),
                multipart(5, [square(0, 0, 4), square(1, 1, 1)]))
    found = list(shapes(layer))
    assert [(i, kind, parts and len(parts)) for i, kind, parts in found] == [(0, "point", 1), (1, None, None), (3, "polygon", 2)]
    assert list(shapes(b"no layer")) == []
    assert [json.loads(r) for r in attribute_rows(dbf("N", 6, "É".encode("latin-1"), b""))] == [{"N": "É"}, {"N": None}]


def test_layers_and_districts_of_parcels(spark, small):
    districts = shp(multipart(5, [square(0, 0, 10), square(4, 4, 2)]), multipart(5, [square(8, 0, 10)]), multipart(5, [square(100, 100, 1)]))
    centres = [(1, 1), (5, 5), (9, 5), (15, 5), (50, 50), (100.5, 100.5)]
    parcels = [{"source_file": "p.shp", "feature_index": i, "geometry": ("Polygon", [("polygon", [[[x - .1, y - .1], [x + .1, y + .1]]])])}
               for i, (x, y) in enumerate(centres)] + [{"source_file": "p.shp", "feature_index": 6}]
    path = small(parcel_features=parcels, gis_files=[
        {"path": "t/tax_districts.SHP", "content": districts}, {"path": "t/sites.shp", "content": shp(struct.pack("<i2d", 1, 3, 4))},
        {"path": "t/tax_districts.dbf", "content": dbf("DIST_CODE", 3, b"B", b"A", b"C")}])
    found = {(r.source_file, r.feature_index): r for r in layers.import_gis_layers(spark, path).collect()}
    assert len(found) == 4
    first, site = found["t/tax_districts.SHP", 0], found["t/sites.shp", 0]
    assert tuple(first)[2:9] == ("polygon", 2, 10, 0, 0, 10, 10) and json.loads(first.attributes) == {"DIST_CODE": "B"}
    assert tuple(site)[2:] == ("point", 1, 1, 3, 4, 3, 4, "{}")
    codes = {r.feature_index: r.dist_code for r in layers.parcel_tax_districts(spark, path).collect()}
    assert codes == {0: "B", 1: None, 2: "A", 3: "A", 4: None, 5: "C", 6: None}
