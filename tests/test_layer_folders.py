"""Shapefile folders: every shape type, layers without an index, damaged records; all layers here are made up."""

import json
import struct

from taxroll.plans.parcels import features_to_geojson
from taxroll.sources.shapefiles import scan_shapefiles
from test_delivered_files import dbf, multipart, shp, square


def test_points_lines_and_polygons_without_an_index(spark, tmp_path):
    folder = tmp_path / "layers" / "north"
    folder.mkdir(parents=True)
    damaged = multipart(3, [[(0, 0), (1, 1)]], claimed=99)
    (folder / "mixed.shp").write_bytes(shp(
        struct.pack("<i2d", 1, 3, 4), damaged, multipart(3, [[(0, 0), (1, 1)]]), multipart(3, [[(0, 0), (1, 1)], [(5, 5), (6, 6)]]),
        multipart(5, [square(0, 0, 4)]), struct.pack("<i", 0)))
    (folder / "mixed.dbf").write_bytes(dbf("NAME", 3, b"a", b"b", b"c", b"d", b"e", b"f"))
    (folder / "empty.shp").write_bytes(b"")
    found = features_to_geojson(scan_shapefiles(spark, str(tmp_path / "layers"), records_per_task=2)).collect()
    features = {r.feature_index: json.loads(r.document) for r in found}
    assert {i: f["properties"]["NAME"] for i, f in features.items()} == {0: "a", 2: "c", 3: "d", 4: "e", 5: "f"}
    assert features[0]["geometry"] == {"type": "Point", "coordinates": [3, 4]}
    assert features[2]["geometry"] == {"type": "LineString", "coordinates": [[0, 0], [1, 1]]}
    assert features[3]["geometry"] == {"type": "MultiLineString", "coordinates": [[[0, 0], [1, 1]], [[5, 5], [6, 6]]]}
    assert features[4]["geometry"]["type"] == "Polygon"
    assert features[5]["geometry"] is None
