"""Geometry: even-odd repair and area, planar acreage, Lambert conformal conic inversion."""

import math
from random import Random

import pytest
from pyspark.sql import functions as F

from taxroll.operators import geometry as geo

BOW_TIE = {"type": "Polygon", "parts": [{"kind": "polygon",
                                         "rings": [[[0, 0], [2, 2], [2, 0], [0, 2], [0, 0]]]}]}
WITH_HOLE = {"type": "Polygon", "parts": [{"kind": "polygon", "rings": [
    [[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]], [[2, 2], [4, 2], [4, 4], [2, 4], [2, 2]]]}]}
SQUARE_3D = {"type": "Polygon", "parts": [{"kind": "polygon", "rings": [
    [[0, 0, 5], [1, 0, 5], [1, 1, 5], [0, 1, 5], [0, 0, 5]]]}]}


def test_classify_cases():
    assert geo.classify(BOW_TIE) == ("repaired", 2.0)
    assert geo.classify(WITH_HOLE) == ("valid", 96.0)
    assert geo.classify(SQUARE_3D) == ("valid", 1.0)
    assert geo.classify(None) == ("null", None)
    assert geo.classify({"type": "Polygon", "parts": []}) == ("dropped", None)
    # a ring with two distinct vertices cannot enclose anything
    assert geo.classify({"type": "Polygon", "parts": [{"kind": "polygon", "rings": [
        [[0, 0], [1, 1], [0, 0]]]}]}) == ("dropped", None)


def test_bow_tie_repairs_into_two_triangles():
    status, g = geo.repair(BOW_TIE)
    assert status == "repaired" and g["type"] == "MultiPolygon"
    areas = sorted(abs(geo._signed([tuple(p) for p in part["rings"][0][:-1]]))
                   for part in g["parts"])
    assert areas == [1.0, 1.0]
    assert all(geo.classify({"type": "Polygon", "parts": [p]})[0] == "valid" for p in g["parts"])


def test_hole_kept_by_repair_of_a_crossing_shell():
    # An outer ring that crosses itself plus a hole inside one lobe.
    shell = [[0, 0], [4, 4], [4, 0], [0, 4], [0, 0]]
    hole = [[3, 1.5], [3.5, 2], [3, 2.5], [3, 1.5]]
    g = {"type": "Polygon", "parts": [{"kind": "polygon", "rings": [shell, hole]}]}
    status, area = geo.classify(g)
    assert status == "repaired"
    assert area == pytest.approx(8 - 0.25)
    _, fixed = geo.repair(g)
    assert sum(len(p["rings"]) for p in fixed["parts"]) == 3


def test_even_odd_area_matches_grid_count():
    # Brute force: count grid cell centres covered an odd number of times.
    rings = [[(0, 0), (6, 0), (6, 6), (0, 6)], [(2, 2), (8, 2), (8, 8), (2, 8)]]
    exact = geo.even_odd_area(rings)
    n = 400
    step = 8 / n
    odd = 0
    for i in range(n):
        for j in range(n):
            p = ((i + 0.5) * step, (j + 0.5) * step)
            odd += sum(geo._inside(p, r) for r in rings) % 2
    assert exact == pytest.approx(odd * step * step, rel=1e-3)
    assert exact == pytest.approx(36 + 36 - 2 * 16)


def as_floats(g):
    if isinstance(g, dict):
        return {k: as_floats(v) for k, v in g.items()}
    if isinstance(g, list):
        return [as_floats(v) for v in g]
    return float(g) if isinstance(g, int) else g


def test_spark_area_and_classification(spark):
    rows = [("a", 0, as_floats(BOW_TIE)), ("a", 1, as_floats(WITH_HOLE)), ("a", 2, None),
            ("a", 3, {"type": "Polygon", "parts": []})]
    df = spark.createDataFrame(rows, f"source_file string, feature_index bigint, "
                                     f"geometry {geo.GEOMETRY_TYPE}")
    got = {r.feature_index: (r.status, r.area) for r in geo.classify_features(df).collect()}
    assert got == {0: ("repaired", 2.0), 1: ("valid", 96.0), 2: ("null", None),
                   3: ("dropped", None)}
    areas = df.select("feature_index", geo.outer_minus_holes_area(F.col("geometry")).alias("a"))
    got = {r.feature_index: r.a for r in areas.collect()}
    assert got[1] == pytest.approx(96.0) and got[2] is None and got[3] == 0.0


WKT = ('PROJCS["Test LCC",GEOGCS["GCS_North_American_1983",DATUM["D_North_American_1983",'
       'SPHEROID["GRS_1980",6378137.0,298.257222101]],PRIMEM["Greenwich",0.0],'
       'UNIT["Degree",0.0174532925199433]],PROJECTION["Lambert_Conformal_Conic"],'
       'PARAMETER["False_Easting",1968500.0],PARAMETER["False_Northing",6561666.667],'
       'PARAMETER["Central_Meridian",-98.5],PARAMETER["Standard_Parallel_1",32.13],'
       'PARAMETER["Standard_Parallel_2",33.97],PARAMETER["Latitude_Of_Origin",31.67],'
       'UNIT["Foot_US",0.3048006096012192]]')


def forward_lcc(lon, lat):
    """Snyder's forward formulas, written independently of the Spark inverse."""
    a, invf = 6378137.0, 298.257222101
    f = 1 / invf
    e = math.sqrt(2 * f - f * f)
    r = math.radians
    p1, p2, p0, l0 = r(32.13), r(33.97), r(31.67), r(-98.5)

    def m(p):
        return math.cos(p) / math.sqrt(1 - (e * math.sin(p)) ** 2)

    def t(p):
        return math.tan(math.pi / 4 - p / 2) / ((1 - e * math.sin(p)) / (1 + e * math.sin(p))) \
            ** (e / 2)

    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    rho = a * big_f * t(r(lat)) ** n
    rho0 = a * big_f * t(p0) ** n
    theta = n * (r(lon) - l0)
    unit = 0.3048006096012192
    return (rho * math.sin(theta)) / unit + 1968500.0, (rho0 - rho * math.cos(theta)) / unit \
        + 6561666.667


def test_lcc_inverse_round_trip(spark):
    points = [(-98.5, 31.67), (-96.8, 32.78), (-101.2, 35.1), (-94.0, 29.5)]
    projected = [list(forward_lcc(lon, lat)) for lon, lat in points]
    df = spark.createDataFrame([(WKT, p) for p in projected], "wkt string, v array<double>")
    k = geo.lcc_constants(geo.lcc_parameters(F.col("wkt")))
    out = df.select(k.alias("k"), "v").select(geo.lcc_inverse(F.col("k"))(F.col("v"))
                                              .alias("ll")).collect()
    for (lon, lat), row in zip(points, out):
        assert row.ll[0] == pytest.approx(lon, abs=1e-9)
        assert row.ll[1] == pytest.approx(lat, abs=1e-9)
    # the false origin maps to the central meridian and the latitude of origin
    assert projected[0][0] == pytest.approx(1968500.0, abs=1e-6)
    assert projected[0][1] == pytest.approx(6561666.667, abs=1e-6)


def test_crossings_match_a_check_of_every_pair():
    random = Random(3)
    for _ in range(50):
        rings = [geo._clean_ring([(random.randrange(12), random.randrange(12)) for _ in range(9)]) for _ in range(2)]
        segments, want = geo._segments(rings), set()
        for i, (ri, si, a, b) in enumerate(segments):
            for rj, sj, c, d in segments[i + 1:]:
                for p in geo._intersections((a, b), (c, d)):
                    if not (p in (a, b) and p in (c, d)):
                        want |= {(ri, si, *(round(v, 9) for v in p)), (rj, sj, *(round(v, 9) for v in p))}
        found = geo._crossings(rings)
        assert {(r, s, *(round(v, 9) for v in p)) for (r, s), points in found.items() for p in points} == want
