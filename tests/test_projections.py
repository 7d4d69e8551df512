"""Inverse projections against forward formulas written on their own."""

import math

import pytest
from pyspark.sql import functions as F

from taxroll.operators.projections import in_degrees

DATUM = 'GEOGCS["G",DATUM["D",SPHEROID["GRS_1980",6378137.0,298.257222101]],PRIMEM["P",0.0],UNIT["Degree",0.0174532925199433]]'
F_ = 1 / 298.257222101
E = math.sqrt(F_ * (2 - F_))
POINTS = [(-99.0, 0.0), (-97.1, 32.7), (-87.0, 33.5), (-111.0, 48.9), (-99.0, -41.3), (-98.2, 71.0)]


def integral(fn, end, steps=4000):
    """Simpson's rule from 0 to ``end``."""
    h = end / steps
    return h / 3 * sum(fn(i * h) * (1 if i in (0, steps) else 4 if i % 2 else 2) for i in range(steps + 1))


def transverse(lon, lat, lon0, k0, lat0=0.0):
    """Along the meridian by its arc length; elsewhere from the complex isometric latitude by Newton steps."""
    def arc(phi):
        return (1 - E * E) / (1 - (E * complex(math.sin(phi.real) * math.cosh(phi.imag), math.cos(phi.real)
                                               * math.sinh(phi.imag))) ** 2) ** 1.5

    import cmath
    phi = math.radians(lat)
    w = complex(math.asinh(math.tan(phi)) - E * math.atanh(E * math.sin(phi)), math.radians(lon - lon0))
    z = complex(phi, 0)
    for _ in range(50):
        gap = cmath.atanh(cmath.sin(z)) - E * cmath.atanh(E * cmath.sin(z)) - w
        z -= gap * cmath.cos(z) * (1 - (E * cmath.sin(z)) ** 2) / (1 - E * E)
    grid = 6378137.0 * k0 * integral(lambda t: arc(t * z) * z, 1.0)
    return grid.imag, grid.real - (transverse(lon0, lat0, lon0, k0)[1] if lat0 else 0.0)


def mercator(lon, lat, lon0):
    phi = math.radians(lat)
    return 6378137.0 * math.radians(lon - lon0), 6378137.0 * (math.asinh(math.tan(phi)) - E * math.atanh(E * math.sin(phi)))


@pytest.mark.parametrize("wkt, forward, unit, east, north", [
    ('PROJECTION["Transverse_Mercator"],PARAMETER["False_Easting",500000.0],PARAMETER["Central_Meridian",-99.0],'
     'PARAMETER["Scale_Factor",0.9996],UNIT["Meter",1.0]]', lambda p: transverse(*p, -99, 0.9996), 1.0, 500000.0, 0.0),
    ('PROJECTION["Transverse_Mercator"],PARAMETER["False_Easting",1000.0],PARAMETER["False_Northing",-5.5],'
     'PARAMETER["Central_Meridian",-98.0],PARAMETER["Latitude_Of_Origin",31.0],UNIT["Foot_US",0.3048006096012192]]',
     lambda p: transverse(*p, -98, 1.0, 31.0), 0.3048006096012192, 1000.0, -5.5),
    ('PROJECTION["Mercator"],PARAMETER["Central_Meridian",-98.5],PARAMETER["Standard_Parallel_1",0.0],'
     'UNIT["Foot_US",0.3048006096012192]]', lambda p: mercator(*p, -98.5), 0.3048006096012192, 0.0, 0.0)])
def test_round_trips(spark, wkt, forward, unit, east, north):
    ring = [[x / unit + east, y / unit + north, 7.0] for x, y in map(forward, POINTS)]
    row = ("p", [("polygon", [ring])]), f'PROJCS["made up",{DATUM},{wkt}'
    df = spark.createDataFrame([row], "g struct<type:string,parts:array<struct<kind:string,rings:array<array<array<double>>>>>>, w string")
    degrees, status = in_degrees(F.col("g"), F.col("w"))
    got, how = df.select(degrees.alias("g"), status.alias("s")).first()
    assert how == "converted"
    for (lon, lat), vertex in zip(POINTS, got["parts"][0]["rings"][0]):
        assert vertex == [pytest.approx(lon, abs=1e-8), pytest.approx(lat, abs=1e-8), 7.0]


def test_other_layers_keep_their_coordinates(spark):
    g = ("p", [("polygon", [[[1.0, 2.0]]])])
    rows = [(g, None), (g, 'PROJCS["x",PROJECTION["Krovak"],UNIT["Meter",1.0]]'), (g, ""), (None, None)]
    df = spark.createDataFrame(rows, "g struct<type:string,parts:array<struct<kind:string,rings:array<array<array<double>>>>>>, w string")
    degrees, status = in_degrees(F.col("g"), F.col("w"))
    found = df.select(degrees.alias("g"), status.alias("s")).collect()
    assert [r.s for r in found] == ["missing", "unsupported", "unsupported", "missing"]
    assert all(r.g is None or r.g["parts"][0]["rings"] == [[[1.0, 2.0]]] for r in found)
