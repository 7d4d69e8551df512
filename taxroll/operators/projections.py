"""Layer coordinates to longitude and latitude, by the projection that each layer's WKT names.

Lambert conformal conic, transverse Mercator and Mercator are inverted in any linear unit, without
datum shift.  A layer's constants are computed once per row; its vertices go through nested
``transform`` calls in the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxroll.operators import geometry as geo

RAD = math.pi / 180.0
#: Coefficients of n, n^2, ... for each multiple of the angle: from the grid to the conformal
#: sphere, and back for the latitude of origin (Krueger 1912; n is the third flattening).
TO_SPHERE = ((1 / 2, -2 / 3, 37 / 96, -1 / 360, -81 / 512), (0, 1 / 48, 1 / 15, -437 / 1440, 46 / 105),
             (0, 0, 17 / 480, -37 / 840, -209 / 4480), (0, 0, 0, 4397 / 161280, -11 / 504))
TO_GRID = ((1 / 2, -2 / 3, 5 / 16, 41 / 180), (0, 13 / 48, -3 / 5, 557 / 1440), (0, 0, 61 / 240, -103 / 140),
           (0, 0, 0, 49561 / 161280))


def once(value: Column, fn) -> Column:
    """``fn(value)`` with ``value`` computed once, however often ``fn`` names it."""
    return F.transform(F.array(value), fn)[0]


def projection_name(wkt: Column) -> Column:
    """The projection of a WKT as lower-case words joined by ``_``; NULL without one."""
    name = F.regexp_extract(wkt, r'(?i)PROJECTION\s*\[\s*"([^"]+)"', 1)
    return F.when(name != "", F.lower(F.regexp_replace(name, r"[^A-Za-z0-9]+", "_")))


def _series(n: Column, rows) -> list[Column]:
    def polynomial(coefficients):
        total = F.lit(0.0)
        for c in reversed(coefficients):
            total = (total + c) * n
        return total

    return [polynomial(r) for r in rows]


def constants(wkt: Column, params: Column) -> Column:
    """What the inverses of both Mercator projections need; ``params`` as for the conic."""
    def param(name: str, default: float) -> Column:
        return F.coalesce(geo._wkt_number(wkt, rf'(?i)PARAMETER\s*\[\s*"{name}"\s*,\s*([-+0-9.eE]+)'), F.lit(default))

    f = F.when(params["invf"] > 0, 1 / params["invf"]).otherwise(0.0)  # 0 stands for a sphere
    read = F.struct(
        (f * (2 - f)).alias("e2"), (f / (2 - f)).alias("n"), (param("Latitude_Of_Origin", 0.0) * RAD).alias("lat0"),
        (param("Standard_Parallel_1", 0.0) * RAD).alias("true_scale"), param("Scale_Factor", 1.0).alias("k0"),
        (param("Central_Meridian", 0.0) * RAD).alias("lon0"), param("False_Easting", 0.0).alias("fe"),
        param("False_Northing", 0.0).alias("fn"))

    def derived(r: Column) -> Column:
        e2, n, e = r["e2"], r["n"], F.sqrt(r["e2"])
        conformal = F.atan(F.sinh(F.asinh(F.tan(r["lat0"])) - e * F.atanh(e * F.sin(r["lat0"]))))
        start = once(conformal, lambda c: sum((alpha * F.sin(2 * i * c) for i, alpha in
                                               enumerate(_series(n, TO_GRID), 1)), c))
        return F.struct(
            params["a"].alias("a"), params["unit"].alias("unit"), r["lon0"].alias("lon0"), r["fe"].alias("fe"),
            r["fn"].alias("fn"),
            (r["k0"] * F.cos(r["true_scale"]) / F.sqrt(1 - e2 * F.pow(F.sin(r["true_scale"]), 2))).alias("k0"),
            (params["a"] / (1 + n) * (1 + F.pow(n, 2) / 4 + F.pow(n, 4) / 64)).alias("radius"), start.alias("start"),
            F.array(*_series(n, TO_SPHERE)).alias("beta"),
            # Conformal to geographic latitude (Snyder 1987, eq. 3-5).
            F.array(e2 / 2 + F.pow(e2, 2) * 5 / 24 + F.pow(e2, 3) / 12 + F.pow(e2, 4) * 13 / 360,
                    F.pow(e2, 2) * 7 / 48 + F.pow(e2, 3) * 29 / 240 + F.pow(e2, 4) * 811 / 11520,
                    F.pow(e2, 3) * 7 / 120 + F.pow(e2, 4) * 81 / 1120,
                    F.pow(e2, 4) * 4279 / 161280).alias("latitude"))

    return once(read, derived)


def _degrees(k: Column, longitude: Column, conformal: Column, vertex: Column) -> Column:
    latitude = once(conformal, lambda c: sum((k["latitude"][i] * F.sin(2 * (i + 1) * c) for i in range(4)), c))
    return F.concat(F.array((longitude + k["lon0"]) / RAD, latitude / RAD), F.slice(vertex, 3, 1))


def mercator_inverse(k: Column):
    """``fn(vertex) -> [lon, lat, *z]`` in degrees."""
    def inverse(v: Column) -> Column:
        scale = k["a"] * k["k0"]
        y = (v[1] - k["fn"]) * k["unit"] / scale
        return _degrees(k, (v[0] - k["fe"]) * k["unit"] / scale, F.atan(F.sinh(y)), v)

    return inverse


def transverse_mercator_inverse(k: Column):
    """``fn(vertex) -> [lon, lat, *z]`` in degrees, exact far beyond the usual zone of six degrees."""
    def inverse(v: Column) -> Column:
        scale = k["radius"] * k["k0"]
        grid = F.array((v[1] - k["fn"]) * k["unit"] / scale + k["start"], (v[0] - k["fe"]) * k["unit"] / scale)

        def on_sphere(g: Column) -> Column:
            up, right = g[0], g[1]
            for i in range(4):
                up = up - k["beta"][i] * F.sin(2 * (i + 1) * g[0]) * F.cosh(2 * (i + 1) * g[1])
                right = right - k["beta"][i] * F.cos(2 * (i + 1) * g[0]) * F.sinh(2 * (i + 1) * g[1])
            return F.array(up, right)

        return once(once(grid, on_sphere), lambda s: _degrees(
            k, F.atan2(F.sinh(s[1]), F.cos(s[0])), F.asin(F.sin(s[0]) / F.cosh(s[1])), v))

    return inverse


def in_degrees(geometry: Column, wkt: Column) -> tuple[Column, Column]:
    """A geometry in longitude and latitude, and how it got there.

    ``converted``; ``missing`` without a WKT and ``unsupported`` for a projection that is none of the
    three or lacks a parameter, both with the coordinates as they were.
    """
    name, params = projection_name(wkt), geo.lcc_parameters(wkt)
    known = params["a"].isNotNull() & params["unit"].isNotNull()
    ways = ((params["ok"], lambda p: geo.lcc_constants(p), geo.lcc_inverse),
            ((name == "transverse_mercator") & known, lambda p: constants(wkt, p), transverse_mercator_inverse),
            (name.isin("mercator", "mercator_1sp", "mercator_2sp") & known, lambda p: constants(wkt, p), mercator_inverse))

    def inverted(derive, inverse) -> Column:
        return once(once(params, derive), lambda k: geo.map_vertices(geometry, inverse(k)))

    degrees, converted = F.when(F.lit(False), geometry), F.lit(False)
    for applies, derive, inverse in ways:
        degrees = degrees.when(applies, inverted(derive, inverse))
        converted = converted | F.coalesce(applies, F.lit(False))
    status = F.when(wkt.isNull(), "missing").when(converted, "converted").otherwise("unsupported")
    return degrees.otherwise(geometry), status
