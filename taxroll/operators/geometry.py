"""Parcel geometry: planar area, validity and repair, reprojection, rounding, GeoJSON.

A geometry is ``struct<type, parts: array<struct<kind, rings: array<array<array<double>>>>>>``
with x, y and an optional z per vertex.

What can be written as Spark expressions is: shoelace areas, Lambert conformal
conic inversion and rounding are nested ``transform``/``aggregate`` calls that
run in the JVM.  Classifying and repairing self-crossing rings needs segment
intersection and even-odd assembly, which has no built-in expression; that
step is a small per-feature Python helper applied with ``mapInArrow``, so Spark
still partitions the features and Arrow moves them in batches.
"""

from __future__ import annotations

import sys

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxroll.session import ship_with_tasks

SQ_FEET_PER_ACRE = 43560.0

GEOMETRY_TYPE = ("struct<type:string,parts:array<struct<kind:string,"
                 "rings:array<array<array<double>>>>>>")


# --- Spark expressions ------------------------------------------------------------

def ring_signed_area(ring: Column) -> Column:
    """Shoelace area of one ring (x, y only), wrapping from the last vertex to the first."""
    n = F.size(ring)
    return F.aggregate(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        F.lit(0.0),
        lambda acc, i: acc + F.when(
            n > 0,
            ring[i][0] * F.element_at(ring, F.pmod(i + 1, n) + 1)[1]
            - F.element_at(ring, F.pmod(i + 1, n) + 1)[0] * ring[i][1]).otherwise(0.0),
    ) / 2.0


def outer_minus_holes_area(geometry: Column) -> Column:
    """Per part |outer ring| minus |other rings|, summed over parts; NULL geometry gives NULL."""
    def part_area(p: Column) -> Column:
        return F.aggregate(
            F.transform(p["rings"], lambda r, i: F.when(i == 0, F.abs(ring_signed_area(r)))
                        .otherwise(-F.abs(ring_signed_area(r)))),
            F.lit(0.0), lambda a, b: a + b)

    return F.when(geometry.isNotNull(),
                  F.aggregate(F.transform(geometry["parts"], part_area), F.lit(0.0),
                              lambda a, b: a + b))


def all_points(geometry: Column) -> Column:
    """Every vertex of every ring of every part, flattened."""
    return F.flatten(F.flatten(F.transform(geometry["parts"], lambda p: p["rings"])))


def bounds(geometry: Column) -> list[Column]:
    """min_x, min_y, max_x, max_y over all vertices (NULL when there is none)."""
    pts = all_points(geometry)
    xs = F.transform(pts, lambda p: p[0])
    ys = F.transform(pts, lambda p: p[1])
    empty = geometry.isNull() | (F.size(pts) == 0)
    return [F.when(~empty, F.array_min(xs)).alias("min_x"),
            F.when(~empty, F.array_min(ys)).alias("min_y"),
            F.when(~empty, F.array_max(xs)).alias("max_x"),
            F.when(~empty, F.array_max(ys)).alias("max_y")]


def map_vertices(geometry: Column, fn) -> Column:
    """Apply ``fn(vertex) -> vertex`` to every vertex, keeping the nesting."""
    return F.when(geometry.isNotNull(), F.struct(
        geometry["type"].alias("type"),
        F.transform(geometry["parts"], lambda p: F.struct(
            p["kind"].alias("kind"),
            F.transform(p["rings"], lambda r: F.transform(r, fn)).alias("rings"))).alias("parts")))


def round_vertices(geometry: Column, decimals: int = 6) -> Column:
    """Round x, y and any z to ``decimals`` places (half up)."""
    return map_vertices(geometry, lambda v: F.transform(v, lambda c: F.round(c, decimals)))


# --- Lambert conformal conic (two standard parallels), after Snyder (1987) ----------

def _wkt_number(wkt: Column, pattern: str) -> Column:
    return F.regexp_extract(wkt, pattern, 1).try_cast("double")


def lcc_parameters(wkt: Column) -> Column:
    """Projection parameters read from an ESRI/OGC WKT string, as a struct.

    ``ok`` is true when the WKT is a two-parallel Lambert conformal conic with
    every parameter present.
    """
    def param(name: str) -> Column:
        return _wkt_number(wkt, r'(?i)PARAMETER\["' + name + r'",\s*([-+0-9.eE]+)\]')

    a = _wkt_number(wkt, r'SPHEROID\["[^"]*",\s*([-+0-9.eE]+)')
    invf = _wkt_number(wkt, r'SPHEROID\["[^"]*",\s*[-+0-9.eE]+,\s*([-+0-9.eE]+)')
    unit = _wkt_number(wkt, r'(?s)^.*UNIT\["[^"]*",\s*([-+0-9.eE]+)')  # the last one: feet or metres
    fields = {
        "a": a, "invf": invf, "unit": unit,
        "fe": param("False_Easting"), "fn": param("False_Northing"),
        "lon0": param("Central_Meridian"), "lat1": param("Standard_Parallel_1"),
        "lat2": param("Standard_Parallel_2"), "lat0": param("Latitude_Of_Origin"),
    }
    is_lcc = wkt.rlike(r'(?i)PROJECTION\["Lambert_Conformal_Conic(_2SP)?"')
    ok = is_lcc
    for v in fields.values():
        ok = ok & v.isNotNull()
    return F.struct(*[v.alias(k) for k, v in fields.items()], ok.alias("ok"))


def lcc_constants(params: Column) -> Column:
    """Per-layer constants of the inverse projection, computed once per row, not per vertex."""
    rad = math.pi / 180.0
    a, invf = params["a"], params["invf"]
    f = F.lit(1.0) / invf
    e2 = f * (F.lit(2.0) - f)
    e = F.sqrt(e2)
    lat1, lat2, lat0 = params["lat1"] * rad, params["lat2"] * rad, params["lat0"] * rad

    def m(phi):
        return F.cos(phi) / F.sqrt(F.lit(1.0) - e2 * F.pow(F.sin(phi), 2))

    def t(phi):
        es = e * F.sin(phi)
        return (F.tan(F.lit(math.pi / 4) - phi / 2)
                / F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), e / 2))

    n = F.when(F.abs(lat1 - lat2) > 1e-12,
               (F.log(m(lat1)) - F.log(m(lat2))) / (F.log(t(lat1)) - F.log(t(lat2)))
               ).otherwise(F.sin(lat1))
    big_f = m(lat1) / (n * F.pow(t(lat1), n))
    e4, e6, e8 = e2 * e2, e2 * e2 * e2, e2 * e2 * e2 * e2
    return F.struct(
        n.alias("n"), (a * big_f).alias("af"), (a * big_f * F.pow(t(lat0), n)).alias("rho0"),
        F.signum(n).alias("sign"), (params["lon0"] * rad).alias("lon0"),
        params["fe"].alias("fe"), params["fn"].alias("fn"), params["unit"].alias("unit"),
        (e2 / 2 + e4 * 5 / 24 + e6 / 12 + e8 * 13 / 360).alias("c2"),
        (e4 * 7 / 48 + e6 * 29 / 240 + e8 * 811 / 11520).alias("c4"),
        (e6 * 7 / 120 + e8 * 81 / 1120).alias("c6"),
        (e8 * 4279 / 161280).alias("c8"))


def lcc_inverse(k: Column):
    """``fn(vertex) -> [lon, lat, *z]`` in degrees, given the constants of :func:`lcc_constants`.

    The latitude uses Snyder's series for the conformal latitude (eq. 3-5),
    which needs no iteration.
    """
    rad = math.pi / 180.0

    def inverse(v: Column) -> Column:
        x = (v[0] - k["fe"]) * k["unit"]
        dy = k["rho0"] - (v[1] - k["fn"]) * k["unit"]
        rho = k["sign"] * F.sqrt(x * x + dy * dy)
        chi = F.lit(math.pi / 2) - 2 * F.atan(F.pow(rho / k["af"], F.lit(1.0) / k["n"]))
        phi = (chi + k["c2"] * F.sin(2 * chi) + k["c4"] * F.sin(4 * chi)
               + k["c6"] * F.sin(6 * chi) + k["c8"] * F.sin(8 * chi))
        theta = F.atan2(k["sign"] * x, k["sign"] * dy)
        return F.concat(F.array((theta / k["n"] + k["lon0"]) / rad, phi / rad), F.slice(v, 3, 1))

    return inverse


# --- Validity and repair (per-feature helper) ---------------------------------------

def _clean_ring(ring: Sequence[Sequence[float]]) -> list[tuple[float, float]]:
    """x, y vertices without consecutive repeats, not closed."""
    out: list[tuple[float, float]] = []
    for v in ring or []:
        if v is None or len(v) < 2 or v[0] is None or v[1] is None:
            continue
        p = (float(v[0]), float(v[1]))
        if not out or out[-1] != p:
            out.append(p)
    if len(out) > 1 and out[0] == out[-1]:
        out.pop()
    return out


def _orient(a, b, c) -> float:
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _on_segment(a, b, p) -> bool:
    return (min(a[0], b[0]) <= p[0] <= max(a[0], b[0])
            and min(a[1], b[1]) <= p[1] <= max(a[1], b[1]))


def _intersections(s, t) -> list[tuple[float, float]]:
    """Points where closed segments ``s`` and ``t`` meet (endpoints of overlaps for collinear)."""
    (a, b), (c, d) = s, t
    o1, o2, o3, o4 = _orient(a, b, c), _orient(a, b, d), _orient(c, d, a), _orient(c, d, b)
    if o1 == 0 and o2 == 0:
        pts = [p for p in (a, b) if _on_segment(c, d, p)] + \
              [p for p in (c, d) if _on_segment(a, b, p)]
        return list(dict.fromkeys(pts))
    if (o1 > 0) != (o2 > 0) and o1 != 0 and o2 != 0 and (o3 > 0) != (o4 > 0) and o3 != 0 \
            and o4 != 0:
        u = o3 / (o3 - o4)
        return [(a[0] + u * (b[0] - a[0]), a[1] + u * (b[1] - a[1]))]
    pts = []
    if o1 == 0 and _on_segment(a, b, c):
        pts.append(c)
    if o2 == 0 and _on_segment(a, b, d):
        pts.append(d)
    if o3 == 0 and _on_segment(c, d, a):
        pts.append(a)
    if o4 == 0 and _on_segment(c, d, b):
        pts.append(b)
    return list(dict.fromkeys(pts))


def _segments(rings: list[list[tuple[float, float]]]):
    segs = []
    for r, ring in enumerate(rings):
        n = len(ring)
        if n < 2:
            continue
        for i in range(n if n > 2 else 1):
            segs.append((r, i, ring[i], ring[(i + 1) % n]))
    return segs


def _crossings(rings) -> dict[tuple[int, int], list[tuple[float, float]]]:
    """Intersection points per (ring, segment) other than vertices shared by both segments."""
    found: dict[tuple[int, int], list[tuple[float, float]]] = {}
    open_segs: list[tuple] = []  # those that may still reach the next segment, going from left to right
    for seg in sorted(_segments(rings), key=lambda s: min(s[2][0], s[3][0])):
        ri, si, a, b = seg
        left, low, high = min(a[0], b[0]), min(a[1], b[1]), max(a[1], b[1])
        open_segs = [s for s in open_segs if max(s[2][0], s[3][0]) >= left]
        for rj, sj, c, d in open_segs:
            if high < min(c[1], d[1]) or max(c[1], d[1]) < low:
                continue
            for p in _intersections((a, b), (c, d)):
                if p in (a, b) and p in (c, d):
                    continue
                found.setdefault((ri, si), []).append(p)
                found.setdefault((rj, sj), []).append(p)
        open_segs.append(seg)
    return found


def even_odd_area(rings: list[list[tuple[float, float]]], crossings=None) -> float:
    """Area covered an odd number of times by the rings (exact slab decomposition).

    Between consecutive vertex or crossing heights no two edges cross, so the
    odd-covered width is linear in y and the midpoint rule is exact per slab.
    ``crossings`` are those of the rings, if known; further heights do no harm.
    """
    segs = [(a, b) if a[1] < b[1] else (b, a) for _, _, a, b in _segments(rings) if a[1] != b[1]]
    segs.sort(key=lambda s: s[0][1], reverse=True)
    ys = {p[1] for ring in rings for p in ring}
    for pts in (_crossings(rings) if crossings is None else crossings).values():
        ys.update(p[1] for p in pts)
    ys = sorted(ys)
    area, active = 0.0, []
    for y0, y1 in zip(ys, ys[1:]):
        ym = (y0 + y1) / 2
        while segs and segs[-1][0][1] < ym:
            active.append(segs.pop())
        active = [s for s in active if s[1][1] > ym]
        xs = sorted(a[0] + (ym - a[1]) * (b[0] - a[0]) / (b[1] - a[1]) for a, b in active)
        area += sum(xs[k + 1] - xs[k] for k in range(0, len(xs) - 1, 2)) * (y1 - y0)
    return area


def classify(geometry) -> tuple[str, float | None]:
    """('null'|'dropped'|'repaired'|'valid', even-odd area or None)."""
    if geometry is None:
        return "null", None
    parts = geometry.get("parts") or []
    if parts and parts[0]["kind"] in ("point", "line"):
        return "valid", 0.0
    cleaned = [[_clean_ring(r) for r in (p.get("rings") or [])] for p in parts]
    if not parts or not any(len(set(r)) >= 3 for rings in cleaned for r in rings):
        return "dropped", None
    crossed = False
    area = 0.0
    for rings in cleaned:
        rings = [r for r in rings if len(r) >= 2]
        crossings = _crossings(rings)
        crossed = crossed or bool(crossings)
        area += even_odd_area([r for r in rings if len(set(r)) >= 3], crossings)
    return ("repaired" if crossed else "valid"), area


def _split_loops(ring, cuts) -> list[list[tuple[float, float]]]:
    """Insert crossing points into a ring and split it into simple loops at repeated points."""
    seq = []
    n = len(ring)
    for i in range(n):
        a, b = ring[i], ring[(i + 1) % n]
        seq.append(a)
        extra = sorted(set(cuts.get(i, [])) - {a, b},
                       key=lambda p: (p[0] - a[0]) ** 2 + (p[1] - a[1]) ** 2)
        seq.extend(extra)
    loops, stack = [], []
    for p in seq + [seq[0]]:
        if p in stack:
            k = stack.index(p)
            loop = stack[k:]
            if len(set(loop)) >= 3:
                loops.append(loop)
            stack = stack[:k + 1]
        else:
            stack.append(p)
    if len(set(stack)) >= 3:
        loops.append(stack)
    return loops


def _signed(loop) -> float:
    return sum(loop[i][0] * loop[(i + 1) % len(loop)][1] - loop[(i + 1) % len(loop)][0]
               * loop[i][1] for i in range(len(loop))) / 2


def _inside(point, loop) -> bool:
    x, y = point
    hit = False
    n = len(loop)
    for i in range(n):
        (x1, y1), (x2, y2) = loop[i], loop[(i + 1) % n]
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            hit = not hit
    return hit


def _interior_point(loop):
    """A point just inside a simple loop, beside the middle of its longest edge."""
    n = len(loop)
    i = max(range(n), key=lambda k: (loop[(k + 1) % n][0] - loop[k][0]) ** 2
            + (loop[(k + 1) % n][1] - loop[k][1]) ** 2)
    (x1, y1), (x2, y2) = loop[i], loop[(i + 1) % n]
    length = math.hypot(x2 - x1, y2 - y1) or 1.0
    side = 1.0 if _signed(loop) > 0 else -1.0
    eps = length * 1e-6
    return ((x1 + x2) / 2 - side * (y2 - y1) / length * eps,
            (y1 + y2) / 2 + side * (x2 - x1) / length * eps)


def repair_part(rings) -> list[list[list[tuple[float, float]]]]:
    """Rebuild one part by the even-odd rule: a list of polygons (outer ring, then holes)."""
    rings = [r for r in (_clean_ring(r) for r in rings) if len(set(r)) >= 3]
    cuts: dict[int, dict[int, list]] = {}
    for (r, s), pts in _crossings(rings).items():
        cuts.setdefault(r, {}).setdefault(s, []).extend(pts)
    loops = [loop for r, ring in enumerate(rings) for loop in _split_loops(ring, cuts.get(r, {}))]
    depth = [sum(1 for j, other in enumerate(loops) if j != i and _inside(_interior_point(lp),
                                                                          other))
             for i, lp in enumerate(loops)]
    polygons = []
    for i, lp in enumerate(loops):
        if depth[i] % 2 == 0:
            shell = lp if _signed(lp) > 0 else lp[::-1]
            polygons.append((i, [shell]))
    for i, lp in enumerate(loops):
        if depth[i] % 2 == 1:
            p = _interior_point(lp)
            owners = [(abs(_signed(loops[k])), k, rings_) for k, rings_ in polygons
                      if _inside(p, loops[k])]
            if owners:
                hole = lp if _signed(lp) < 0 else lp[::-1]
                min(owners)[2].append(hole)
    return [[ring + [ring[0]] for ring in poly] for _, poly in polygons]


def repair(geometry):
    """The geometry rebuilt by the even-odd rule (z dropped where rings were rebuilt)."""
    status, _ = classify(geometry)
    if status in ("null", "dropped"):
        return status, None
    if status == "valid":
        return status, geometry
    parts = []
    for p in geometry["parts"]:
        for poly in repair_part(p.get("rings") or []):
            parts.append({"kind": "polygon",
                          "rings": [[[x, y] for x, y in ring] for ring in poly]})
    kind = "MultiPolygon" if len(parts) > 1 else "Polygon"
    return status, {"type": kind, "parts": parts}


def _geometry_arrow_type() -> pa.DataType:
    coords = pa.list_(pa.list_(pa.list_(pa.float64())))
    part = pa.struct([("kind", pa.string()), ("rings", coords)])
    return pa.struct([("type", pa.string()), ("parts", pa.list_(part))])


def classify_features(df: DataFrame, keys: Sequence[str] = ("source_file", "feature_index"),
                      geometry: str = "geometry") -> DataFrame:
    """``keys`` plus ``status`` and even-odd ``area`` for every feature (Arrow batches)."""
    keys = list(keys)
    key_fields = [df.schema[k] for k in keys]
    out_schema = pa.schema([(f.name, pa.string() if f.dataType.simpleString() == "string"
                             else pa.int64()) for f in key_fields]
                           + [("status", pa.string()), ("area", pa.float64())])
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            out = []
            for r in rows:
                status, area = classify(r[geometry])
                out.append({**{k: r[k] for k in keys}, "status": status, "area": area})
            yield pa.RecordBatch.from_pylist(out, schema=out_schema)

    return df.select(*keys, geometry).mapInArrow(run, f"{ddl}, status string, area double")


def repair_features(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Every column plus ``status``, with ``geometry`` replaced by its even-odd repair."""
    in_schema = df.schema
    cols = [f.name for f in in_schema]
    arrow_geom = _geometry_arrow_type()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            statuses, geoms = [], []
            for r in rows:
                status, g = repair(r[geometry])
                statuses.append(status)
                geoms.append(g)
            arrays = [batch.column(c) if c != geometry else pa.array(geoms, type=arrow_geom)
                      for c in cols]
            arrays.append(pa.array(statuses, type=pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, names=cols + ["status"])

    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" if f.name != geometry
                    else f"`{f.name}` {GEOMETRY_TYPE}" for f in in_schema)
    return df.mapInArrow(run, f"{ddl}, status string")


ship_with_tasks(sys.modules[__name__])
