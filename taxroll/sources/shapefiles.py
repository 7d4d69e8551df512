"""Shapefile layers as a feature table, decoded by the executors.

Discovery lists ``.shp`` files and their sidecars (``.shx``, ``.dbf``, ``.prj``,
``.cpg``, in either letter case) with ``binaryFile`` and no file content.  Each
layer's index (``.shx``, 8 bytes per record) tells where its records lie; without
one, the records' own headers do.  The index is cut into ranges of
``records_per_task`` records, which are spread over tasks, and each task seeks
straight to its records in ``.shp`` and in ``.dbf`` (fixed-width rows).  A large
layer is therefore decoded by many tasks, never by one.

Rows: ``source_file`` (layer path relative to the root), ``folder_name`` (top
folder), ``shapefile_name``, ``crs_wkt`` (NULL without ``.prj``),
``feature_index``, ``geometry`` (parts of rings; a point or a line is a part with
one ring) and ``properties`` (attribute name and JSON-encoded value).  Text attributes are decoded with the
layer's ``.cpg`` encoding when given, else UTF-8, else Latin-1.  Empty and
unreadable layers yield no rows; a damaged record costs only itself.
"""

from __future__ import annotations

import json
import logging
import math
import re
import struct
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxroll.operators.geometry import GEOMETRY_TYPE
from taxroll.session import ship_with_tasks
from taxroll.sources.gis_layers import shape

log = logging.getLogger(__name__)

SIDECARS = ("shp", "shx", "dbf", "prj", "cpg")
POLYGON_TYPES = {5, 15, 25}
FEATURE_SCHEMA = (f"source_file string, folder_name string, shapefile_name string, "
                  f"crs_wkt string, feature_index bigint, geometry {GEOMETRY_TYPE}, "
                  f"properties array<struct<key:string,value:string>>")


def _open(path: str):
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        return pafs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


def _read(path: str, offset: int = 0, size: int | None = None) -> bytes:
    fs, inner = _open(path)
    with fs.open_input_file(inner) as f:
        f.seek(offset)
        return f.read() if size is None else f.read(size)


def list_layers(spark: SparkSession, root: str) -> DataFrame:
    """One row per layer: its stem path and a map from sidecar extension to file path."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root).select("path"))
    ext = F.lower(F.regexp_extract("path", r"\.([A-Za-z]+)$", 1))
    stem = F.regexp_replace("path", r"\.[A-Za-z]+$", "")
    grouped = (files.select(stem.alias("stem"), ext.alias("ext"), "path")
               .where(F.col("ext").isin(*SIDECARS))
               .groupBy("stem").agg(F.map_from_entries(F.collect_list(F.struct("ext", "path")))
                                    .alias("files")))
    return grouped.where(F.col("files")["shp"].isNotNull())


def _dbf_header(data: bytes):
    n_records, header_len, record_len = struct.unpack("<IHH", data[4:12])
    fields, pos = [], 32
    while pos + 32 <= len(data) and data[pos] != 0x0D:
        raw = data[pos:pos + 32]
        name = raw[:11].split(b"\x00", 1)[0].decode("ascii", errors="replace").strip()
        fields.append((name, chr(raw[11]), raw[16], raw[17]))
        pos += 32
    return n_records, header_len, record_len, fields


def _decode_text(raw: bytes, encodings: list[str]) -> str:
    for enc in encodings:
        try:
            return raw.decode(enc)
        except (UnicodeDecodeError, LookupError):
            continue
    return raw.decode("latin-1")


def _dbf_value(raw: bytes, kind: str, encodings: list[str]) -> str:
    """One attribute as JSON text."""
    if kind in "NF":
        text = raw.decode("ascii", errors="replace").strip()
        if not text or set(text) <= {"*"}:
            return "null"
        try:
            v = float(text)
        except ValueError:
            return "null"
        if math.isnan(v) or math.isinf(v):
            return "NaN"
        return json.dumps(int(v)) if re.fullmatch(r"[-+]?\d+", text) else json.dumps(v)
    if kind == "L":
        t = raw.decode("ascii", errors="replace").strip().upper()
        return "true" if t in ("T", "Y") else "false" if t in ("F", "N") else "null"
    text = _decode_text(raw, encodings).rstrip(" \x00")
    return json.dumps(text, ensure_ascii=False)


def _signed_area(ring) -> float:
    return sum(ring[i][0] * ring[(i + 1) % len(ring)][1] - ring[(i + 1) % len(ring)][0]
               * ring[i][1] for i in range(len(ring))) / 2


def _geometry(content: bytes):
    """Decode a record into parts of rings; z is kept for polygons, whose outer rings are clockwise."""
    shape_type = struct.unpack("<i", content[:4])[0]
    if shape_type == 0:
        return None
    if shape_type not in POLYGON_TYPES:
        kind, lines = shape(content)
        name = "Point" if kind == "point" else "LineString" if len(lines) == 1 else "MultiLineString"
        return {"type": name, "parts": [{"kind": kind, "rings": [line]} for line in lines]}
    n_parts, n_points = struct.unpack("<ii", content[36:44])
    starts = list(struct.unpack(f"<{n_parts}i", content[44:44 + 4 * n_parts]))
    at = 44 + 4 * n_parts
    xy = struct.unpack(f"<{2 * n_points}d", content[at:at + 16 * n_points])
    at += 16 * n_points
    zs = None
    if shape_type == 15 and len(content) >= at + 16 + 8 * n_points:
        zs = struct.unpack(f"<{n_points}d", content[at + 16:at + 16 + 8 * n_points])
    rings = []
    for k, s in enumerate(starts):
        e = starts[k + 1] if k + 1 < n_parts else n_points
        ring = [[xy[2 * i], xy[2 * i + 1]] + ([zs[i]] if zs else []) for i in range(s, e)]
        rings.append(ring)
    parts = []
    for ring in rings:
        if parts and _signed_area([p[:2] for p in ring]) > 0:
            parts[-1]["rings"].append(ring)  # counter-clockwise: a hole of the last outer ring
        else:
            parts.append({"kind": "polygon", "rings": [ring]})
    return {"type": "MultiPolygon" if len(parts) > 1 else "Polygon", "parts": parts}


def _record_index(path: str) -> bytes:
    """An index in the ``.shx`` form, from the headers of the records themselves."""
    filesystem, inner = _open(path)
    index, at = [], 100
    with filesystem.open_input_file(inner) as f:
        end = f.size()
        while at + 8 <= end:
            _, length = struct.unpack(">ii", f.read_at(8, at))
            if length < 0:
                break
            index.append(struct.pack(">ii", at // 2, length))
            at += 8 + 2 * length
    return b"".join(index)


def _layer_ranges(frames: Iterator[pd.DataFrame], records_per_task: int
                  ) -> Iterator[pd.DataFrame]:
    for frame in frames:
        out = []
        for stem, files in zip(frame["stem"], frame["files"]):
            files = dict(files)
            try:
                index = _read(files["shx"], 100) if files.get("shx") else _record_index(files["shp"])
                wkt = _read(files["prj"]).decode("utf-8", errors="replace").strip() \
                    if files.get("prj") else None
                enc = _read(files["cpg"]).decode("ascii").strip() if files.get("cpg") else None
            except OSError as exc:
                log.warning("layer %s skipped: %s", stem, exc)
                continue
            for start in range(0, len(index) // 8, records_per_task):
                out.append((stem, json.dumps(files), wkt, enc, start,
                            index[8 * start:8 * (start + records_per_task)]))
        yield pd.DataFrame(out, columns=["stem", "files", "crs_wkt", "encoding", "start", "index"])


def _decode_ranges(frames: Iterator[pd.DataFrame], root: str) -> Iterator[pd.DataFrame]:
    base = re.sub(r"^file:/+", "/", root).rstrip("/")
    for frame in frames:
        rows = []
        for stem, files_json, wkt, enc, start, index in frame.itertuples(index=False):
            files = json.loads(files_json)
            encodings = [e for e in (enc, "utf-8", "latin-1") if e]
            rel = re.sub(r"^file:/+", "/", files["shp"])
            rel = rel[len(base) + 1:] if rel.startswith(base + "/") else rel
            folder = rel.split("/", 1)[0]
            name = rel.rsplit("/", 1)[-1].rsplit(".", 1)[0]
            try:
                shp_fs, shp_path = _open(files["shp"])
                shp = shp_fs.open_input_file(shp_path)
                dbf = None
                if files.get("dbf"):
                    dbf_fs, dbf_path = _open(files["dbf"])
                    dbf = dbf_fs.open_input_file(dbf_path)
                    n_dbf, header_len, record_len, fields = _dbf_header(dbf.read_at(65536, 0))
                for i, (offset, length) in enumerate(struct.iter_unpack(">ii", index[:len(index) // 8 * 8])):
                    try:
                        geometry = _geometry(shp.read_at(2 * length, 2 * offset + 8))
                    except (OSError, KeyError, ValueError, struct.error) as exc:
                        log.warning("record %s of %s skipped: %s", start + i, stem, exc)
                        continue
                    props = []
                    if dbf is not None and start + i < n_dbf:
                        rec = dbf.read_at(record_len, header_len + (start + i) * record_len)
                        pos = 1
                        for fname, kind, width, _ in fields:
                            props.append({"key": fname, "value": _dbf_value(
                                rec[pos:pos + width], kind, encodings)})
                            pos += width
                    rows.append((rel, folder, name, wkt, start + i, geometry, props))
                shp.close()
                if dbf is not None:
                    dbf.close()
            except (OSError, ValueError, struct.error) as exc:
                log.warning("records of %s from %s skipped: %s", stem, start, exc)
        yield pd.DataFrame(rows, columns=["source_file", "folder_name", "shapefile_name",
                                          "crs_wkt", "feature_index", "geometry", "properties"])


def scan_shapefiles(spark: SparkSession, root: str, records_per_task: int = 20000
                    ) -> DataFrame:
    """Every feature of every shapefile layer under ``root``."""
    layers = list_layers(spark, root)
    ranges = layers.select("stem", F.col("files").cast("map<string,string>")).mapInPandas(
        lambda it: _layer_ranges(it, records_per_task),
        "stem string, files string, crs_wkt string, encoding string, start bigint, index binary")
    spread = ranges.repartition(F.col("stem"), F.col("start"))
    return spread.mapInPandas(lambda it: _decode_ranges(it, root), FEATURE_SCHEMA)


ship_with_tasks(sys.modules[__name__])
