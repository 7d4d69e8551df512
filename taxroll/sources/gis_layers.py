"""Shapefile layers kept in a table: one row per file, with its ``path`` and binary ``content``.

A layer is a ``.shp`` file and the ``.dbf`` file of the same stem, extensions in either letter case.
Records are found by their own lengths, so no index file is needed, and a damaged record
costs only itself.  A layer is decoded where its row lies.
"""

from __future__ import annotations

import json
import struct
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxroll.session import ship_with_tasks

# Shape types of the format: plain, with z and m values, with m values.
GEOMETRY_TYPES = {1: "point", 11: "point", 21: "point", 3: "line", 13: "line", 23: "line",
                  5: "polygon", 15: "polygon", 25: "polygon"}
SHAPEFILE_CODE = 9994
FEATURES = ("source_file string, feature_index bigint, geometry_type string, "
            "parts array<array<array<double>>>, attributes string")
ROWS_PER_BATCH = 5_000


def shape(content: bytes) -> tuple[str | None, list | None]:
    """Geometry type and parts (lists of x, y) of a record; a null shape has neither.

    Raises an error when the record holds fewer points than it claims.
    """
    code, = struct.unpack_from("<i", content)
    if code == 0:
        return None, None
    kind = GEOMETRY_TYPES[code]
    if kind == "point":
        return kind, [[list(struct.unpack_from("<2d", content, 4))]]
    n_parts, n_points = struct.unpack_from("<2I", content, 36)
    starts = np.frombuffer(content, "<i4", n_parts, 44)
    points = np.frombuffer(content, "<f8", 2 * n_points, 44 + 4 * n_parts).reshape(-1, 2)
    return kind, [part.tolist() for part in np.split(points, starts[1:])] if n_parts else []


def shapes(layer: bytes) -> Iterator[tuple[int, str | None, list | None]]:
    """Position, geometry type and parts of every readable record."""
    if not layer or len(layer) < 100 or struct.unpack_from(">i", layer)[0] != SHAPEFILE_CODE:
        return
    at, position = 100, 0
    while at + 8 <= len(layer):
        size = 2 * struct.unpack_from(">i", layer, at + 4)[0]
        if size < 0:
            return
        try:
            yield position, *shape(layer[at + 8:at + 8 + size])
        except (struct.error, ValueError, KeyError):
            pass  # a damaged record; the next one starts at its own place
        at, position = at + 8 + size, position + 1


def attribute_rows(table: bytes | None) -> list[str]:
    """Each record of a ``.dbf`` file as a JSON object of trimmed texts, blank ones null."""
    if not table or len(table) < 32:
        return []
    n_records, header_size, record_size = struct.unpack_from("<IHH", table, 4)
    fields, at = [], 1
    for start in range(32, header_size - 31, 32):
        if table[start] == 0x0D:
            break
        name, width = table[start:start + 11].split(b"\0")[0].decode("latin-1").strip(), table[start + 16]
        fields.append((name, at, at + width))
        at += width
    body = table[header_size:header_size + n_records * record_size]
    try:
        body.decode("utf-8")
        encoding = "utf-8"
    except UnicodeDecodeError:
        encoding = "latin-1"
    rows = (body[i:i + record_size] for i in range(0, len(body), record_size or 1))
    return [json.dumps({name: row[a:b].decode(encoding, "replace").strip(" \0") or None for name, a, b in fields},
                       ensure_ascii=False) for row in rows]


def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["source_file", "feature_index", "geometry_type", "parts", "attributes"]
    for frame in frames:
        for path, layer, table in frame.itertuples(index=False):
            attributes, rows = attribute_rows(table), []
            for position, kind, parts in shapes(layer):
                rows.append((path, position, kind, parts,
                             attributes[position] if position < len(attributes) else "{}"))
                if len(rows) == ROWS_PER_BATCH:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=names)


def read_layers(files: DataFrame) -> DataFrame:
    """One row per feature of every layer among ``files``."""
    def of_kind(extension: str, name: str) -> DataFrame:
        return (files.where(F.lower(F.substring("path", -4, 4)) == extension)
                .select(F.expr("left(path, length(path) - 4)").alias("stem"), F.col("path").alias(f"{name}_path"),
                        F.col("content").alias(name)))

    return (of_kind(".shp", "layer").join(of_kind(".dbf", "attributes"), "stem", "left")
            .select("layer_path", "layer", "attributes").mapInPandas(decode, FEATURES))


ship_with_tasks(sys.modules[__name__])
