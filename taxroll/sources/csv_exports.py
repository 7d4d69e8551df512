"""Yearly CSV exports: discover files, read headers, and load tables across year folders.

Layout: core exports sit in folders named by a letter prefix and a four-digit
year (``ROLL2024_CURRENT/LAND.CSV``); notice exports sit in folders named by
the year alone (``appraisal_notices/2024/BPP_APPRAISAL_NOTICE_DATA.csv``).
A file belongs to a table when its whole file name (any letter case) is the
table's name, so ``old_land.csv`` is never read as ``land``.  Empty files are
skipped.

Only the file list and each file's header line reach the driver.  Files are
grouped by header and each group is read with one ``spark.read.csv`` call and
an explicit all-text schema, because one call over files whose columns are in
different orders would assign values by position.  Groups are stacked by
column name.
"""

from __future__ import annotations

import logging
import re
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from taxroll.session import ship_with_tasks

log = logging.getLogger(__name__)

CORE_YEAR_FOLDER = r"(?i)^[A-Z]+([0-9]{4})(_.*)?$"
NOTICE_YEAR_FOLDER = r"^([0-9]{4})$"
CORRUPT = "_corrupt_record"


def normalize_header(name: str) -> str:
    """Core rule: lower case, spaces and hyphens to underscores."""
    return re.sub(r"[ \-]", "_", name.strip().strip('"').lower())


def split_header(line: str) -> list[str]:
    """Column names of a header line (commas outside quotes separate names)."""
    names, cur, quoted = [], [], False
    for ch in line.rstrip("\r\n"):
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            names.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    names.append("".join(cur))
    return names


def folder_year(path):
    """The year named by a file's folder (``ROLL2024_CURRENT`` or ``2024``), else NULL."""
    folder = F.regexp_extract(path, r"/([^/]+)/[^/]+$", 1)
    core_year = F.regexp_extract(folder, CORE_YEAR_FOLDER, 1)
    notice_year = F.regexp_extract(folder, NOTICE_YEAR_FOLDER, 1)
    return F.when(core_year != "", core_year).when(notice_year != "", notice_year).cast("int")


def plain_path(path: str) -> str:
    """A path without its ``file:`` scheme, for comparing local paths from different APIs."""
    return re.sub(r"^file:/+", "/", path)


def list_exports(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty ``.csv`` file under ``root`` with its folder, year and file stem.

    The listing reads no file content (``binaryFile`` without the content column).
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.[cC][sS][vV]").load(root).select("path", "length"))
    folder = F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1)
    return files.select("path", "length", folder.alias("folder"),
                        folder_year(F.col("path")).alias("folder_year"),
                        F.lower(F.regexp_extract("path", r"/([^/]+)\.[cC][sS][vV]$", 1))
                        .alias("stem"))


def table_files(spark: SparkSession, root: str, table: str, year: int | None = None,
                stems: Sequence[str] | None = None) -> list[tuple[str, int]]:
    """(path, folder year) of the non-empty files of ``table`` (optionally one year)."""
    files = list_exports(spark, root).where(F.col("length") > 0) \
        .where(F.col("folder_year").isNotNull())
    files = files.where(F.col("stem").isin(*(stems or [table.lower()])))
    if year is not None:
        files = files.where(F.col("folder_year") == year)
    found = [(r.path, r.folder_year) for r in files.select("path", "folder_year").collect()]
    if not found:
        log.warning("no export file for table %s%s", table, f" in {year}" if year else "")
    return sorted(found)


def read_headers(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """The first line of each file, read by the executors (a few kilobytes per file)."""
    if not paths:
        return {}

    def first_lines(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        for frame in frames:
            out = []
            for path in frame["path"]:
                if path.startswith("file:"):
                    filesystem, inner = pafs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
                else:
                    filesystem, inner = pafs.FileSystem.from_uri(path)
                with filesystem.open_input_stream(inner) as f:
                    head = b""
                    while b"\n" not in head:
                        chunk = f.read(65536)
                        if not chunk:
                            break
                        head += chunk
                out.append(head.split(b"\n", 1)[0].decode("utf-8-sig", errors="replace"))
            yield pd.DataFrame({"path": frame["path"], "header": out})

    df = spark.createDataFrame([(p,) for p in paths], "path string")
    rows = df.repartition(min(len(paths), 64)).mapInPandas(
        first_lines, "path string, header string").collect()
    return {r.path: r.header for r in rows}


def text_schema(columns: Sequence[str], corrupt: bool = False) -> StructType:
    fields = [StructField(c, StringType()) for c in columns]
    if corrupt:
        fields.append(StructField(CORRUPT, StringType()))
    return StructType(fields)


def scan_csv(spark: SparkSession, paths: Sequence[str], columns: Sequence[str],
             escape: str = "\\") -> DataFrame:
    """Headed CSV as text, plus ``_source_file``.

    Comma separator, ``"`` quote, line breaks allowed inside quoted fields.
    """
    df = (spark.read.schema(text_schema(columns)).option("header", "true")
          .option("multiLine", "true").option("escape", escape).option("quote", '"')
          .option("mode", "PERMISSIVE").csv(list(paths)))
    return df.select(*columns, F.col("_metadata.file_path").alias("_source_file"))


def damaged_files(spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
                  ) -> list[str]:
    """Files that the backslash-escape reading damages.

    A row is damaged when Spark flags it corrupt, or when a field still starts
    with a quote and holds a doubled quote (a ``""`` escape read as text, which
    Spark does not flag).
    """
    df = (spark.read.schema(text_schema(columns, corrupt=True)).option("header", "true")
          .option("multiLine", "true").option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", CORRUPT).csv(list(paths)))
    leftover = F.lit(False)
    for c in columns:
        leftover = leftover | (F.col(c).startswith('"') & F.col(c).contains('""'))
    bad = (df.select(F.col("_metadata.file_path").alias("path"),
                     (F.col(CORRUPT).isNotNull() | leftover).alias("bad"))
           .where("bad").select("path").distinct())
    return [r.path for r in bad.collect()]


def scan_csv_fallback(spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
                      ) -> DataFrame:
    """Read with backslash escapes; re-read damaged files with doubled-quote escapes."""
    bad = {plain_path(p) for p in damaged_files(spark, paths, columns)}
    good = [p for p in paths if plain_path(p) not in bad]
    parts = []
    if good:
        parts.append(scan_csv(spark, good, columns))
    redo = [p for p in paths if plain_path(p) in bad]
    if redo:
        parts.append(scan_csv(spark, redo, columns, escape='"'))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_yearly_exports(spark: SparkSession, root: str, table: str, year: int | None = None,
                        stems: Sequence[str] | None = None,
                        year_column: str = "appraisal_yr") -> DataFrame:
    """One table across year folders, all text, with ``_source_file``.

    Headers are normalized (lower case, ``_`` for spaces and hyphens).  Files
    with different headers are read separately and stacked by name.  The
    folder's year fills ``year_column`` only where the file has no such column.
    """
    files = table_files(spark, root, table, year, stems)
    if not files:
        raise FileNotFoundError(f"no export file for {table} under {root}")
    headers = read_headers(spark, [p for p, _ in files])
    groups: dict[tuple[str, ...], list[tuple[str, int]]] = {}
    for path, fyear in files:
        raw_names = tuple(split_header(headers[path]))
        groups.setdefault(raw_names, []).append((path, fyear))
    parts = []
    for raw_names, members in groups.items():
        names = [normalize_header(n) for n in raw_names]
        df = scan_csv_fallback(spark, [p for p, _ in members], list(raw_names))
        df = df.toDF(*names, "_source_file")
        if year_column not in names:
            df = df.withColumn(year_column, folder_year(F.col("_source_file")).cast("string"))
        parts.append(df)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def scan_csv_inferred(spark: SparkSession, paths: Sequence[str],
                      keep_text: Sequence[str] = ("account_num", "tax_obj_id", "gis_parcel_id")
                      ) -> DataFrame:
    """Headed CSV with inferred types, identifier columns kept as text (leading zeros stay)."""
    inferred = (spark.read.option("header", "true").option("multiLine", "true")
                .option("inferSchema", "true").csv(list(paths)))
    schema = StructType([StructField(f.name, StringType()) if f.name.lower() in keep_text
                         else f for f in inferred.schema])
    return (spark.read.schema(schema).option("header", "true").option("multiLine", "true")
            .csv(list(paths)))


def header_drift(spark: SparkSession, root: str, baselines: dict[str, Sequence[str]]
                 ) -> DataFrame:
    """Every export file's header against its table's baseline: identical, reordered, different."""
    from taxroll.plans.drift import compare_headers

    files = list_exports(spark, root).where(F.col("length") > 0).select("path", "stem").collect()
    known = [(r.path, r.stem) for r in files if r.stem in baselines]
    headers = read_headers(spark, [p for p, _ in known])
    rows = [(p, s, [normalize_header(n) for n in split_header(headers[p])]) for p, s in known]
    df = spark.createDataFrame(rows, "path string, table_name string, header array<string>")
    out = None
    for table, baseline in baselines.items():
        part = compare_headers(df.where(F.col("table_name") == table), list(baseline))
        out = part if out is None else out.unionByName(part)
    return out


ship_with_tasks(sys.modules[__name__])
