"""Yearly CSV exports kept in a table: one row per file, with its ``path`` and its ``content``.

A file belongs to a table when it is named after it (``LAND.CSV``, any letter case) and its folder
is named ``ROLL``, a year and anything after.  Backups, old copies and empty files don't count.

Each file is parsed where its row lies.  Inside quoted fields, which may hold commas and line
breaks, both ``""`` and ``\\"`` stand for one quote, since exports use either.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxroll.session import ship_with_tasks

YEAR_FILE = r"(?:^|/)ROLL([0-9]{4})[^/]*/([^/]+)\.[cC][sS][vV]$"
FIELD = re.compile(r'(?:"((?:[^"\\]++|""|\\"|\\)*+)"?)?([^,\r\n]*+)(,|\r\n|\r|\n|\Z)')
ROWS_PER_BATCH = 10_000


def table_files(files: DataFrame, tables: Sequence[str]) -> DataFrame:
    """The non-empty files of ``tables`` with their ``table_name`` and ``folder_year``."""
    return (files.where(F.col("content") != "")
            .withColumn("table_name", F.lower(F.regexp_extract("path", YEAR_FILE, 2)))
            .withColumn("folder_year", F.regexp_extract("path", YEAR_FILE, 1))
            .where(F.col("table_name").isin(*tables)))


def column_name(name: str) -> str:
    return re.sub("[ -]", "_", name.lower())


def records(content: str) -> Iterator[list[str]]:
    """The records of a CSV text, header included; blank lines are left out."""
    content = content.removeprefix("\ufeff")
    at, record, quoted = 0, [], False
    while at < len(content) or record:
        field = FIELD.match(content, at)
        inner, rest, end = field.groups()
        quoted = quoted or inner is not None
        record.append(rest if inner is None else re.sub(r'""|\\"', '"', inner) + rest)
        at = field.end()
        if end != ",":
            if quoted or len(record) > 1 or record[0].strip():
                yield record
            record, quoted = [], False


def parse_table(files: DataFrame, columns: Sequence[str], year_column: str = "appraisal_yr") -> DataFrame:
    """Every record of ``files`` (from :func:`table_files`) as text in ``columns``, with its lineage.

    Columns go by name.  One that a file lacks is NULL, but a lacking year is the folder's.
    Empty fields are NULL.  ``_record_id`` is the file's path and the record's position in it.
    """
    columns = list(columns)

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [*columns, "_source_file", "_record_id"]
        for frame in frames:
            for path, content, year in frame.itertuples(index=False):
                found = records(content)
                header = [column_name(n) for n in next(found, [])]
                places = [header.index(c) if c in header else None for c in columns]
                rows = []
                for i, record in enumerate(found):
                    values = [record[p] or None if p is not None and p < len(record) else None for p in places]
                    if year_column in columns and year_column not in header:
                        values[columns.index(year_column)] = year
                    rows.append((*values, path, f"{path}#{i}"))
                    if len(rows) == ROWS_PER_BATCH:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows = []
                yield pd.DataFrame(rows, columns=names, dtype=object)

    schema = ", ".join(f"`{c}` string" for c in [*columns, "_source_file", "_record_id"])
    return files.select("path", "content", "folder_year").mapInPandas(parse, schema)


def value_counts(files: DataFrame) -> DataFrame:
    """Every column named in a header of ``files`` (from :func:`table_files`) with its values.

    ``(table_name, column_name, value, records, files)``: a value repeats once for each batch of
    records that holds it, and empty or lacking fields are NULL.  ``files`` is 1 on one row per
    file and column, so that its sum counts the files that have the column.
    """
    names = ["table_name", "column_name", "value", "records", "files"]

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for table, content in frame.itertuples(index=False):
                found = records(content)
                header = [column_name(n) for n in next(found, [])]
                columns = {c: header.index(c) for c in header if c.strip()}
                yield pd.DataFrame([(table, c, None, 0, 1) for c in columns], columns=names)
                while batch := list(islice(found, ROWS_PER_BATCH)):
                    rows = [(table, c, value, n, 0) for c, at in columns.items() for value, n in
                            Counter(r[at] or None if at < len(r) else None for r in batch).items()]
                    yield pd.DataFrame(rows, columns=names)

    return files.select("table_name", "content").mapInPandas(
        count, "table_name string, column_name string, value string, records bigint, files bigint")


ship_with_tasks(sys.modules[__name__])
