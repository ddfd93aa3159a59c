"""Bulk ingest of spreadsheet workbooks (.xlsx) into raw cell grids.

Spark has no spreadsheet source, so the files are read with the
``binaryFile`` source and each task unpacks its workbooks with ``zipfile``
and an XML parser, in parallel across files. The result is the
``sheet_rows`` table the survey reshaping operators take:
``file, sheet, row_idx, cells``, where ``cells`` holds the cell texts left to
right, with ``""`` for a blank cell and null for a cell that exists but holds
no value.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comunalytics import schemas

# Parsing runs in Python workers; ship this module's code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def column_index(letters: str) -> int:
    """0-based column of a cell reference's letters (``A`` is 0, ``AA`` is 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{_MAIN}t"))


def _sheet_targets(zf: zipfile.ZipFile):
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    for s in wb.iter(f"{_MAIN}sheet"):
        t = target[s.get(f"{_REL}id")]
        yield s.get("name"), t.lstrip("/") if t.startswith("/") else posixpath.join("xl", t)


def read_workbook(name: str, content: bytes, sheets=None):
    """Rows ``(file, sheet, row_idx, cells)`` of one workbook, optionally only the named sheets."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in zf.namelist():
        shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]
    for sheet, path in _sheet_targets(zf):
        if sheets is not None and sheet not in sheets:
            continue
        root = ET.fromstring(zf.read(path))
        for row in root.iter(f"{_MAIN}row"):
            cells = {}
            for c in row.iter(f"{_MAIN}c"):
                col = column_index(_CELL_REF.match(c.get("r")).group(1))
                kind, v = c.get("t"), c.find(f"{_MAIN}v")
                if kind == "inlineStr":
                    cells[col] = _text(c.find(f"{_MAIN}is"))
                elif v is None:
                    cells[col] = None
                elif kind == "s":
                    cells[col] = shared[int(v.text)]
                else:
                    cells[col] = v.text or ""
            width = max(cells) + 1 if cells else 0
            yield name, sheet, int(row.get("r")) - 1, [cells.get(i, "") for i in range(width)]


def scan_workbooks(spark: SparkSession, path: str, sheets=None, glob: str = "*.xlsx") -> DataFrame:
    """Cell grids of every workbook below ``path`` (all sheets, or only ``sheets``).

    ``file`` is the workbook's file name. Each task parses whole files, so a
    workbook is never split, and the work spreads over files.
    """
    wanted = None if sheets is None else set(sheets)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True).load(path)
             .select(F.regexp_extract("path", r"([^/]+)$", 1).alias("name"), "content"))

    def parse(batches):
        for pdf in batches:
            rows = [r for name, content in zip(pdf["name"], pdf["content"])
                    for r in read_workbook(name, bytes(content), wanted)]
            yield pd.DataFrame(rows, columns=["file", "sheet", "row_idx", "cells"])

    return files.mapInPandas(parse, schemas.SURVEY_CELLS)
