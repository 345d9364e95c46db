"""Workbook parsing, the generated calendar and source reading."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F
from taskpulse.sources.calendar import dim_dates
from taskpulse.sources.readers import read_source
from tests.conftest import as_multiset

_RELS = """<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId7" Type="worksheet" Target="worksheets/data.xml"/>
<Relationship Id="rId8" Type="worksheet" Target="/xl/worksheets/other.xml"/></Relationships>"""
_BOOK = """<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>
<sheet name="notes" sheetId="2" r:id="rId8"/><sheet name="tasks" sheetId="1" r:id="rId7"/></sheets></workbook>"""
_STRINGS = """<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>id</t></si><si><t>user_id</t></si><si><t>insert_time</t></si><si><t>estimated_task_time</t></si>
<si><r><t>reviewed_by_rater</t></r><r><t>_in_feedback_portal</t></r></si></sst>"""
# Made-up rows: a shared-string header, an 11-digit id stored as a number, a
# date serial, a skipped cell, a boolean, and an id written as text.
_SHEET = """<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>
<c r="E1" t="s"><v>3</v></c><c r="F1" t="s"><v>4</v></c></row>
<row r="2"><c r="A2"><v>11716000001</v></c><c r="B2"><v>42</v></c><c r="C2"><v>46000.5</v></c>
<c r="E2"><v>2.5</v></c><c r="F2" t="b"><v>1</v></c></row>
<row r="3"><c r="A3" t="inlineStr"><is><t>11731600002</t></is></c><c r="C3" t="inlineStr"><is><t>2025-12-01 10:00:00</t></is></c></row>
</sheetData></worksheet>"""


def _book() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", _BOOK)
        z.writestr("xl/_rels/workbook.xml.rels", _RELS)
        z.writestr("xl/sharedStrings.xml", _STRINGS)
        z.writestr("xl/worksheets/data.xml", _SHEET)
        z.writestr("xl/worksheets/other.xml", "<worksheet xmlns='http://schemas.openxmlformats.org/spreadsheetml/2006/main'/>")
    return buf.getvalue()


def test_generated_calendar_equals_the_supplied_one(spark, small_dir):
    supplied = read_source(spark, small_dir, "dim_dates", as_read=True)
    anchor = supplied.filter(F.col("age_days") == 0).first()["date"]
    lo, hi = supplied.agg(F.min("date"), F.max("date")).first()
    generated = dim_dates(spark, lo, hi, anchor).select(*supplied.columns)
    assert as_multiset(generated.collect()) == as_multiset(supplied.collect())
