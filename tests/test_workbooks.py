"""Workbook decoding on spreadsheets the test writes itself (made-up deals)."""

from __future__ import annotations

import os
import zipfile

from pyspark.sql import functions as F

from dealstar.plans.backlog import load_backlog
from dealstar.sources.workbooks import decode_files, decode_workbooks, read_workbook_files, serial_to_text

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _cell(ref, value, kind=None, style=None):
    attrs = f' r="{ref}"' + (f' t="{kind}"' if kind else "") + (f' s="{style}"' if style is not None else "")
    if kind == "inlineStr":
        return f"<c{attrs}><is><t>{value}</t></is></c>"
    return f"<c{attrs}><v>{value}</v></c>"


def write_xlsx(path, rows, shared=(), date1904=False, sheet="Sheet1"):
    """Minimal workbook: rows are lists of (ref, value, kind, style) cells."""
    sheet_xml = "".join(
        f'<row r="{i + 1}">' + "".join(_cell(*c) for c in row) + "</row>" for i, row in enumerate(rows)
    )
    parts = {
        "[Content_Types].xml": '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_R}"><workbookPr date1904="{1 if date1904 else 0}"/>'
        f'<sheets><sheet name="{sheet}" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_MAIN}"><sheetData>{sheet_xml}</sheetData></worksheet>',
        "xl/styles.xml": f'<styleSheet xmlns="{_MAIN}"><numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm"/></numFmts>'
        '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>',
    }
    if shared:
        parts["xl/sharedStrings.xml"] = f'<sst xmlns="{_MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, text)


def test_serial_dates_in_both_epochs(spark):
    days = [(45658.5, False), (44196.0, True), (1.0, False), (61.0, False), (45658.999999, False), (0.25, True),
            (2958465.0, False), (2958466.0, False), (-1.0, False), (None, False)]
    rows = spark.createDataFrame(days, "days double, date1904 boolean").coalesce(1)
    assert [r[0] for r in rows.select(serial_to_text(F.col("days"), F.col("date1904"))).collect()] == [
        "2025-01-01 12:00:00", "2025-01-01 00:00:00", "1900-01-01 00:00:00", "1900-03-01 00:00:00",
        "2025-01-02 00:00:00", "1904-01-01 06:00:00", "9999-12-31 00:00:00", None, None, None,
    ]


def test_decode_workbooks(spark, scratch):
    folder = os.path.join(scratch, "drop", "team0001")
    os.makedirs(folder)
    shared = ["Deal_ID", "Deal_Created_Date", "Won_Time", "Deal_Value", "Owner", "Notes", "Ann", "CRM, Support",
              "Product_Name", "n/a"]
    write_xlsx(
        os.path.join(folder, "deals_2025-01-01.xlsx"),
        [
            [("A1", 0, "s"), ("B1", 1, "s"), ("C1", 2, "s"), ("D1", 3, "s"), ("E1", 4, "s"), ("F1", 5, "s"), ("G1", 8, "s")],
            [("A2", "5001"), ("B2", "45658.5", None, 2), ("C2", 9, "s"), ("D2", "120.5"), ("E2", 6, "s"), ("G2", 7, "s")],
            [("A3", "5002.0"), ("B3", "45659", None, 1), ("D3", "99")],
        ],
        shared=shared,
    )
    write_xlsx(
        os.path.join(folder, "deals_2025-01-02.xlsx"),
        [
            [("A1", "deal_id", "inlineStr"), ("B1", "deal_created_date", "inlineStr"), ("C1", "owner_id", "inlineStr")],
            [("A2", "7"), ("B2", "44196", None, 1), ("C2", "5001.0", "inlineStr")],
        ],
        date1904=True,
        sheet="Export",
    )
    rows = decode_workbooks(read_workbook_files(spark, os.path.join(scratch, "drop"))).orderBy(
        "source_file", "file_row"
    ).collect()
    assert [(r.Deal_ID, r.file_row) for r in rows] == [(5001, 1), (5002, 2), (7, 1)]
    first, second, third = rows
    assert first.Deal_Created_Date == "2025-01-01 12:00:00"
    assert first.Won_Time == "n/a" and first.Deal_Value == 120.5 and first.Owner == "Ann"
    assert first.Product_Name == "CRM, Support"
    assert second.Deal_Created_Date == "2025-01-02 00:00:00" and second.Won_Time is None
    assert second.Owner is None and second.Deal_Value == 99.0
    assert third.Deal_Created_Date == "2025-01-01 00:00:00" and third.Owner_Id == "5001.0"
    assert third.Won_Time is None and third.source_file.endswith("deals_2025-01-02.xlsx")


def _rewrite(source, target, **parts):
    """A copy of a workbook with some parts replaced; None leaves a part out."""
    with zipfile.ZipFile(source) as old, zipfile.ZipFile(target, "w") as new:
        for name in old.namelist():
            text = parts.get(os.path.basename(name).split(".")[0], old.read(name))
            if text is not None:
                new.writestr(name, text)


def test_damaged_parts_stop_only_their_own_file(spark, scratch):
    """Made-up files, deliberately damaged inside an intact zip."""
    good = os.path.join(scratch, "good.xlsx")
    head = [("A1", " DEAL_ID\u00a0", "inlineStr"), ("B1", 0, "s"), ("C1", "Deal_Value", "inlineStr")]
    write_xlsx(good, [head, [("A2", "1"), ("B2", 1, "s"), ("C2", "2.5")]], shared=["Owner", "Ann"])
    _rewrite(good, os.path.join(scratch, "no_sheets.xlsx"), workbook=f'<workbook xmlns="{_MAIN}"><sheets/></workbook>')
    _rewrite(good, os.path.join(scratch, "cut_sheet.xlsx"), sheet1="<worksheet><sheetData><row r='1'><c")
    _rewrite(good, os.path.join(scratch, "cut_strings.xlsx"), sharedStrings="<sst><si>")
    _rewrite(good, os.path.join(scratch, "lost_sheet.xlsx"), sheet1=None)
    _rewrite(good, os.path.join(scratch, "no_rows.xlsx"), sheet1="<worksheet><sheetData/></worksheet>")
    _rewrite(good, os.path.join(scratch, "few_strings.xlsx"), sharedStrings="<sst><si><t>Owner</t></si></sst>")
    rows = decode_files(read_workbook_files(spark, scratch)).collect()
    assert sorted((os.path.basename(r.source_file), r.file_row, r.Deal_ID, r.Owner, r.Deal_Value) for r in rows
                  if r.file_row) == [("few_strings.xlsx", 1, 1, None, 2.5), ("good.xlsx", 1, 1, "Ann", 2.5)]
    readable = {os.path.basename(r.source_file) for r in rows if r.file_row == 0}
    assert readable == {"good.xlsx", "no_rows.xlsx", "few_strings.xlsx"}


def test_texts_in_runs_and_cells_without_references(spark, scratch):
    source, target = os.path.join(scratch, "plain.xls"), os.path.join(scratch, "runs.xlsx")
    write_xlsx(source, [[]], shared=["-"])
    strings = ("<sst><si><t>Lost_Reason</t></si><si/><si><r><t xml:space='preserve'>too </t></r>"
               "<r><rPr><b/></rPr><t>dear &amp; late</t></r><rPh><t>sound</t></rPh></si>"
               "<si><t xml:space='preserve'> </t></si></sst>")

    def row(n, *cells):
        return f"<row r='{n}'>" + "".join(f"<c t='{kind}'><v>{value}</v></c>" for kind, value in cells) + "</row>"

    sheet = "<worksheet><sheetData>" + row(1, ("str", "Deal_ID"), ("s", 0), ("str", "Region")) + row(
        2, ("n", 7), ("s", 2), ("b", 1)) + row(4, ("n", "8.0"), ("s", 3), ("e", "#VALUE!")) + row(
        5, ("str", ""), ("s", 1)) + row(6, ("n", 9), ("s", 1)) + "</sheetData></worksheet>"
    _rewrite(source, target, sheet1=sheet, sharedStrings=strings)
    rows = decode_workbooks(read_workbook_files(spark, scratch)).orderBy("file_row").collect()
    assert [(r.file_row, r.Deal_ID, r.Lost_Reason, r.Region) for r in rows] == [
        (1, 7, "too dear & late", "TRUE"), (3, 8, " ", "#VALUE!"), (5, 9, "", None)]


def test_backlog_load_accounts_for_every_file(spark, scratch):
    """Made-up files: two good ones that share a deal, one empty, one badly named, one damaged."""
    folder = os.path.join(scratch, "drop")
    os.makedirs(folder)
    head = [("A1", "Deal_ID", "inlineStr"), ("B1", "Won_Time", "inlineStr"), ("C1", "Deal_Value", "inlineStr")]
    row = [("A2", "1"), ("B2", "2023-01-01", "inlineStr"), ("C2", "10.5")]
    other = [("A3", "2"), ("C3", "7")]
    write_xlsx(os.path.join(folder, "deals_2023-01-02.xlsx"), [head, row, other])
    write_xlsx(os.path.join(folder, "deals_2023-01-03.xlsx"), [head, row])
    write_xlsx(os.path.join(folder, "deals_2023-01-04.xlsx"), [head])
    write_xlsx(os.path.join(folder, "Deals_2023-01-05.xlsx"), [head, row])
    with open(os.path.join(folder, "deals_2023-01-06.xlsx"), "wb") as f:
        f.write(b"PK damaged on purpose")
    root = os.path.join(scratch, "warehouse")
    for _ in range(2):  # loading again adds nothing
        report = load_backlog(read_workbook_files(spark, folder), root).collect()
        got = {r.source_file[-15:-5]: (r.outcome, r.staged_rows, r.new_facts, float(r.won_value)) for r in report}
        assert got == {
            "2023-01-02": ("loaded", 2, 2, 10.5),
            "2023-01-03": ("loaded", 1, 0, 0.0),
            "2023-01-04": ("empty", 0, 0, 0.0),
            "2023-01-05": ("bad_name", 0, 0, 0.0),
            "2023-01-06": ("unreadable", 0, 0, 0.0),
        }
        assert spark.read.parquet(os.path.join(root, "fact_deals")).count() == 2
        assert spark.read.parquet(os.path.join(root, "set_aside")).count() == 2
