"""Decode dropped ``.xlsx`` workbooks into extract rows.

A workbook is a zip of XML parts and can't be split, so files are spread over
tasks. Python only unzips them; Spark parses the parts with ``from_xml`` and
turns cells into rows with array functions, one file's first sheet at a time.
Row 1 is the header; its names are matched to the workbook columns trimmed and
case-insensitively, extra columns are ignored and missing ones are NULL. Cells
are read as text (whole numbers without ``.0``, date-styled numbers as
``YYYY-MM-DD HH:MM:SS`` in either date epoch) and typed at the end.

A file that is no zip, has no sheet or holds damaged XML gives no rows. A cell
that points to a missing shared string is NULL; a date-styled number outside the
calendar stays a number. Rows without any text are skipped.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealstar import schemas
from dealstar.functions import trim_unicode
from dealstar.session import ship_package

#: Built-in number formats that show dates or times.
DATE_FORMATS = [14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47]
#: First serial day number after the year 9999.
CALENDAR_END = 2958466

_XML = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false", "nullValue": "\0", "attributePrefix": "_",
        "columnNameOfCorruptRecord": "_corrupt_record"}
_TEXT = "t string, r array<struct<t string>>"
_BOOK = "workbookPr struct<_date1904 string>, sheets struct<sheet array<struct<_id string>>>"
_LINKS = "Relationship array<struct<_Id string, _Target string>>"
_STYLES = (
    "numFmts struct<numFmt array<struct<_numFmtId string, _formatCode string>>>,"
    " cellXfs struct<xf array<struct<_numFmtId string>>>"
)
_STRINGS = f"si array<struct<{_TEXT}>>, _corrupt_record string"
_SHEET = (
    f"sheetData struct<row array<struct<_r string, c array<struct<_r string, _t string, _s string, v string,"
    f" is struct<{_TEXT}>>>>>>, _corrupt_record string"
)


def _unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The XML parts of each file by name; damaged files are left out."""
    for batch in batches:
        out = []
        for path, landed, content in zip(batch["path"], batch["modificationTime"], batch["content"]):
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as book:
                    names = [n for n in book.namelist() if n.startswith("xl/") and n.endswith((".xml", ".rels"))]
                    parts = {n: book.read(n).decode("utf-8-sig") for n in names}
            except Exception:
                continue  # cut short, damaged or not a workbook: whatever the error, it is this file's alone
            out.append((path, landed, parts))
        yield pd.DataFrame(out, columns=["source_file", "landed_at", "parts"])


def _with(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with further columns worked out once per row.

    As plain projections they would be merged into the lambdas that use them, and
    a file's XML would be parsed again for every cell.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _part(name, ddl: str) -> Column:
    return F.from_xml(F.element_at("parts", name), ddl, _XML)


def _plain(text: Column) -> Column:
    """Text of a string item, which is whole or in formatted runs."""
    return F.coalesce(text["t"], F.array_join(F.transform(text["r"], lambda run: run["t"]), ""), F.lit(""))


def serial_to_text(days: Column, date1904: Column) -> Column:
    """Spreadsheet day number -> 'YYYY-MM-DD HH:MM:SS' (1900 or 1904 epoch).

    Day 60 of the 1900 epoch is a 29 February that never was, so earlier days
    lie one day later than later ones suggest.
    """
    shifted = days + F.when(date1904, 1462).when(days < 60, 1).otherwise(0)
    seconds = F.floor(shifted * 86400 + 0.5).cast("decimal(18,6)")
    when = F.lit("1899-12-30").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.when((days >= 0) & (shifted < CALENDAR_END), when.cast("string"))


def _cell_text(cell: Column) -> Column:
    """What a cell shows, given its file's ``strings``, ``dated`` styles and ``date1904``."""
    kind = F.coalesce(cell["_t"], F.lit("n"))
    value = F.nullif(cell["v"], F.lit(""))
    number = value.try_cast("double")
    whole = number.try_cast("long")
    is_date = F.get("dated", F.coalesce(cell["_s"].try_cast("int"), F.lit(0)))
    as_number = F.when((whole == number) & (F.abs(number) < 1e15), whole.cast("string")).otherwise(value)
    return (
        F.when(kind == "inlineStr", _plain(cell["is"]))
        .when(kind == "s", F.get("strings", value.try_cast("int")))
        .when(kind.isin("str", "e"), value)
        .when(kind == "b", F.when(value == "1", "TRUE").when(value.isNotNull(), "FALSE"))
        .when(is_date, F.coalesce(serial_to_text(number, F.col("date1904")), as_number))
        .otherwise(as_number)
    )


def _first_sheets(parts: DataFrame) -> DataFrame:
    """Each readable file's first sheet as ``rows`` of column letters and texts."""
    files = _with(
        parts,
        book=_part("xl/workbook.xml", _BOOK),
        links=_part("xl/_rels/workbook.xml.rels", _LINKS),
        styles=_part("xl/styles.xml", _STYLES),
        shared=_part("xl/sharedStrings.xml", _STRINGS),
    )
    first = F.get("book.sheets.sheet", F.lit(0))["_id"]
    target = F.get(F.filter("links.Relationship", lambda link: link["_Id"] == first), F.lit(0))["_Target"]
    # targets are relative to the workbook's folder unless they start with a slash
    name = F.when(target.startswith("/"), F.ltrim(target, F.lit("/"))).otherwise(F.concat(F.lit("xl/"), target))
    formats = F.filter(
        "styles.numFmts.numFmt",
        # quoted text and bracketed colours or conditions show no date
        lambda f: F.regexp_replace(f["_formatCode"], r'"[^"]*"|\[[^\]]*\]', "").rlike("(?i)[dmyhs]"),
    )
    dates = F.concat(
        F.array(*[F.lit(str(i)) for i in DATE_FORMATS]),
        F.coalesce(F.transform(formats, lambda f: f["_numFmtId"]), F.array().cast("array<string>")),
    )
    files = _with(
        files,
        sheet=_part(name, _SHEET),
        strings=F.transform("shared.si", _plain),
        date_formats=dates,
        date1904=F.coalesce(F.col("book.workbookPr._date1904").isin("1", "true"), F.lit(False)),
    )
    files = _with(
        files.where("sheet IS NOT NULL AND sheet._corrupt_record IS NULL AND shared._corrupt_record IS NULL"),
        dated=F.transform("styles.cellXfs.xf", lambda x: F.array_contains("date_formats", x["_numFmtId"])),
    )
    rows = F.transform(
        "sheet.sheetData.row",
        lambda row, i: F.struct(
            F.coalesce(row["_r"].try_cast("long") - 1, i.cast("long")).alias("file_row"),
            # cells without a reference stand one after the other
            F.transform(
                row["c"], lambda c, at: F.coalesce(F.rtrim(c["_r"], F.lit("0123456789")), at.cast("string"))
            ).alias("places"),
            F.transform(row["c"], _cell_text).alias("texts"),
        ),
    )
    return _with(files, rows=rows).select("source_file", "landed_at", "rows")


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """The ``.xlsx`` files under ``folder`` (recursively) as ``binaryFile`` rows."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )


def _whole(text: Column) -> Column:
    """Whole number typed as text ('5001' or '5001.0') -> long, else NULL."""
    return F.when(text.rlike(r"^-?[0-9]+(\.0*)?$"), F.regexp_extract(text, r"^(-?[0-9]+)", 1).try_cast("long"))


def decode_files(files: DataFrame) -> DataFrame:
    """Decoded workbook rows as in ``decode_workbooks``, and for every readable file
    with a header or without any data one row with ``file_row`` 0 and no cells."""
    spark = files.sparkSession
    ship_package(spark)
    # few input splits can hold many files, and decoding one costs far more than moving it
    spread = files.select("path", "modificationTime", "content").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "path"
    )
    parts = spread.mapInPandas(_unzip, "source_file string, landed_at timestamp, parts map<string, string>")
    sheets = _first_sheets(parts)
    sheets = _with(sheets, header=F.get(F.filter("rows", lambda r: r["file_row"] == 0), F.lit(0)))
    sheets = _with(sheets, names=F.transform("header.texts", lambda name: F.lower(trim_unicode(name))))
    places = [
        F.get("header.places", F.array_position("names", F.lit(c.lower())).cast("int") - 1).alias(c)
        for c in schemas.WORKBOOK_COLUMNS
    ]
    sheets = _with(sheets, at=F.struct(*places))
    kept = F.filter("rows", lambda r: (r["file_row"] == 0) | F.exists(r["texts"], lambda text: text != ""))
    rows = sheets.select("source_file", "landed_at", "at", F.explode_outer(kept).alias("row"))
    is_data = F.col("row.file_row") > 0
    typed = {
        "Deal_ID": _whole,
        "Deal_Value": lambda text: text.try_cast("double"),
        "Product_Amount": lambda text: text.try_cast("double"),
        "Product_Quantity": _whole,
        "Won_Deals": _whole,
        "Lost_Deals": _whole,
    }
    texts = rows.select(
        "source_file",
        "landed_at",
        F.coalesce("row.file_row", F.lit(0).cast("long")).alias("file_row"),
        *[
            F.when(is_data, F.get("row.texts", F.array_position("row.places", F.col(f"at.{c}")).cast("int") - 1)).alias(c)
            for c in schemas.WORKBOOK_COLUMNS
        ],
    )
    return texts.select(
        "source_file",
        "landed_at",
        "file_row",
        *[typed[c](F.col(c)).alias(c) if c in typed else c for c in schemas.WORKBOOK_COLUMNS],
    )


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decoded workbook rows in the extract schema (``deal_rows``)."""
    return decode_files(files).where("file_row > 0")
