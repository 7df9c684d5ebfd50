"""The workbook reader on a small made-up workbook with shared strings, numbers, a serial date,
a boolean, an empty cell and a blank row."""

import io
import zipfile

from spendlens.functions.workbook import first_sheet_rows
from spendlens.plans import ledger_tables
from spendlens.sources.tables import read_table
from spendlens.sources.workbooks import parse_workbooks, read_excel

M = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def made_up_workbook() -> bytes:
    files = {
        "xl/workbook.xml": f'<workbook xmlns="{M}" xmlns:r="{R}"><sheets><sheet name="Data" sheetId="1" r:id="rId7"/>'
                           f'<sheet name="Other" sheetId="2" r:id="rId8"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="rId8" Target="worksheets/sheet2.xml" Type="x"/>'
                                      '<Relationship Id="rId7" Target="worksheets/sheet1.xml" Type="x"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{M}"><si><t>Date</t></si><si><t>Amount</t></si><si><r><t>Desc</t></r>'
                                f'<r><t>ription</t></r></si><si><t>Corner Cafe</t></si></sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{M}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{M}"><sheetData>'
                                    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
                                    '<row r="2"><c r="A2" s="1"><v>45306</v></c><c r="B2"><v>25.5</v></c><c r="C2" t="s"><v>3</v></c></row>'
                                    '<row r="4"><c r="A4" t="str"><v>2024-01-16</v></c><c r="C4" t="inlineStr"><is><t>Fuel</t></is></c></row>'
                                    '<row r="5"><c r="A5" t="b"><v>1</v></c><c r="B5"><v>3</v></c><c r="C5" t="inlineStr"><is><t>Gum</t></is></c></row>'
                                    '</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{M}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is></c></row></sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in files.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_first_sheet_rows():
    assert list(first_sheet_rows(made_up_workbook())) == [
        (1, {0: "Date", 1: "Amount", 2: "Description"}), (2, {0: "2024-01-15 00:00:00", 1: "25.5", 2: "Corner Cafe"}),
        (4, {0: "2024-01-16", 2: "Fuel"}), (5, {0: "TRUE", 1: "3", 2: "Gum"})]


def test_read_excel_cells(spark):
    df = spark.createDataFrame([(9, bytearray(made_up_workbook()))], "file_id long, content binary")
    got = {(r["row_no"], r["header"]): r["value"] for r in read_excel(df).collect()}
    assert got[(0, "Date")] == "2024-01-15 00:00:00" and got[(2, "Amount")] is None and got[(3, "Description")] == "Gum"
    assert len(got) == 9


def test_workbooks_load_once(spark, sf001, sf0001, tmp_path):
    files = read_table(spark, sf001, "workbook_uploads")
    rules = read_table(spark, sf0001, "category_rules")
    load = lambda df: ledger_tables.ingest_uploads(df, rules, str(tmp_path), parse=parse_workbooks, formats=("xlsx",))
    some = load(files.limit(5)).count()
    whole = load(files)
    assert some < whole.count() == load(files).count() == whole.select("file_id", "row_no").distinct().count()
    reasons = {r["file_id"]: r["reason"] for r in spark.read.parquet(str(tmp_path / "rejected")).collect()}
    broken = [r["file_id"] for r in files.collect() if not zipfile.is_zipfile(io.BytesIO(r["content"]))]
    assert broken and {reasons[i] for i in broken} == {"no readable header"}
