"""Parsing of cells, upload files, note lines and stored pages, on rows built here."""

import re
from decimal import Decimal

from pyspark.sql import functions as F
from spendlens.functions.parsing import parse_amount, parse_date, parse_money
from spendlens.sources.tables import read_table


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_parse_date_shapes(spark):
    got = one_col(spark, ["2024-01-15", "01/17/2024", "2024-02-30", "2024/1/5", " 2024-01-05 10:11:12 ", "NA", "13/01/2024",
                          "2024-13-01", "", None, "1/5/2024"], parse_date)
    text = [None if g is None else g.strftime("%Y-%m-%d %H:%M:%S") for g in got]
    assert text == ["2024-01-15 00:00:00", "2024-01-17 00:00:00", None, "2024-01-05 00:00:00", "2024-01-05 10:11:12", None,
                    None, None, None, None, "2024-01-05 00:00:00"]


def test_parse_amounts_and_money(spark):
    raw = ["-40", "$1,200.00", "(7.25)", "12", "NaN", "12d", "1.005", "1.015", " 3.5 ", "", None, "1e3"]
    assert one_col(spark, raw, parse_amount) == [Decimal("40.00"), None, None, Decimal("12.00"), None, None,
                                                 Decimal("1.00"), Decimal("1.02"), Decimal("3.50"), None, None, None]
    assert one_col(spark, raw[:4], parse_money) == [Decimal("40.00"), Decimal("1200.00"), Decimal("7.25"), Decimal("12.00")]


# Made-up note lines covering the seven forms, headers and lines that give no row.
NOTE = ["Tea: 4", "2025/08/01:", "1. 老街火锅：59 Food", "Desk Lamp: 18.5 Utilities", "08/02：", "2: Taxi: 12",
        "Spare Key：30 T Utilities", "08/03/2025 $9.99 Cinema", "Cinema $9.99 08/04/2025", "$9.99 08/05/2025 Cinema",
        "08/06: 15", "notes for the week", "Spare Key：30 T", "0 08/07/2025 Zero", "Lunch 8.5 8-9-25"]


def note_frame(spark):
    return spark.createDataFrame([(1, i, 7, line) for i, line in enumerate(NOTE)], "note_id long, line_no int, ledger_id long, line string")


def upload_frame(spark, files):
    rows = [(fid, 1, f"f{fid}", fmt, None, content) for fid, fmt, content in files]
    return spark.createDataFrame(rows, "file_id long, ledger_id long, file_name string, file_format string, "
                                       "uploaded_at timestamp_ntz, content string")


# Made-up statement files: quoted commas, doubled quotes, a line break inside quotes, CRLF, tokens.
CSV_FILE = ('" Trans_Date ",Price,Payee\r\n2024-01-15,25.50,Corner Cafe\r\n2024-01-16,-40,Fuel Stop\r\n'
            '01/17/2024,12,老街火锅\r\n2024-02-30,5,Sundry\r\n2024-01-18,"$1,200.00",Outlet Mall\r\n'
            '2024-01-19,(7.25),ATM Cash\r\n2024-01-20,3,None\r\n2024-01-21,3,"\t "\r\n'
            '2024-01-22,4,"Say ""hi"", then\r\nleave"\r\n2024-01-23,NA,Cafe\r\n')


# Made-up stored pages.
PAGE_TABLE = ("<html><head><title>t</title><script>var t='<table><tr><td>x</td></tr>';</script></head><body>"
              "<table><tr><th>When</th><th>Price</th><th>Item</th></tr>"
              "<tr><td> 2024-01-02 </td><td> $5.50 </td><td> Corner &amp; Cafe </td></tr>"
              "<tr><td></td><td> </td><td></td></tr><tr><td>2024-01-03</td><td>7</td></tr></table></body></html>")
PAGE_DIVS = ('<div role="table"><div role="row"><div role="cell">Date</div><div role="cell">Cost</div>'
             '<div role="cell">Total</div><div role="cell">Item</div><div role="cell"></div></div>'
             '<div role="row"><div role="cell">2024-01-02</div><div role="cell">1</div><div role="cell">2</div>'
             '<div role="cell">Cab</div><div role="cell">x</div></div></div>')
PAGE_TEXT = "<body><p>Tea: 4</p><h3>2025/08/01:</h3><div>Lamp: 18.5 Utilities<br>Cab： 12</div><p>  </p></body>"


def _py_category(desc, rules):
    text = desc.strip().lower()
    for cat, pattern in rules:
        if re.search(pattern, text):
            return cat
    return "Other"
