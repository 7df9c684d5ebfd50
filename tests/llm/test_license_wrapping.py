"""Licence names wrapped onto other lines are found like those on one line."""

from spendlens.llm import license_scan

NAMES = ["Mozilla Public License", "GNU Lesser General Public License", "licensed under the GNU Lesser General Public License", "All rights reserved", "use: CC BY SA", "under CC BY"]


def test_wrapped_names(spark):
    rows = [(i, name.replace(" ", gap)) for gap in (" ", "\r\n", "\n    ", "\f ") for i, name in enumerate(NAMES)]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, name long, text string")
    found = [(r["labels"], r["score"]) for r in license_scan.scan_licenses(docs).orderBy("doc_id").collect()]
    assert all(labels for labels, _ in found)
    for k in range(len(NAMES), len(found), len(NAMES)):
        assert found[k:k + len(NAMES)] == found[:len(NAMES)]
