"""Credential parts and their company; all credentials are made up for the test."""

import re

from pyspark.sql import functions as F

from spendlens.llm.places import with_places
from spendlens.llm import secret_scan

ACCESS = "AKIA" + "MADEUPFORTESTS00"
VALUE = "aB3dE6gH9/" * 4


def spans(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["spans"] for r in secret_scan.scan_secrets(rows).orderBy("doc_id").collect()]


def test_assigned_and_long_values(spark):
    account = "AccountName=example;AccountKey="
    found = spans(spark, [f"AWS_ACCESS_KEY_ID={ACCESS}\nAWS_SECRET_ACCESS_KEY={VALUE}", f"{account}{VALUE * 2}aB3dE6==", f"AWS_SECRET_ACCESS_KEY={VALUE}"])
    assert found == ["access:18:38,credential:61:101", "identifier:0:19,credential:31:119", ""]


def test_links_do_not_depend_on_place(spark):
    shifts = range(0, 400, 19)
    near = [" " * s + ACCESS + " " * 200 + VALUE for s in shifts] + [" " * s + VALUE + " " * 200 + ACCESS for s in shifts]
    assert all("credential" in x for x in spans(spark, near))
    far = [" " * s + ACCESS + " " * 201 + VALUE for s in shifts] + [" " * s + VALUE + " " * 201 + ACCESS for s in shifts]
    assert not any("credential" in x for x in spans(spark, far))


def test_long_part_meets_what_follows(spark):
    assert spans(spark, [VALUE * 12 + " login: alice"]) == ["credential:0:480,identifier:481:493"]


def test_places_equal_a_regex_search(spark):
    texts = ["aé1bb22 333x", "", "none", None, "7" * 5 + "ü8", " ".join(f"x{i}" for i in range(1500)), "é" + "12 a" * 700]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for group, pattern in ((0, "[0-9]+"), (1, "([0-9])[0-9]*")):
        for r in with_places(rows, "places", F.col("text"), F.lit(pattern), group).collect():
            assert [tuple(p) for p in r["places"]] == [(m.start(), m.end(), m.group(group)) for m in re.finditer(pattern, r["text"] or "")]
