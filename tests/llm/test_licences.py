import pytest
from pyspark.sql import functions as F

from tarmac.llm import licences


@pytest.fixture(scope="module")
def trained(spark):
    return licences.train(spark)


def test_accuracy_on_unseen_wording(spark, trained):
    rows = licences.labelled_notices(spark)
    assert rows.where("held_out").select("paragraph").intersect(rows.where("not held_out").select("paragraph")).isEmpty()
    names = F.array(*[F.lit(n) for n in [*licences.NOTICES, licences.UNKNOWN, None]])
    found = licences.classified(rows.where("held_out"), *trained)
    right = found.where(F.col("licence").eqNullSafe(F.element_at(names, F.col("label").cast("int") + 1))).count()
    assert right >= 0.9 * found.count()


@pytest.mark.parametrize(
    ("line", "licence"),
    [
        ("This library is free software, under the GNU Lesser General Public License, version 2.1.", "lgpl"),
        ("The server is licensed under the GNU Affero General Public License, version 3.", "agpl"),
        ("Released under CC0 1.0.", "cc0"), ("Released under the ISC License.", "isc"),
        ("This program is made available under the terms of the Eclipse Public License 2.0.", "epl"),
        ("Licensed under the Microsoft Public License.", "unknown"), ("Her driving licence was sent by post.", None),
    ],
)
def test_families(spark, trained, line, licence):
    rows = spark.createDataFrame([(line,)], "paragraph string")
    assert licences.classified(rows, *trained).first().licence == licence


def test_documents(spark, texts, odd_texts):
    # Made-up documents around real notices.
    values = [
        *odd_texts,
        "Some text.\nLicensed under the Apache License, Version 2.0.", "Released under the MIT License.\nAnd more.\nLicensed under CC BY-NC 4.0.",
        "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY 4.0.", "He is licensed to drive a bus under supervision.",
    ]
    rows = {r.doc_id: r for r in licences.with_licences(texts(*values, extra=True)).collect()}
    n = len(odd_texts)
    assert len(rows) == len(values) and all(rows[i].licences == [] and rows[i].probability is None for i in range(n))
    assert [rows[n + i].licences for i in range(5)] == [["apache"], ["cc-by-nc", "mit"], ["gpl"], ["cc-by"], []]
    assert licences.with_licences(texts()).count() == 0
