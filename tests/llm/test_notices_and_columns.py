"""Licence notices by name, columns that clash with those an operator adds, and the better of two placements."""

from __future__ import annotations

import pytest

from campaignkit.llm import license_scan, sharding

NOTICES = {
    "Creative Commons Attribution-NonCommercial 4.0": ["cc-by-nc"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": ["cc-by-nc-sa"],
    "Text under Attribution-ShareAlike 4.0": ["cc-by-sa"],
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["cc-by"],
    "made available under the terms of the Eclipse Public License 2.0": ["epl"],
    "// SPDX-License-Identifier: MIT": ["mit"],
    "# SPDX-License-Identifier: Apache-2.0": ["apache"],
    "creative commons and attribution": [],
    "": [],
    None: [],
}


@pytest.mark.parametrize("alone", [True, False])
def test_license_names(spark, alone):
    """The index depends on how rare words are in the table, the labels don't."""
    filler = [] if alone else [("international license terms made available " * 3,)] * 50
    docs = spark.createDataFrame([(t,) for t in NOTICES] + filler, "text string").withColumnRenamed("text", "words")
    found = license_scan.find_licenses(docs, "words").collect()
    assert {r["words"]: [m["label"] for m in r["licenses"]["matches"]] for r in found if r["words"] in NOTICES} == NOTICES


def test_placement_never_gets_worse(spark):
    """Few large groups that compete for room: the result cuts no more links than the first placement by hash."""
    members = spark.range(400).selectExpr("id AS row", "id % 7 AS link")
    placed = sharding.propagate(members, members, 60, 4)

    def cut(places):
        return members.join(places, "row").groupBy("link", "shard").count().groupBy("link") \
            .agg({"count": "max"}).agg({"max(count)": "sum"}).first()[0]

    assert cut(placed) >= cut(members.selectExpr("row", "CAST(pmod(xxhash64(row), 4) AS int) AS shard"))
