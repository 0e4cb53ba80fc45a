"""Catalog documents with fields of their own, and lines that are almost valid JSON."""

import json

from skymatch.plans import documents
from skymatch.sources import writers
from skymatch.sources import documents as sources

# Made-up lines, most of them damaged on purpose.
LINES = [
    '{"_id": "a", "loc": {"type": "Point", "coordinates": [1, 2.5]}, "remark": "x y", "n": 1.50}',
    '{"_id": "b", "loc": {"coordinates": ["10", "20"]}}', '{"_id": "c"} tail', '{"_id": "c"}}', '{"_id": "c"}]', "{'_id': 'c'}",
    '{"_id": "d", "_id": "e", "remark": {"by": "me", "tags": [{"deep": 1}], "none": null}}', '[{"_id": "f"}]', "7", "", " \n",
    '{"_id": "g"}, {"_id": "h"}', '{"_id": "i",}', '{_id: "j"}', '\t{"_id": true, "Remark": false} ', '{"_id": 01}', None,
]


def is_object(line):
    try:
        return isinstance(json.loads(line or ""), dict)
    except ValueError:
        return False


def test_only_whole_json_objects_are_valid(spark):
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(LINES)], "file_name string, line_no int, doc string")
    valid = {r["line_no"] for r in sources.parse_documents(lines).where("_valid").collect()}
    assert valid == {i for i, line in enumerate(LINES) if is_object(line)}
    reasons = {r["line_no"]: r["reason"] for r in sources.document_problems(lines, keep=("line_no",)).collect()}
    assert reasons[1] == "no_loc" and 0 not in reasons and reasons[2] == "corrupt"


def test_every_field_can_be_queried_and_is_listed(spark, scratch_dir):
    rows = [("f", i, line) for i, line in enumerate(LINES) if line is not None]
    spark.createDataFrame(rows, "file_name string, line_no int, doc string").write.parquet(f"{scratch_dir}/catalog_docs.parquet")
    listed = {(r["field"], r["type"]): r["documents"] for r in documents.documents_whole_load(spark, scratch_dir, "whole_test").collect()}
    assert listed == {
        ("_id", "string"): 3, ("_id", "boolean"): 1, ("loc", "object"): 2, ("loc.type", "string"): 1, ("loc.coordinates", "array"): 2,
        ("remark", "string"): 1, ("n", "number"): 1, ("remark", "object"): 1, ("remark.by", "string"): 1, ("remark.tags", "array"): 1,
        ("remark.none", "null"): 1, ("Remark", "boolean"): 1,
    }
    found = spark.sql("SELECT line_no, document:remark.by::string AS author, document:n::double AS n, doc FROM whole_test WHERE line_no IN (0, 6)").collect()
    assert {(r.line_no, r.author, r.n, r.doc) for r in found} == {(0, None, 1.5, LINES[0]), (6, "me", None, LINES[6])}


def test_a_replaced_table_keeps_its_identity(spark):
    writers.replace_catalog(spark.range(3), "replace_test")
    spark.sql("ALTER TABLE replace_test SET TBLPROPERTIES ('kept' = 'yes')")
    writers.replace_catalog(spark.range(5), "replace_test")
    assert spark.table("replace_test").count() == 5
    # A table that had been dropped in between would have lost its property.
    assert spark.sql("SHOW TBLPROPERTIES replace_test ('kept')").first()["value"] == "yes"
    writers.replace_catalog(spark.range(2).selectExpr("id", "id AS other"), "replace_test")
    assert spark.table("replace_test").columns == ["id", "other"]
