"""Publishing a dictionary while servers read it, and what changes between two dictionaries."""

import json
import os

import pytest
from pyspark.sql import functions as F

from storepulse.operators.candidates import document_changes
from storepulse.plans.candidates import merged_candidate_documents
from storepulse.sources import sinks


def _lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def _read(spark, root, version):
    return sorted(r.value for r in sinks.read_version(spark, root, version).collect())


def test_readers_see_the_old_dictionary_or_the_new_one(spark, tmp_root):
    assert sinks.current_version(spark, tmp_root, "words") is None
    sinks.publish_version(_lines(spark, "a", "b"), tmp_root, "words")
    sinks.publish_version(_lines(spark, "x"), tmp_root, "words2")
    old = sinks.current_version(spark, tmp_root, "words")
    broken = _lines(spark, "c", "d").select(F.raise_error("no disk").cast("string").alias("line"))
    with pytest.raises(Exception, match="no disk"):
        sinks.publish_version(broken, tmp_root, "words")
    assert sinks.current_version(spark, tmp_root, "words") == old and old.version == 1
    sinks.publish_version(_lines(spark, "c"), tmp_root, "words")
    new = sinks.current_version(spark, tmp_root, "words")
    assert (_read(spark, tmp_root, old), _read(spark, tmp_root, new), new.version) == (["a", "b"], ["c"], 2)
    assert _read(spark, tmp_root, sinks.current_version(spark, tmp_root, "words2")) == ["x"]


def _document(key, score, items=(1, 2)):
    return json.dumps({"key": key, "methods": [{"methodName": "base", "relatedSkus": [{"skuId": i, "relatedScore": score} for i in items]}]})


def test_changes_turn_the_old_dictionary_into_the_new_one(spark):
    old = {"same": _document("same", 1), "spelled": _document("spelled", 2), "order": _document("order", 1),
           "gone": _document("gone", 1), "text": "no json"}
    new = {"same": old["same"], "spelled": '{"methods": [{"relatedSkus": [{"relatedScore": 2.0, "skuId": 1}, {"relatedScore": 2e0, "skuId": 2}], '
           '"methodName": "base"}], "key": "spelled"}', "order": _document("order", 1, (2, 1)), "more": _document("more", 1), "text": "no json!"}
    frame = lambda d: spark.createDataFrame(list(d.items()), "key string, document string")
    got = {r.key: (r.change, r.document) for r in document_changes(frame(old), frame(new)).collect()}
    assert got == {"order": ("replace", new["order"]), "gone": ("remove", None), "more": ("add", new["more"]), "text": ("replace", "no json!")}
    assert document_changes(frame(new), frame(new)).count() == 0
