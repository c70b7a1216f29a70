"""Only complete JSON objects in double quotes count as messages.  All texts are made up for the test."""

from __future__ import annotations

from tallow.functions.messages import rejection_reason


def test_incomplete_json_is_malformed(spark):
    good = ['{"card_id":"x"}', '{"card_id":"x"} ', '{"card_id":"it\'s"}', '{"card_id":5}']
    bad = ['{"card_id":"x"}]', '{"card_id":"x"}] rest', "{'card_id':'x'}", '{"card_id":"x"}{}', '{"card_id"', "[]", ""]
    rows = spark.createDataFrame([(v,) for v in good + bad], "value string").select("value", rejection_reason("value").alias("why"))
    assert {r.value: r.why for r in rows.collect()} == {v: None for v in good} | {v: "malformed" for v in bad}
