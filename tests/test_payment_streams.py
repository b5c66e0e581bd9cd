"""The streams over orders and payments parse only messages that may be of their tables."""

import pytest
from dimkeeper.streaming import jobs


@pytest.mark.parametrize("text, found", [
    ('{"table":"payment_info"}', True), ('{"table":"payment\\u005finfo"}', True), ('{"table":"order_info","data":{"a":"\\n"}}', False)])
def test_a_table_is_found_however_its_name_is_written(spark, text, found):
    assert spark.createDataFrame([(text,)], "text string").where(jobs.may_name("payment_info")).count() == found


@pytest.mark.parametrize("stream", [jobs.paid_order_lines, jobs.unpaid_orders])
def test_messages_are_looked_at_before_they_are_parsed(spark, capsys, stream):
    changes = spark.readStream.format("rate").load().selectExpr(
        "value AS seq", "0 AS topic_partition", "value AS topic_offset", "timestamp AS arrived_at", "cast(cast(value AS string) AS binary) AS value")
    stream(changes).explain()
    plan = capsys.readouterr().out
    assert "Contains" in plan and "payment_info" in plan
