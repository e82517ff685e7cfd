"""Lookups stored by order item are joined in place, and replaced as a whole."""

from __future__ import annotations

import re

import pytest

from stocknet import jobs
from stocknet.sources.lookups import store_by_order
from tests.test_plans import plan_text


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_only_the_orders_are_shuffled(spark, data_dir, no_broadcast):
    text = plan_text(jobs.enrich_order_history(spark, str(data_dir / "sf0.001")))
    tree = text.split("\n\n")[0]
    assert tree.count("SortMergeJoin") == 2
    assert len(re.findall(r"\bExchange\b", tree)) == 1, tree


def test_a_lookup_is_replaced_as_a_whole(spark, no_broadcast):
    schema = "customer_order_number string, customer_order_position string, delivery_plant string"
    old = store_by_order(spark.createDataFrame([("1", "10", "A"), ("2", "10", "A"), (None, None, "A")], schema), "plants_of_items", 4)
    assert spark.table("plants_of_items").count() == 3
    store_by_order(spark.createDataFrame([("1", "10", "B")], schema), "plants_of_items", 4)
    assert [r["delivery_plant"] for r in spark.table("plants_of_items").collect()] == ["B"]
    assert old.count() == 3  # a reader that began before goes on with the old rows
    orders = spark.createDataFrame([("1", "10"), ("3", "10")], "customer_order_number string, customer_order_position string")
    joined = orders.repartition(4, *orders.columns).join(spark.table("plants_of_items"), orders.columns, "left")
    assert len(re.findall(r"\bExchange\b", plan_text(joined).split("\n\n")[0])) == 1
    assert {r["customer_order_number"]: r["delivery_plant"] for r in joined.collect()} == {"1": "B", "3": None}
