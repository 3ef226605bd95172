"""Tests for the serving layer: key-value profiles, documents and file exports."""

import json
import math

import pytest

from tests.support import records, collect_sorted_rows
from tillwatch.plans.documents import exports
from tillwatch.plans.keyvalue import profiles, replicas
from tillwatch.plans.medallion.silver import Silver
from tillwatch.sources.raw import read_raw


def drop_null_fields(value):
    if isinstance(value, dict):
        return {
            key: drop_null_fields(item)
            for key, item in value.items()
            if item is not None
        }
    return (
        [drop_null_fields(item) for item in value] if isinstance(value, list) else value
    )


def test_replicas_converge_after_repair(spark, shop, lake):
    report_df = replicas.replica_reconciliation(spark, shop, lake)
    replica_count = (
        read_raw(spark, shop, "replica_entries")
        .select("replica_name")
        .distinct()
        .count()
    )
    divergence_df = replicas.measure_divergence(lake.table(replicas.REPAIRED).read())
    assert collect_sorted_rows(divergence_df) == [
        (*row[:3], replica_count, 0, 0) for row in collect_sorted_rows(report_df)
    ]


def test_rejected_orders_preserve_raw_json(spark, shop, lake):
    exports.order_validation(spark, shop, lake)
    rejected_df = lake.table(exports.ORDERS).read().where("quality_reason IS NOT NULL")
    reasons = dict(
        collect_sorted_rows(rejected_df.select("raw_json", "quality_reason"))
    )
    assert (reasons["{'total': 1}"], reasons["[]"]) == ("INVALID_JSON", "NOT_AN_OBJECT")
