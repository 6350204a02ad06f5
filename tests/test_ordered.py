"""Tests for running aggregates and the operators built on them, against brute-force implementations."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support.compare import nulls_first, collect_sorted_rows, run_sql
from tests.support.tables import deliver_records
from tillstream.operators.ordered import (
    first_after,
    max_before,
    order_rows,
    last_before,
    count_before,
    sum_before,
)
from tillstream.plans.payments.reports import tx_match_one_to_one, unmatched_tx_reasons


@pytest.mark.parametrize(
    "keys", [["hot", "hot", None, None, "a", "b"], list(map(str, range(99)))]
)
def test_running_aggregates_match_brute_force(spark, keys):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(keys),
            rng.randint(-5, 5),
            seq,
            rng.choice([None] * 20 + [seq % 17]),
        )
        for seq in rng.sample(range(-9999, 9999), 900)
    ]
    events = spark.createDataFrame(
        rows, "key string, event_time bigint, seq bigint, value bigint"
    )
    result = order_rows(events, ["key"]).add(
        total=sum_before("value"),
        greatest=max_before("value"),
        last=last_before("value"),
        following=first_after("value"),
    )
    expected = []
    for _, group in groupby(sorted(rows, key=nulls_first), key=lambda row: row[0]):
        group = list(group)
        for index, row in enumerate(group):
            preceding = [other[3] for other in group[:index] if other[3] is not None]
            following = [
                other[3] for other in group[index + 1 :] if other[3] is not None
            ]
            nearest_values = (preceding or [None])[-1], (following or [None])[0]
            expected.append(
                (*row, sum(preceding), max(preceding, default=None), *nearest_values)
            )
    assert (result.is_hot is not None) == ("hot" in keys)
    assert collect_sorted_rows(result.rows) == expected


def test_hot_key_with_identical_timestamps_is_split_into_small_slices(spark):
    num_rows = 90_000
    events = spark.range(num_rows).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "0L AS event_time", "id AS seq"
    )
    ordered = order_rows(events, ["key"])
    max_slice_size = (
        ordered.sliced.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < num_rows / 10
    numbered = ordered.add(earlier=count_before()).rows
    assert numbered.filter("key = -1 AND earlier = seq div 3").count() == num_rows / 3


def test_payment_and_receipt_with_equal_time_and_seq_are_matched(spark, tmp_path):
    deliver_records(tmp_path, "order_log", [(1, "pay", "a", 100)])
    deliver_records(tmp_path, "receipt_log", [("a", "card", 100)])
    assert collect_sorted_rows(unmatched_tx_reasons(spark, str(tmp_path))) == []


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_one_to_one_matching_equals_greedy_reference(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    filter_and_sort_sql = (
        "WHERE tx_id <> '' AND event_time IS NOT NULL ORDER BY event_time, seq"
    )
    unmatched_receipts = {}
    for receipt in run_sql(
        f"FROM receipt_log {filter_and_sort_sql}", data_dir
    ).to_pylist():
        unmatched_receipts.setdefault(receipt["tx_id"], []).append(receipt)

    expected = []
    for payment in run_sql(
        f"FROM order_log {filter_and_sort_sql}", data_dir
    ).to_pylist():
        payment_fields = (payment["tx_id"], payment["seq"], payment["order_id"])
        for receipt in unmatched_receipts.get(payment["tx_id"], []):
            lag = receipt["event_time"] - payment["event_time"]
            if abs(lag) <= 5:
                unmatched_receipts[payment["tx_id"]].remove(receipt)
                expected.append(("matched", *payment_fields, receipt["seq"], lag))
                break
        else:
            expected.append(("unmatched_pay", *payment_fields, None, None))
    for tx_id, receipts in unmatched_receipts.items():
        expected += [
            ("unmatched_receipt", tx_id, None, None, row["seq"], None)
            for row in receipts
        ]

    assert collect_sorted_rows(tx_match_one_to_one(spark, data_dir)) == sorted(
        expected, key=nulls_first
    )
