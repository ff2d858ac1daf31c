"""Refreshing stored last order times, and jobs that read the published accounts."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from cohortrec.config import DEFAULT
from cohortrec.operators import audits
from cohortrec.plans import accounts, extraction
from cohortrec.sources.tables import load_sources


def test_statuses_of_hand_written_accounts(spark):
    at = lambda year, second=0: datetime(year, 5, 1, 0, 0, second, tzinfo=timezone.utc)
    stored = spark.createDataFrame(
        [(1, "a", at(2023)), (2, "a", None), (3, None, at(2023)), (4, "a", at(2022)), (5, "a", at(2024)), (6, "a", None)],
        "user_id bigint, business_segment string, last_order_time timestamp")
    orders = spark.createDataFrame(
        [(1, at(2023)), (1, at(2021)), (2, at(2023)), (4, at(2023)), (5, at(2023, 1)), (None, at(2025)), (9, at(2023))],
        "user_id bigint, order_date timestamp")
    found = {r["user_id"]: tuple(r)[3:] for r in audits.compare_order_times(audits.last_order_times(stored, orders)).collect()}
    assert found == {
        1: ("same", True, True), 2: ("missing", False, True), 3: ("no_orders", True, False),
        4: ("stale", False, True), 5: ("ahead", False, True), 6: ("same", False, False)}


def test_jobs_read_the_published_accounts(spark, smoke_dir):
    config = DEFAULT.replace(refreshed_accounts=True)
    if accounts._published(spark, smoke_dir).read(spark) is None:
        with pytest.raises(ValueError, match="run refresh_last_order_times"):
            extraction.build_ratings(spark, smoke_dir, config)
    first = accounts.refresh_last_order_times(spark, smoke_dir).collect()
    assert {"same", "stale"} <= {r["status"] for r in first}
    given, published = load_sources(spark, smoke_dir), accounts.refreshed_accounts(spark, smoke_dir)
    assert published.schema == given.buyer_accounts.schema and published.count() == given.buyer_accounts.count() == len(first)
    again = audits.compare_order_times(audits.last_order_times(published, given.buyer_orders))
    assert {r["status"] for r in again.collect()} == {"same"}
    active = {r["user_id"] for r in first if r["is_active"]}
    rated = {r["user_id"] for r in extraction.build_ratings(spark, smoke_dir, config).select("user_id").distinct().collect()}
    assert rated and rated <= active
