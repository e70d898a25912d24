"""Tests for the lookups used during a load: owner date ranges and stored keys."""

from __future__ import annotations

from daybook.plans.ingest.shared import SHARED_FEED
from daybook.plans.loading import stored_keys
from daybook.plans.loading.windowed import make_owner_range_filter
from daybook.plans.windows.ranges import resolve_windows
from daybook.schemas import RUN_WINDOWS
from daybook.settings import RUN_DAY
from daybook.sources.warehouse import Warehouse
from tests.support import tables as t
from tests.support.compare import assert_rows, configured


def test_small_range_lookup_is_broadcast_without_salting(spark):
    windows_df = t.make_df(
        spark, RUN_WINDOWS, [t.window(1, "shared", "2023-07-01", "today")]
    )
    entries_df = spark.range(3).selectExpr("id AS owner_id", "id AS record_id")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        flagged_df = make_owner_range_filter(resolve_windows(windows_df, RUN_DAY))(
            SHARED_FEED, entries_df
        )
        plan = flagged_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "_salt" not in plan
    assert_rows(
        flagged_df.select("owner_id", "admitted"), [(0, False), (1, True), (2, False)]
    )


def test_key_bucket_size_stays_bounded_as_table_grows(spark, output_dir, monkeypatch):
    warehouse = Warehouse(spark, output_dir)
    for size in (1 << 28, 3 << 30, 1 << 36):
        monkeypatch.setattr(warehouse, "size", lambda table, size=size: size)
        assert (
            size
            / stored_keys._compute_bucket_count(
                SHARED_FEED.loaded, warehouse, at_least=12
            )
            <= 32 << 20
        )
