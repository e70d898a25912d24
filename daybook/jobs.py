"""Registry of jobs by name, used by the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from daybook.plans import refresh
from daybook.plans.categories import review
from daybook.plans.exchange import files
from daybook.plans.ingest import checks, drift, typed_tables
from daybook.plans.ledger import ambiguity, effects, matching, reconciliation, update
from daybook.plans.loading import (
    audit,
    backlog,
    fetching,
    history,
    incremental,
    purge,
    revisions,
    windowed,
)
from daybook.plans.marts import rebuild, skis, vitals
from daybook.plans.models import (
    anomalies,
    category_prediction,
    forecast,
    match_scores,
    merchants,
    resting_rate,
    segments,
    ski_detection,
)
from daybook.plans.reports import (
    dashboard,
    health,
    population,
    sharing,
    skiing,
    spending,
    training,
)
from daybook.plans.windows import ranges
from daybook.streaming import loads, money, totals

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        typed_tables.bank_ingest,
        typed_tables.shared_expense_ingest,
        typed_tables.activity_ingest,
        typed_tables.daily_series_ingest,
        typed_tables.heart_zone_ingest,
        typed_tables.sleep_ingest,
        typed_tables.ingest_rejects,
        checks.page_completeness,
        checks.date_coverage,
        checks.expense_share_check,
        drift.payload_schema_drift,
        review.categorize_by_priority,
        review.rule_usage,
        review.map_shared_category,
        review.uncategorized_names,
        incremental.bank_incremental_load,
        incremental.shared_expense_incremental_load,
        incremental.activity_incremental_load,
        incremental.daily_series_incremental_load,
        incremental.heart_incremental_load,
        incremental.sleep_incremental_load,
        windowed.loads_by_owner_window,
        backlog.bank_load_by_batch,
        revisions.bank_upsert_latest,
        revisions.expense_change_merge,
        revisions.recategorize_stored,
        purge.unlinked_account_purge,
        history.expense_version_history,
        audit.high_water_marks,
        audit.merge_audit,
        audit.conflicting_transactions,
        audit.missed_late_transactions,
        audit.wearable_gaps,
        fetching.next_fetch_plan,
        refresh.full_refresh,
        refresh.scheduled_refresh,
        matching.settlement_match,
        matching.settlement_anti_join,
        matching.inflow_netting,
        matching.share_substitution,
        matching.unmatched_paid_expenses,
        reconciliation.reconciled_ledger,
        reconciliation.shares_paid_by_others,
        effects.stage_audit,
        effects.ledger_share_comparison,
        update.settled_transfer_ids,
        update.ledger_incremental_update,
        update.ledger_revision_update,
        ambiguity.match_clusters,
        ambiguity.one_to_one_matching,
        files.json_folder_scan,
        files.csv_typed_round_trip,
        files.csv_scan_inferred,
        files.multi_account_scan,
        rebuild.marts_by_owner_window,
        skis.ski_mart,
        vitals.vitals_mart,
        anomalies.unusual_transactions,
        category_prediction.learned_transaction_category,
        forecast.weekly_spend_forecast,
        match_scores.learned_match_scores,
        merchants.merchant_name_groups,
        merchants.suggested_name_rules,
        resting_rate.resting_rate_model,
        segments.owner_spend_segments,
        ski_detection.learned_ski_detection,
        dashboard.dashboard_tiles,
        dashboard.daily_owner_summary,
        health.latest_vitals,
        health.vitals_daily_pivot,
        health.vitals_rolling_baseline,
        health.sleep_heart_correlation,
        health.body_trend,
        population.approx_spend_quantiles,
        population.approx_active_owners,
        population.approx_frequent_merchants,
        population.approx_vitals_standing,
        sharing.group_running_balance,
        sharing.expense_circles,
        skiing.ski_season_metrics,
        skiing.ski_season_progress,
        skiing.ski_trips,
        spending.trailing_spend_metrics,
        spending.weekly_category_spend,
        spending.recent_transactions,
        spending.monthly_cash_flow,
        spending.spend_period_rollup,
        spending.trailing_spend_history,
        spending.recurring_charges,
        training.weekly_training_summary,
        training.sleep_after_activity,
        training.activity_with_latest_vitals,
        ranges.resolve_date_bounds,
        ranges.date_range_chunks,
        ranges.date_dimension,
        loads.stream_bank_load,
        loads.stream_shared_expense_load,
        loads.stream_fitness_load,
        money.stream_settlement_match,
        money.stream_reconciled_ledger,
        totals.stream_latest_vitals,
        totals.stream_weekly_spend,
        totals.stream_ski_totals,
    )
}
