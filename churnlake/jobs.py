"""Every query and job of the lake by name, for the command line and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnlake.plans import (
    conforming,
    corrections,
    daily,
    data_quality,
    forecast,
    groups,
    identity,
    landing,
    lifecycle,
    master_data,
    star,
    trends,
)
from churnlake.streaming import arrivals_stream, batch_totals, landing_stream, watch

Query = Callable[..., DataFrame]

JOBS: dict[str, Query] = {
    "daily_refresh": daily.daily_refresh,
    "abandonment_forecast": forecast.abandonment_forecast,
    "customer_360": lifecycle.customer_360,
    "dim_customer": lifecycle.dim_customer,
    "fact_abandonment": lifecycle.fact_abandonment,
    "fact_reactivation": lifecycle.fact_reactivation,
    "activity_gaps": lifecycle.activity_gaps,
    "activity_episodes": lifecycle.activity_episodes,
    "at_risk_customers": lifecycle.at_risk_customers,
    "status_by_segment": lifecycle.status_by_segment,
    "abandonment_by_city": lifecycle.abandonment_by_city,
    "abandonment_by_age_band": lifecycle.abandonment_by_age_band,
    "abandonment_by_tenure_band": lifecycle.abandonment_by_tenure_band,
    "reactivation_by_segment": lifecycle.reactivation_by_segment,
    "gap_length_distribution": lifecycle.gap_length_distribution,
    "latest_balance": lifecycle.latest_balance,
    "status_transition_matrix": lifecycle.status_transition_matrix,
    "channel_mix_by_status": lifecycle.channel_mix_by_status,
    "monthly_returns": lifecycle.monthly_returns,
    "cohort_retention": lifecycle.cohort_retention,
    "segment_migration": lifecycle.segment_migration,
    "channel_shift_before_abandonment": lifecycle.channel_shift_before_abandonment,
    "monthly_activity_trend": trends.monthly_activity_trend,
    "customer_monthly_activity": trends.customer_monthly_activity,
    "channel_type_cube": trends.channel_type_cube,
    "approx_monthly_active_customers": trends.approx_monthly_active_customers,
    "approx_daily_active_customers": trends.approx_daily_active_customers,
    "approx_amount_quantiles_by_segment": trends.approx_amount_quantiles_by_segment,
    "raw_to_typed": conforming.raw_tables_to_typed,
    "raw_to_typed_transactions": conforming.raw_to_typed_transactions,
    "raw_to_typed_customers": conforming.raw_to_typed_customers,
    "conform_legacy_batches": conforming.conform_legacy_batches,
    "batch_stage_counts": conforming.batch_stage_counts,
    "typed_to_star": star.typed_to_star,
    "dim_time": star.dim_time,
    "dim_channel": star.dim_channel,
    "dim_transaction_type": star.dim_transaction_type,
    "fact_transactions": star.fact_transactions,
    "star_view": star.star_view,
    "executive_dashboard": star.executive_dashboard,
    "batch_slice": star.batch_slice,
    "batch_reconciliation": star.batch_reconciliation,
    "customer_master_upsert": master_data.customer_master_upsert,
    "customer_history": master_data.customer_history,
    "movements_with_past_segment": master_data.movements_with_past_segment,
    "unify_customer_ids": identity.unify_customer_ids,
    "behaviour_groups": groups.behaviour_groups,
    "batch_alerts": data_quality.batch_alerts,
    "master_conflicts": master_data.master_conflicts,
    "normalize_customer_text": master_data.normalize_customer_text,
    "validate_customers": master_data.validate_customers,
    "validate_transactions": data_quality.validate_transactions,
    "duplicate_movements": data_quality.duplicate_movements,
    "orphan_movements": data_quality.orphan_movements,
    "late_arrivals": data_quality.late_arrivals,
    "partition_stats": data_quality.partition_stats,
    "landing_to_raw": landing.landing_to_raw,
    "malformed_rows": landing.malformed_rows,
    "restate_corrected_batches": corrections.restate_corrected_batches,
    "stream_landing": landing_stream.stream_landing,
    "stream_arrivals": arrivals_stream.stream_arrivals,
    "streaming_batch_totals": batch_totals.streaming_batch_totals,
    "streaming_abandonment_watch": watch.streaming_abandonment_watch,
}


def run(spark: SparkSession, name: str, folder: str, **parameters) -> DataFrame:
    """Run job ``name`` over the source tables in ``folder`` with keyword ``parameters``."""
    if name not in JOBS:
        raise ValueError(f"unknown job {name!r}; known: {', '.join(sorted(JOBS))}")
    return JOBS[name](spark, folder, **parameters)
