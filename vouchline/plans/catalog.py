"""Registry of analyses that run on a folder of tables as ``analysis(spark, source)``, indexed by topic and by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from vouchline.plans.fraud import bursts, claims, grants, scorecard
from vouchline.plans.history import as_of, erasure, leads, members, rewards
from vouchline.plans.incremental import profile, referrals
from vouchline.plans.models import anomalies, predictions, segments
from vouchline.plans.network import groups, sponsorship
from vouchline.plans.profiling import approximate, dataset, relations, typed, values
from vouchline.plans.programme import conversion, outcomes, reach
from vouchline.plans.quality import deliveries, keys, loading, reconciliation, timing
from vouchline.plans.report import (
    counts,
    explanations,
    local_times,
    publishing,
    variants,
)
from vouchline.plans.steps import joining, measuring, reading, ruling

type Analysis = Callable[..., DataFrame]

ANALYSES_BY_TOPIC: dict[str, tuple[Analysis, ...]] = {
    "The validation report": (
        publishing.referral_report,
        publishing.strict_referral_report,
        publishing.deduplicated_report,
        variants.declared_layout_report,
        variants.point_in_time_report,
        publishing.report_monthly_partitions,
        counts.stage_row_counts,
        explanations.enriched_referrals,
        explanations.referral_rule_flags,
        explanations.transaction_after_referral,
        explanations.violation_flags,
        explanations.rule_option_impact,
        explanations.review_sample,
        local_times.timezone_fallback_times,
        local_times.blank_time_causes,
        local_times.month_boundary_verdicts,
    ),
    "Profiling": (
        dataset.dataset_profile,
        typed.profile_data_types,
        typed.profile_typed_ranges,
        typed.profile_typed_tables,
        values.profile_top_values,
        values.profile_value_shapes,
        values.profile_monthly_drift,
        values.report_profile,
        relations.foreign_key_discovery,
        relations.column_dependencies,
        approximate.approx_dataset_profile,
        approximate.approx_hot_join_keys,
    ),
    "Loading and data quality": (
        loading.typed_tables_load,
        loading.unreadable_cells,
        deliveries.referral_csv_ingest,
        deliveries.csv_delivery_audit,
        keys.join_coverage,
        keys.duplicate_key_audit,
        keys.ambiguous_current_rows,
        timing.club_timezone_conflicts,
        timing.late_arrival_audit,
        reconciliation.grant_reconciliation,
        reconciliation.referred_transaction_share,
    ),
    "Histories": (
        members.current_users,
        members.user_history_versions,
        as_of.member_participation,
        erasure.deleted_member_erasure,
        rewards.current_reward_logs,
        rewards.month_end_grant_state,
        leads.lead_status_transitions,
    ),
    "Incremental tables": (
        referrals.referrals_upsert,
        referrals.report_incremental_refresh,
        referrals.verdict_changes,
        profile.profile_incremental_merge,
    ),
    "Fraud screening": (
        scorecard.rule_failure_breakdown,
        scorecard.referrer_scorecard,
        claims.shared_transactions,
        claims.repeated_referee_claims,
        claims.self_referrals,
        bursts.referral_bursts,
        grants.reward_grant_anomalies,
        grants.reward_clawbacks,
    ),
    "Networks": (
        groups.fraud_rings,
        groups.duplicate_member_accounts,
        sponsorship.referral_chains,
        sponsorship.referral_cycles,
        sponsorship.referrer_risk_propagation,
    ),
    "Programme performance": (
        outcomes.reward_exposure,
        outcomes.validity_rollup,
        outcomes.source_funnel,
        outcomes.top_referrers_by_club,
        conversion.conversion_cohorts,
        conversion.pending_referral_ageing,
        conversion.approx_payment_lag_quantiles,
        reach.approx_referee_reach,
    ),
    "Models": (
        predictions.invalid_referral_model,
        predictions.referral_success_model,
        segments.referrer_segments,
        anomalies.referrer_anomaly_scores,
    ),
    "Single steps": (
        reading.cleaned_referrals,
        reading.distinct_referrals,
        reading.flag_readings,
        reading.number_readings,
        reading.date_readings,
        reading.instant_readings,
        reading.printed_instants,
        reading.title_cased_labels,
        reading.stripped_labels,
        reading.local_payment_times,
        reading.export_sizes,
        reading.available_export_sizes,
        joining.latest_users,
        joining.latest_leads,
        joining.latest_reward_logs,
        joining.members_as_referrers,
        joining.referrals_with_status,
        joining.referrals_with_reward,
        joining.referrals_with_decision,
        joining.referrals_with_payment,
        joining.referrals_with_referrer,
        joining.referrals_with_lead,
        joining.source_categories,
        joining.reward_day_readings,
        joining.printed_reward_days,
        joining.payment_zones,
        joining.borrowed_zones,
        joining.numbered_referrals,
        joining.unnumbered_report,
        ruling.has_reward_outcomes,
        ruling.is_successful_outcomes,
        ruling.has_transaction_outcomes,
        ruling.is_paid_outcomes,
        ruling.is_new_transaction_outcomes,
        ruling.same_month_outcomes,
        ruling.membership_active_outcomes,
        ruling.referrer_not_deleted_outcomes,
        ruling.reward_granted_outcomes,
        ruling.valid_rewarded_outcomes,
        ruling.valid_unrewarded_outcomes,
        ruling.verdict_outcomes,
        ruling.verdict_totals,
        measuring.column_null_counts,
        measuring.column_percentages,
        measuring.column_distinct_counts,
        measuring.column_text_ranges,
        measuring.column_samples,
        measuring.table_profile,
        measuring.history_profiles,
        measuring.dataset_summary,
    ),
}

ANALYSES: dict[str, Analysis] = {
    analysis.__name__: analysis
    for topic in ANALYSES_BY_TOPIC.values()
    for analysis in topic
}
