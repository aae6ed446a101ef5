"""Registry of all jobs, used by notebooks and the CLI."""

from daybook.plans.careers.residency import (
    career_stages,
    occupation_month_end_headcount,
    occupation_timeline,
    residency_origins,
    residency_projection_backtest,
    stated_vs_inferred_occupation,
)
from daybook.plans.daily.snapshot import user_snapshot
from daybook.plans.daily.tables import (
    profile_daily,
    profile_daily_inferred,
    status_daily,
    status_daily_corrected,
    status_daily_inferred,
)
from daybook.plans.general.events import event_state_daily
from daybook.plans.general.orders import order_priority_periods, shipment_point_in_time
from daybook.plans.history.semesters import (
    cohort_status,
    exam_milestones,
    semester_calendar_users,
    semester_segments,
)
from daybook.plans.history.validity import (
    profile_history,
    resolved_intervals,
    study_intervals,
    validity_intervals,
)
from daybook.plans.learning.career_paths import true_career_path_inference
from daybook.plans.learning.graduation import impute_graduation_year
from daybook.plans.learning.job_titles import occupation_text_groups
from daybook.plans.learning.occupation_reader import occupation_from_text
from daybook.plans.learning.physician_switch import predict_physician_switch
from daybook.plans.learning.segments import career_path_clusters
from daybook.plans.maintenance.compaction import stored_table_compaction
from daybook.plans.maintenance.daily_tables import (
    career_rule_restatement,
    lookup_change_restatement,
    profile_daily_inferred_refresh,
    profile_daily_refresh,
    publish_daily_tables,
    status_daily_backfill,
    status_daily_inferred_refresh,
    status_daily_refresh,
)
from daybook.plans.maintenance.erasure import closed_account_erasure
from daybook.plans.maintenance.schedule import scheduled_maintenance
from daybook.plans.maintenance.version_tables import (
    feed_upsert,
    validity_intervals_merge,
)
from daybook.plans.profiles.blanks import carry_forward_versions, profile_completeness
from daybook.plans.profiles.edits import (
    attribute_change_log,
    edit_sessions,
    save_activity_by_status,
    time_to_physician,
)
from daybook.plans.profiles.specialities import (
    speciality_month_end_rollup,
    speciality_steady_state,
    speciality_switches,
    top_specialities_by_status,
)
from daybook.plans.profiles.study_plans import (
    exam_day_candidates,
    exam_postponements,
    stage_status_crosstab,
)
from daybook.plans.quality.log_checks import (
    busy_accounts,
    duplicate_day_ranges,
    misdated_versions,
    version_gaps,
    version_log_validation,
)
from daybook.plans.quality.lookup_checks import dangling_references, exam_date_check
from daybook.plans.quality.result_checks import (
    daily_table_reconciliation,
    status_rule_fix_impact,
    unknown_status_causes,
)
from daybook.plans.sketches.frequent_texts import approx_frequent_occupation_texts
from daybook.plans.sketches.lifetimes import approx_version_lifetimes
from daybook.plans.sketches.reach import approx_status_reach
from daybook.plans.statuses.beliefs import bitemporal_status_history
from daybook.plans.statuses.headcounts import status_headcount_daily, status_stock_flow
from daybook.plans.statuses.outlook import status_forecast, status_markov_projection
from daybook.plans.statuses.progress import graduation_cohorts, study_funnel
from daybook.plans.statuses.stays import (
    first_status_days,
    status_durations,
    status_spells,
    status_transitions,
)
from daybook.streaming.from_feed import (
    stream_current_profile,
    stream_daily_saves,
    stream_study_intervals,
)
from daybook.streaming.from_log import stream_labelled_versions, stream_status_headcount

JOBS = {
    job.__name__: job
    for job in (
        profile_daily,
        profile_daily_inferred,
        status_daily,
        status_daily_inferred,
        status_daily_corrected,
        user_snapshot,
        publish_daily_tables,
        profile_daily_refresh,
        profile_daily_inferred_refresh,
        status_daily_refresh,
        status_daily_inferred_refresh,
        lookup_change_restatement,
        status_daily_backfill,
        closed_account_erasure,
        career_rule_restatement,
        scheduled_maintenance,
        stored_table_compaction,
        feed_upsert,
        validity_intervals_merge,
        validity_intervals,
        resolved_intervals,
        profile_history,
        study_intervals,
        exam_milestones,
        semester_segments,
        semester_calendar_users,
        cohort_status,
        residency_origins,
        career_stages,
        occupation_timeline,
        occupation_month_end_headcount,
        residency_projection_backtest,
        stated_vs_inferred_occupation,
        version_log_validation,
        version_gaps,
        duplicate_day_ranges,
        misdated_versions,
        busy_accounts,
        dangling_references,
        exam_date_check,
        daily_table_reconciliation,
        unknown_status_causes,
        status_rule_fix_impact,
        status_headcount_daily,
        status_stock_flow,
        status_forecast,
        status_markov_projection,
        graduation_cohorts,
        study_funnel,
        status_spells,
        bitemporal_status_history,
        first_status_days,
        status_transitions,
        status_durations,
        carry_forward_versions,
        profile_completeness,
        attribute_change_log,
        edit_sessions,
        save_activity_by_status,
        time_to_physician,
        speciality_month_end_rollup,
        top_specialities_by_status,
        speciality_switches,
        speciality_steady_state,
        exam_day_candidates,
        exam_postponements,
        stage_status_crosstab,
        stream_current_profile,
        stream_study_intervals,
        stream_daily_saves,
        stream_labelled_versions,
        stream_status_headcount,
        event_state_daily,
        order_priority_periods,
        shipment_point_in_time,
        approx_frequent_occupation_texts,
        approx_version_lifetimes,
        approx_status_reach,
        impute_graduation_year,
        true_career_path_inference,
        occupation_text_groups,
        occupation_from_text,
        predict_physician_switch,
        career_path_clusters,
    )
}
