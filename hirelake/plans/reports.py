"""Registry of the reports whose only input is a warehouse, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from hirelake.plans import (
    dashboard,
    diagnostics,
    estimates,
    offer_reports,
    version_reports,
)
from hirelake.plans.dimensions import COMPANY_DIMENSION, STUDENT_DIMENSION
from hirelake.plans.layers import Layers

REPORTS: dict[str, Callable[[Layers], DataFrame]] = {
    **{chart.query.__name__: chart.query for chart in dashboard.CHARTS},
    "executive_summary_approx": estimates.executive_summary,
    "college_performance_approx": estimates.college_packages,
    "lineage_file_audit": diagnostics.file_completeness,
    "dq_duplicate_keys": diagnostics.duplicate_keys,
    "dq_student_faults": diagnostics.student_faults,
    "dq_offer_faults": diagnostics.offer_faults,
    "dq_orphan_keys": diagnostics.orphan_keys,
    "dq_star_integrity": diagnostics.star_integrity,
    "dq_scd2_consistency": diagnostics.miscurrent_versions,
    "dq_version_timelines": diagnostics.version_timelines,
    "dq_unexpected_codes": diagnostics.unexpected_codes,
    "dq_column_profile": diagnostics.column_profile,
    "fact_rebuild_drift": diagnostics.rebuild_drift,
    "late_parent_offers": offer_reports.late_parent_offers,
    "offer_status_transitions": offer_reports.status_transitions,
    "cohort_placement": offer_reports.cohort_placement,
    "multi_offer_students": offer_reports.multi_offer_students,
    "monthly_offer_trend": offer_reports.monthly_trend,
    "joining_schedule": offer_reports.joining_schedule,
    "calendar_activity": offer_reports.calendar_activity,
    "top_recruiters_per_college": offer_reports.top_recruiters_per_college,
    "company_versions_by_update_time": version_reports.company_versions_by_update_time,
    "student_change_log": partial(
        version_reports.change_log, dimension=STUDENT_DIMENSION
    ),
    "company_change_log": partial(
        version_reports.change_log, dimension=COMPANY_DIMENSION
    ),
    "dim_student_untracked_drift": version_reports.untracked_drift,
    "band_attribution_shift": version_reports.band_attribution_shift,
    "fact_key_resolution": version_reports.key_resolution,
}
