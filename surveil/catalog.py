"""Job registry, indexed by category and by name. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from surveil.plans.hospital import (
    episodes,
    estimates,
    identities,
    sampling,
    utilization,
)
from surveil.plans.ingest import denominators, discharges, files, registry
from surveil.plans.linkage import comparison, conditions, matching, probabilistic
from surveil.plans.models import (
    forecast,
    hospitalization,
    length_of_stay,
    link_scoring,
    trend,
)
from surveil.plans.outbreaks import clusters, nowcast, scan, summary, weekly
from surveil.plans.quality import dictionary, profiles, reports, review, scorecards
from surveil.plans.rates import (
    geography,
    master,
    population,
    reconciliation,
    release,
    severity,
    strata,
    study_period,
    summaries,
    zero_filled,
)
from surveil.plans.revisions import case_updates, republication, restatement
from surveil.plans.runs import full_run, hand_off, logs
from surveil.streaming import counts, ingest, unreported, waves

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, tuple[Job, ...]] = {
    "Ingestion": (
        denominators.load_denominators,
        discharges.ingest_discharges,
        discharges.ingest_discharges_whole_numbers,
        discharges.ingest_discharges_lenient,
        files.read_discharge_files,
        files.discharge_file_manifest,
        files.merge_discharge_files,
        registry.ingest_registry,
        registry.ingest_registry_flagged,
        registry.export_clean_registry,
    ),
    "Data quality": (
        dictionary.dictionary_rule_violations,
        profiles.qc_frequency_tables,
        profiles.qc_missing_counts,
        profiles.missing_token_profile,
        profiles.code_mapping_audit,
        reports.discharge_quality_report,
        reports.registry_quality_report,
        reports.combined_quality_report,
        review.flag_duplicate_discharges,
        review.resubmission_conflicts,
        review.los_mismatch_review,
        review.suspected_duplicate_cases,
        scorecards.facility_feed_silences,
        scorecards.facility_quality_scorecard,
        scorecards.lab_reporting_scorecard,
    ),
    "Incidence rates": (
        geography.incidence_rollup,
        geography.neighbor_smoothed_rates,
        geography.harmonized_county_rates,
        master.master_incidence,
        master.master_incidence_matched,
        master.master_incidence_all_rows,
        population.unmatched_denominator_cells,
        population.denominator_grid_check,
        population.fill_denominator_gaps,
        population.gap_filled_incidence,
        release.top_counties_by_rate,
        release.public_release_table,
        severity.outcome_rate_limits,
        strata.incidence_by_sex_and_age,
        strata.age_adjusted_incidence,
        strata.standardized_incidence_ratio,
        study_period.study_period_incidence,
        study_period.condition_rate_statistics,
        study_period.condition_rate_summary,
        summaries.county_year_rates,
        summaries.condition_summary,
        summaries.condition_chart_series,
        summaries.annual_case_trend,
        summaries.annual_trend_legend,
        zero_filled.zero_filled_condition_rates,
        zero_filled.year_over_year_change,
        reconciliation.reconcile_published_counts,
    ),
    "Revisions": (
        case_updates.apply_case_updates,
        restatement.restate_incidence,
        restatement.refresh_closed_years,
        republication.republish_summaries,
    ),
    "Runs and their logs": (
        full_run.full_run_with_restart,
        hand_off.hand_off_run_as_csv,
        logs.audit_stage_runs,
        logs.audit_quality_drift,
    ),
    "Hospital stays": (
        episodes.care_episodes,
        episodes.readmissions_30_day,
        estimates.approx_distinct_patients,
        estimates.approx_stay_percentiles,
        estimates.approx_frequent_diagnosis_pairs,
        identities.person_readmissions_30_day,
        identities.resolve_patient_identities,
        sampling.chart_review_sample,
        utilization.facility_bed_census,
        utilization.diagnosis_chapter_rates,
        utilization.facility_catchment,
    ),
    "Linking the sources": (
        comparison.source_comparison,
        conditions.harmonize_condition_names,
        matching.link_cases_to_stays,
        matching.registry_completeness,
        probabilistic.probabilistic_record_linkage,
    ),
    "Outbreak detection": (
        clusters.alert_clusters,
        nowcast.nowcast_weekly_cases,
        scan.space_time_scan,
        summary.outbreak_summary,
        weekly.weekly_epidemic_curve,
        weekly.weekly_excess_alerts,
    ),
    "Models": (
        forecast.forecast_weekly_cases,
        hospitalization.predict_hospitalization,
        length_of_stay.expected_length_of_stay,
        link_scoring.score_reviewed_links,
        trend.incidence_trend_model,
    ),
    "Streaming": (
        counts.stream_master_incidence,
        counts.stream_quality_monitor,
        counts.stream_weekly_counts,
        ingest.stream_ingest_discharges,
        ingest.stream_ingest_registry,
        unreported.stream_unreported_stays,
        waves.stream_outbreak_waves,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}


def get_job_description(job: Job) -> str:
    return job.__doc__.splitlines()[0]
