"""Compare job results with their DuckDB reference SQL on supplied, edge-case and empty datasets."""

import pytest

from cellfolio.audits import duckdb_sql as audits
from cellfolio.catalogue import TABLE_JOBS
from cellfolio.ingest import duckdb_sql as ingest
from cellfolio.network import duckdb_sql as network
from cellfolio.plans import duckdb_sql as plans
from cellfolio.radio import duckdb_sql as radio
from cellfolio.signalling import duckdb_sql as signalling
from cellfolio.subscribers import duckdb_sql as subscribers
from cellfolio.traffic import duckdb_sql as traffic
from tests.support import assert_matches_sql, started_together

SQL_BY_QUERY = {
    "gsm_kpi": network.GSM_KPI_SQL,
    "wcdma_kpi": network.WCDMA_KPI_SQL,
    "lte_kpi": network.LTE_KPI_SQL,
    "lte_kpi_rollup": network.KPI_ROLLUP_SQL,
    "connect_rate_daily": network.DAILY_CONNECT_RATES_SQL,
    "worst_lte_cells": network.WORST_CELLS_SQL,
    "lte_busy_hour": network.BUSY_HOURS_SQL,
    "lte_degradation_episodes": network.DEGRADATION_EPISODES_SQL,
    "degradation_impact": network.EPISODE_IMPACT_SQL,
    "lte_loss_anomalies": network.LOSS_ANOMALIES_SQL,
    "cell_scorecard": network.SCORECARD_SQL,
    "site_master": network.CELL_MASTER_SQL,
    "radio_coverage": radio.SIM_COVERAGE_SQL,
    "radio_coverage_unique_sites": radio.UNIQUE_SITE_COVERAGE_SQL,
    "coverage_by_scenario": radio.COVERAGE_CUBE_SQL,
    "coverage_grid": radio.SIGNAL_MAP_SQL,
    "weak_coverage_regions": radio.WEAK_REGIONS_SQL,
    "weak_square_nearest_cell": radio.NEAREST_CELLS_SQL,
    "overshooting_cells": radio.CELL_REACH_SQL,
    "site_position_check": radio.POSITION_CHECK_SQL,
    "home_work_cells": radio.USUAL_CELLS_SQL,
    "emergency_drops": signalling.DROP_COUNTS_SQL,
    "hospital_drops": signalling.DROPS_IN_HOSPITALS_SQL,
    "handset_model_quality": signalling.HANDSET_MODEL_QUALITY_SQL,
    "drop_last_activity": signalling.ACTIVITY_BEFORE_DROPS_SQL,
    "identity_groups": signalling.LINKED_IDENTITIES_SQL,
    "http_quality": traffic.HTTP_QUALITY_SQL,
    "cell_http_quality": traffic.CELL_HTTP_QUALITY_SQL,
    "payment_service_quality": traffic.PAYMENT_QUALITY_SQL,
    "messaging_service_quality": traffic.MESSAGING_QUALITY_SQL,
    "download_rate": traffic.DOWNLOAD_RATE_SQL,
    "app_category_counts": traffic.CATEGORY_COUNTS_SQL,
    "app_rule_gaps": traffic.RULE_GAPS_SQL,
    "subscriber_interest_tags": traffic.INTEREST_TAGS_SQL,
    "slowest_hosts": traffic.SLOWEST_HOSTS_SQL,
    "approx_heavy_hosts": traffic.HEAVY_HOSTS_SQL,
    "browsing_sessions": traffic.SESSIONS_SQL,
    "quality_by_signal_band": traffic.QUALITY_BY_SIGNAL_SQL,
    "cell_transitions": traffic.TRANSITIONS_SQL,
    "ping_pong_cells": traffic.PING_PONGS_SQL,
    "cell_mobility_rank": traffic.MOBILITY_RANK_SQL,
    "subscriber_profile": subscribers.PROFILES_SQL,
    "billing_summary": subscribers.SPEND_SUMMARY_SQL,
    "revenue_month_change": subscribers.MONTHLY_REVENUE_SQL,
    "customer_base_movement": subscribers.BASE_MOVEMENT_SQL,
    "signalling_coverage": subscribers.SIGNALLING_COVERAGE_SQL,
    "persona_table": subscribers.PERSONA_SQL,
    "persona_corrected": subscribers.CORRECTED_PERSONA_SQL,
    "network_experience_per_number": subscribers.POOLED_EXPERIENCE_SQL,
    "subscriber_main_cell_kpi": subscribers.MAIN_CELL_QUALITY_SQL,
    "cell_revenue": subscribers.REVENUE_BY_CELL_SQL,
    "persona_segments": subscribers.SEGMENT_SUMMARY_SQL,
    "care_list": subscribers.CARE_LIST_SQL,
    "recommend_score_by_segment": subscribers.NET_PROMOTER_SCORES_SQL,
    "probe_file_audit": audits.FILE_AUDIT_SQL,
    "feed_hour_completeness": audits.HOURLY_COMPLETENESS_SQL,
    "feed_lateness": audits.LATE_ARRIVALS_SQL,
    "numeric_field_audit": audits.NUMERIC_FIELD_AUDIT_SQL,
    "lte_counter_validation": audits.REJECTED_COUNTERS_SQL,
    "lte_counter_blind_spots": audits.UNREPORTED_HOURS_SQL,
    "unknown_cells": audits.UNLISTED_CELLS_SQL,
    "subscriber_source_reconciliation": audits.MSISDN_RECONCILIATION_SQL,
    "http_lines_ingest": ingest.TYPED_HTTP_SQL,
    "http_daily_compaction": ingest.COMPACTION_REPORT_SQL,
    "persona_refresh": plans.REFRESHED_PERSONA_SQL,
    "coverage_late_backfill": plans.BACKFILLED_COVERAGE_SQL,
    "profile_upsert": plans.CURRENT_CUSTOMERS_SQL,
    "package_history": plans.TARIFF_HISTORY_SQL,
    "leaver_erasure": plans.ERASURE_AUDIT_SQL,
    "http_quality_upkeep": traffic.HTTP_QUALITY_SQL,
}
# Approximations, samples, plans and fitted models. Other tests check these against expected bounds.
QUERIES_WITHOUT_SQL = {
    "analyst_sql",
    "approx_active_sims",
    "approx_latency_percentiles",
    "detractor_prediction",
    "detractor_scores",
    "latency_attribution",
    "lte_load_forecast",
    "new_site_plan",
    "score_drivers",
    "subscriber_clusters",
    "survey_invitation_sample",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, strained, folders):
    def run_and_compare(job, tables):
        session = strained if tables == "awkward" else spark
        result_df = TABLE_JOBS[job](session, folders[tables])
        if job in SQL_BY_QUERY:
            assert_matches_sql(result_df, SQL_BY_QUERY[job], folders[tables])
        return len(result_df.collect())

    with started_together(request, test_job_on_tables, run_and_compare) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["supplied", "awkward", "empty"])
@pytest.mark.parametrize(
    "job", [*SQL_BY_QUERY, *sorted(QUERIES_WITHOUT_SQL - {"detractor_scores"})]
)
def test_job_on_tables(request, comparisons, job, tables):
    row_count = comparisons[request.node.nodeid].result()
    assert (
        row_count or tables != "supplied"
    ), f"{job} found nothing, so nothing was compared"


def test_every_job_has_reference_sql_or_is_exempt():
    assert set(TABLE_JOBS) == set(SQL_BY_QUERY) | QUERIES_WITHOUT_SQL
