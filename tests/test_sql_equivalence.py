"""Every job with a SQL statement of its result must match it on both data sets."""

import pytest

from churnwise.plans import customer_view as cv
from churnwise.plans import ingest, statistics as st
from oracle import check_job

CASES = {
    "index_vintages": (ingest.index_vintages, ingest.INDEX_VINTAGES_SQL),
    "index_series_revisions": (ingest.index_series_revisions, ingest.INDEX_SERIES_REVISIONS_SQL),
    "load_index_series": (ingest.load_index_series, ingest.LOAD_INDEX_SERIES_SQL),
    "index_fetch_audit": (ingest.index_fetch_audit, ingest.INDEX_FETCH_AUDIT_SQL),
    "stage_customer_snapshot": (ingest.stage_customer_snapshot, ingest.STAGE_CUSTOMER_SNAPSHOT_SQL),
    "snapshot_csv_round_trip": (ingest.snapshot_csv_round_trip, ingest.SNAPSHOT_CSV_ROUND_TRIP_SQL),
    "column_catalog": (ingest.column_catalog, ingest.COLUMN_CATALOG_SQL),
    "quality_audit": (ingest.quality_audit, ingest.QUALITY_AUDIT_SQL),
    "class_balance": (ingest.class_balance, ingest.CLASS_BALANCE_SQL),
    "snapshot_profile": (ingest.snapshot_profile, ingest.SNAPSHOT_PROFILE_SQL),
    "snapshot_preview": (ingest.snapshot_preview, ingest.SNAPSHOT_PREVIEW_SQL),
    "duplicate_customer_ids": (ingest.duplicate_customer_ids, ingest.DUPLICATE_CUSTOMER_IDS_SQL),
    "build_customer_features": (cv.build_customer_features, cv.BUILD_CUSTOMER_FEATURES_SQL),
    "export_feature_snapshot": (cv.export_feature_snapshot, cv.EXPORT_FEATURE_SNAPSHOT_SQL),
    "model_frame": (cv.model_frame, cv.MODEL_FRAME_SQL),
    "contract_peer_means": (cv.contract_peer_means, cv.CONTRACT_PEER_MEANS_SQL),
    "index_coverage_gaps": (cv.index_coverage_gaps, cv.INDEX_COVERAGE_GAPS_SQL),
    "churn_rate_by_contract": (st.churn_rate_by_contract, st.CHURN_RATE_BY_CONTRACT_SQL),
    "churn_rate_by_category": (st.churn_rate_by_category, st.CHURN_RATE_BY_CATEGORY_SQL),
    "churn_rate_by_signup_year": (st.churn_rate_by_signup_year, st.CHURN_RATE_BY_SIGNUP_YEAR_SQL),
    "segment_shares": (st.segment_shares, st.SEGMENT_SHARES_SQL),
    "tenure_histogram": (st.tenure_histogram, st.TENURE_HISTOGRAM_SQL),
    "charge_box_stats": (st.charge_box_stats, st.CHARGE_BOX_STATS_SQL),
    "risk_grid": (st.risk_grid, st.RISK_GRID_SQL),
    "tenure_band_rates": (st.tenure_band_rates, st.TENURE_BAND_RATES_SQL),
    "signup_index_band_rates": (st.signup_index_band_rates, st.SIGNUP_INDEX_BAND_RATES_SQL),
    "segment_risk_ratio": (st.segment_risk_ratio, st.SEGMENT_RISK_RATIO_SQL),
    "snapshot_defects": (ingest.snapshot_defects, ingest.SNAPSHOT_DEFECTS_SQL),
    "retention_curve": (st.retention_curve, st.RETENTION_CURVE_SQL),
    "mrr_bridge": (st.mrr_bridge, st.MRR_BRIDGE_SQL),
    "revenue_summary": (st.revenue_summary, st.REVENUE_SUMMARY_SQL),
}

# Tests compare p-values separately; the SQL states statistic and df only.
DROP = {"welch_t_test": ("p_value", "significant"), "chi_square_test": ("p_value",)}
CASES["welch_t_test"] = (st.welch_t_test, st.WELCH_T_TEST_SQL)
CASES["chi_square_test"] = (st.chi_square_test, st.CHI_SQUARE_TEST_SQL)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_job_matches_sql(spark, request, name, which):
    job, sql = CASES[name]
    check_job(spark, job, sql, request.getfixturevalue(which), drop=DROP.get(name, ()))
