"""Physical plans: broadcast joins, pruned scans, no single-partition exchange of customer rows."""

import contextlib
import io

import pytest

from churnwise.plans import ingest, statistics


def plan_text(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_feature_view_joins_by_broadcast_and_prunes_columns(spark, tiny_dir):
    text = plan_text(statistics.churn_rate_by_contract(spark, tiny_dir))
    tree = plan_text(statistics.churn_rate_by_contract(spark, tiny_dir), "simple")
    assert tree.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in text and "Window" not in text
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "MonthlyCharges" not in scan and "TotalCharges" not in scan


@pytest.mark.parametrize("job", [
    statistics.churn_rate_by_contract, statistics.churn_rate_by_category,
    statistics.tenure_histogram, statistics.risk_grid, statistics.revenue_summary,
    statistics.approx_distinct_customers, ingest.duplicate_customer_ids,
    ingest.snapshot_profile, ingest.quality_audit,
])
def test_single_partition_exchanges_carry_partial_aggregates_only(spark, tiny_dir, job):
    lines = plan_text(job(spark, tiny_dir), "simple").splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            assert "HashAggregate" in child and "partial_" in child, child
