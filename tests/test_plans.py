"""Plan checks: no cross join, no nested-loop join, no row-at-a-time Python UDF, and filters
reach the Parquet scans."""

import pytest

from riskflow.plans import evaluation, extraction, profiling, scoring
from riskflow.sources.tables import Tables
from tests.conftest import data_dir

BAD = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s, r: extraction.build_feature_matrix(Tables(s, r)),
    evaluation.roc_auc, evaluation.threshold_sweep, evaluation.decision_curve, evaluation.model_leaderboard,
     scoring.batch_scoring_job, scoring.linear_contributions,
    profiling.missingness_report, profiling.correlation_matrix,
])
def test_no_cross_or_row_udf(spark, build):
    text = plan_text(build(spark, data_dir("sf0.01")))
    for b in BAD:
        assert b not in text


def test_event_filters_and_columns_reach_the_scan(spark):
    text = plan_text(extraction.build_feature_matrix(Tables(spark, data_dir("sf0.01"))))
    assert "PushedFilters: [In(itemid, [220045" in text
    assert "ReadSchema: struct<stay_id:bigint,charttime:timestamp_ntz,itemid:bigint,valuenum:double>" in text
