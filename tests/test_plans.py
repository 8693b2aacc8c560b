"""Physical-plan properties of the jobs: no Python in the hot path, no pairwise products,
no window that gathers a whole table into one task."""

import json

import pytest

from rostermill import jobs

FORBIDDEN = {"BatchEvalPythonExec", "ArrowEvalPythonExec", "FlatMapGroupsInPandasExec",
             "MapInPandasExec", "CartesianProductExec", "BroadcastNestedLoopJoinExec"}

JOBS = ["employee_directory", "stage_employees", "employee_core", "staging_preview",
        "validate_targets", "save_contacts", "save_answers", "backfill_locations",
        "reporting_chain", "org_depth", "total_headcount_under", "team_members_under",
        "directory_filter_funnel", "duplicate_person_candidates", "qa_sample_per_department",
        "approx_distinct_people_by_site", "approx_answer_length_quantiles", "answers_long_to_wide",
        "lookup_catalog", "employee_contacts_full", "account_match_learned", "name_mismatches"]


def plan_nodes(df):
    """Nodes of the static physical plan (adaptive execution wraps it in a single node)."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        nodes = json.loads(df._jdf.queryExecution().executedPlan().toJSON())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert not any(n["class"].endswith("AdaptiveSparkPlanExec") for n in nodes)
    return nodes


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, sf001, name):
    df = getattr(jobs, f"{name}_job")(spark, sf001)
    nodes = plan_nodes(df)
    classes = {n["class"].split(".")[-1] for n in nodes}
    assert not classes & FORBIDDEN, classes & FORBIDDEN
    for n in nodes:
        if n["class"].endswith("WindowExec"):
            assert n.get("partitionSpec"), f"{name} has a window without a partition key"


def test_filters_reach_the_scan(spark, sf001):
    from rostermill.sources.legacy import Sources
    from pyspark.sql import functions as F
    df = Sources(spark, sf001).legacy_employee.where(F.col("manager_id") == 1000001).select("id")
    scans = [n for n in plan_nodes(df) if n["class"].endswith("FileSourceScanExec")]
    text = json.dumps(scans)
    assert "manager_id" in text and "EqualTo" in text
    schema = scans[0]["requiredSchema"]
    assert "first_name" not in json.dumps(schema)
