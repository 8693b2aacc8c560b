from collections import Counter

from rostermill.jobs import MigrationRun, directory_refresh_job, employee_directory_job


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_refresh_after_a_stopped_run_matches_a_clean_run(spark, sf001, tmp_path):
    stopped = MigrationRun(spark, sf001, root=str(tmp_path / "x"))
    stopped.migrated
    stopped.backfilled
    resumed = MigrationRun(spark, sf001, root=stopped.root)
    assert _bag(resumed.directory()) == _bag(employee_directory_job(spark, sf001))


def test_refresh_twice_gives_the_same_directory(spark, sf001):
    first = _bag(directory_refresh_job(spark, sf001))
    second = _bag(directory_refresh_job(spark, sf001))
    assert first == second and sum(first.values()) > 0
