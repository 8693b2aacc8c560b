from pyspark.sql import functions as F

from rostermill.jobs import MigrationRun
from rostermill.plans.migration import REJECTS, SUMMARY, TARGET_SPECS, current_targets, migrate, reset_targets
from rostermill.sources.folders import new_name, write_tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_gives_identical_tables(spark, sf001, tmp_path):
    first = MigrationRun(spark, sf001, root=str(tmp_path / "a"))
    second = MigrationRun(spark, sf001, root=str(tmp_path / "b"))
    for name in list(TARGET_SPECS) + [REJECTS, SUMMARY]:
        assert _rows(first.migrated[name]) == _rows(second.migrated[name]), name


def test_summary_counts_rows_written_and_rejected(spark, sf001, tmp_path):
    run = MigrationRun(spark, sf001, root=str(tmp_path / "s"))
    summary = {r["table_name"]: (r["rows_written"], r["rows_rejected"])
               for r in run.migrated[SUMMARY].collect()}
    assert set(summary) == set(TARGET_SPECS)
    for name, (written, rejected) in summary.items():
        assert written == run.migrated[name].count()
        spec = TARGET_SPECS[name]
        keys = run.migrated[name].groupBy(spec.key).count().where(F.col("count") > 1)
        assert keys.count() == 0, f"{name} was written with a repeated key"
    assert summary["employee"][0] + summary["employee"][1] == run.staging.core.count()


def test_stopped_run_leaves_the_old_targets(spark, sf001, tmp_path):
    root = str(tmp_path / "m")
    run = MigrationRun(spark, sf001, root=root)
    assert current_targets(spark, run.targets) is None
    before = {name: run.migrated[name].count() for name in TARGET_SPECS}
    # A later run that got as far as two tables.
    write_tables({"employee": spark.range(3), "title": spark.range(3)}, f"{run.targets}/{new_name()}")
    assert {name: df.count() for name, df in current_targets(spark, run.targets).items()} == before
    assert before["employee"] > 0


def test_reset_then_migrate_again(spark, sf001, tmp_path):
    run = MigrationRun(spark, sf001, root=str(tmp_path / "r"))
    never = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in reset_targets(spark, run.targets).collect()}
    assert never == dict.fromkeys(TARGET_SPECS, (0, 0))
    written = {r["table_name"]: r["rows_written"] for r in run.migrated[SUMMARY].collect()}
    got = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in reset_targets(spark, run.targets).collect()}
    assert got == {name: (n, 0) for name, n in written.items()}
    for name, df in current_targets(spark, run.targets).items():
        assert df.count() == 0 and df.dtypes == run.migrated[name].dtypes == list(map(tuple, TARGET_SPECS[name].columns))
    again = migrate(run.staging, run.targets)
    assert all(_rows(again[name]) == _rows(run.migrated[name]) for name in TARGET_SPECS)
    assert current_targets(spark, run.targets)["employee"].count() == written["employee"]


def test_migrate_writes_nine_targets(spark, sf001, tmp_path):
    run = MigrationRun(spark, sf001, root=str(tmp_path / "m"))
    assert set(TARGET_SPECS) <= set(run.migrated)
    assert run.migrated["employee"].where(F.col("location_id").isNotNull()).count() == 0
