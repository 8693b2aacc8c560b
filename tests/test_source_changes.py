"""Jobs follow changes of the source files, and streams read tables stored as folders."""

from rostermill import jobs
from rostermill.plans.migration import SUMMARY
from rostermill.sources.schemas import SOURCE_SCHEMAS


def copy_tables(spark, source, target, share=1.0, parts=3):
    """Every source table as a folder of part files, with a share of the employees."""
    for name in SOURCE_SCHEMAS:
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "legacy_employee":
            rows = rows.where(f"pmod(id, 100) < {100 * share}")
        rows.repartition(parts).write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def loaded(summary):
    return {r["table_name"]: r["rows_written"] for r in summary.collect()}["employee"]


def test_changed_sources_start_a_new_run(spark, sf001, tmp_path):
    folder = str(tmp_path / "source")
    copy_tables(spark, sf001, folder)
    before, people = loaded(jobs.migrate_job(spark, folder)), jobs.employee_directory_job(spark, folder).count()
    assert jobs.run_for(spark, folder) is jobs.run_for(spark, folder)
    copy_tables(spark, sf001, folder, share=0.5)
    assert jobs.employee_directory_job(spark, folder).count() < people
    assert loaded(jobs.run_for(spark, folder).migrated[SUMMARY]) < before


def test_stream_reads_a_folder_of_part_files(spark, sf001, tmp_path):
    folder = str(tmp_path / "source")
    copy_tables(spark, sf001, folder)
    parts = jobs.directory_change_stream_job(spark, folder)
    single = jobs.directory_change_stream_job(spark, sf001)
    assert parts.count() > 0 and sorted(map(str, parts.collect())) == sorted(map(str, single.collect()))
