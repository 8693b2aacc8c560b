"""Review samples and approximate dashboards.

``qa_sample_per_department`` relies on Spark's window group limit: a
``row_number() <= k`` filter makes each task keep only its top ``k`` rows per
group before the shuffle, so a department holding a third of all employees
sends at most ``k`` rows per map task to the final ranking.

``approx_heavy_managers`` is one grouped count with a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostermill.functions import text_key

# Share above which a manager must be reported, and the share below which it must not be.
HEAVY_SHARE = 0.01
LIGHT_SHARE = 0.005


def qa_sample_per_department(employee: DataFrame, seed: int, per_department: int = 5) -> DataFrame:
    """Up to ``per_department`` distinct employees per department, chosen by a seeded hash."""
    rows = employee.select("employee_id", "department_id").distinct()
    score = F.xxhash64(F.lit(seed), F.col("employee_id"))
    ranked = rows.withColumn("__rank", F.row_number().over(
        Window.partitionBy("department_id").orderBy(score, F.col("employee_id"))))
    return ranked.where(F.col("__rank") <= per_department).select("employee_id", "department_id")


def approx_distinct_people_by_site(legacy: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct external ids per legacy site (HyperLogLog++), with exact row counts."""
    rows = legacy.where(F.col("external_id").isNotNull())
    return rows.groupBy("loc_id").agg(
        F.approx_count_distinct(text_key("external_id"), rsd=rsd).cast("double").alias("distinct_people"),
        F.count(F.lit(1)).alias("row_count"))


def approx_heavy_managers(legacy: DataFrame) -> DataFrame:
    """Managers named by at least ``HEAVY_SHARE`` of all legacy records, with their share."""
    counts = legacy.groupBy("manager_id").agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n").alias("__total"))
    return (counts.where(F.col("manager_id").isNotNull()).join(F.broadcast(total))
            .select("manager_id", (F.col("__n") / F.col("__total")).alias("estimated_share"))
            .where(F.col("estimated_share") >= (HEAVY_SHARE + LIGHT_SHARE) / 2))


def approx_answer_length_quantiles(answer: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of answer length (characters) per question."""
    lengths = answer.select("question_id", F.length("answer").alias("__len"))
    q = F.percentile_approx("__len", [0.5, 0.9], accuracy)
    return (lengths.groupBy("question_id").agg(q.alias("__q"), F.count(F.lit(1)).alias("answer_count"))
            .select("question_id", F.col("__q")[0].cast("int").alias("p50_length"),
                    F.col("__q")[1].cast("int").alias("p90_length"), "answer_count"))
