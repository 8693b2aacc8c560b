"""Plain-SQL statements of what the main jobs compute, for checking them with DuckDB.

Each constant is one SELECT over the source tables registered as views
under their own names (``legacy_employee``, ``directory_export`` ..). They
restate the rules in set-based SQL, independently of the DataFrame code, and are meant for small test data, not for production.
"""

from __future__ import annotations


def _key(c: str) -> str:
    """Text comparison key: lower-cased, trailing spaces removed."""
    return f"lower(rtrim({c}, ' '))"


ACTIVE = f"coalesce({_key('status')} = 'a', FALSE)"
KEPT = (f"{ACTIVE} AND external_id IS NOT NULL AND title IS NOT NULL "
        f"AND strpos(lower(title), 'contractor') = 0")


# Audits over the source tables alone.
TITLE_SPELLINGS_SQL = f"""
WITH s AS (SELECT title, {_key('title')} AS title_key, count(*) AS row_count
           FROM legacy_employee WHERE title IS NOT NULL GROUP BY 1, 2)
SELECT title, title_key, row_count,
       CASE WHEN title = min(title) OVER (PARTITION BY title_key) THEN 1 ELSE 0 END AS chosen
FROM s"""
DIRECT_REPORT_COUNTS_SQL = f"""
SELECT manager_id, count(*) AS report_count, count(*) FILTER (WHERE {ACTIVE}) AS active_count,
       CASE WHEN manager_id IN (SELECT id FROM legacy_employee) THEN 1 ELSE 0 END AS manager_exists
FROM legacy_employee WHERE manager_id IS NOT NULL GROUP BY manager_id"""
ANSWER_COVERAGE_SQL = """
SELECT a.question_id, q.question_text, count(*) AS answer_count,
       count(DISTINCT a.employee_id) AS employee_count,
       count(*) FILTER (WHERE trim(a.answer, ' ') = '') AS empty_count
FROM employee_answer a LEFT JOIN question q ON a.question_id = q.question_id
GROUP BY a.question_id, q.question_text"""
REPEATED_ANSWERS_SQL = """
SELECT employee_id, question_id, count(*) AS answer_rows, count(DISTINCT answer) AS distinct_answers
FROM employee_answer GROUP BY 1, 2 HAVING count(*) >= 2"""
DEPARTMENT_NAME_CONFLICTS_SQL = f"""
SELECT number AS department_number, count(DISTINCT {_key('name')}) AS name_count
FROM legacy_department WHERE number IS NOT NULL AND name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT {_key('name')}) >= 2"""
DUPLICATE_EXTERNAL_IDS_SQL = f"""
WITH l AS (SELECT {_key('external_id')} AS k, count(*) AS n FROM legacy_employee
           WHERE external_id IS NOT NULL GROUP BY 1),
     d AS (SELECT {_key('external_id')} AS k, count(DISTINCT object_guid) AS n FROM directory_export
           WHERE external_id IS NOT NULL GROUP BY 1)
SELECT coalesce(l.k, d.k) AS external_key, coalesce(l.n, 0) AS legacy_rows,
       coalesce(d.n, 0) AS directory_objects
FROM l FULL JOIN d ON l.k = d.k
WHERE coalesce(l.n, 0) > 1 OR coalesce(d.n, 0) > 1"""
ANSWERS_WIDE_TO_LONG_SQL = """
SELECT employee_answer_id AS source_answer_id, 1 AS question_number, employee_id,
       question1_id AS question_id, answer1 AS answer FROM employee_answer_wide
UNION ALL
SELECT employee_answer_id, 2, employee_id, question2_id, answer2 FROM employee_answer_wide"""
ANSWERS_LONG_TO_WIDE_SQL = "SELECT employee_id, " + ", ".join(
    f"arg_max(answer, employee_answer_id) FILTER (WHERE question_id = {q}) AS answer_q{q}"
    for q in range(1, 9)) + " FROM employee_answer GROUP BY employee_id"
REJECTED_PHONES_SQL = f"""
WITH kept AS (SELECT * FROM legacy_employee WHERE {KEPT}),
cells AS (
  SELECT id, 'business_phone' AS column_name, business_phone AS raw_value FROM kept UNION ALL
  SELECT id, 'mobile', mobile FROM kept UNION ALL
  SELECT id, 'escalation1', escalation1 FROM kept UNION ALL
  SELECT id, 'escalation2', escalation2 FROM kept UNION ALL
  SELECT id, 'escalation3', escalation3 FROM kept)
SELECT id AS old_id, column_name, raw_value FROM cells
WHERE raw_value IS NOT NULL AND trim(raw_value, ' ') <> ''
  AND (NOT regexp_full_match(trim(raw_value, ' '), '-?[0-9]+')
       OR TRY_CAST(trim(raw_value, ' ') AS BIGINT) IS NULL)"""
DUPLICATE_PERSONS_SQL = """
WITH p AS (SELECT id, external_id, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l,
                  anniversary AS h
           FROM legacy_employee
           WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND anniversary IS NOT NULL
             AND CAST(anniversary AS DATE) <> DATE '1900-01-01')
SELECT a.id AS id_a, b.id AS id_b, a.external_id AS external_id_a, b.external_id AS external_id_b
FROM p a JOIN p b ON a.f = b.f AND a.l = b.l AND a.h = b.h AND a.id < b.id"""
DIRECTORY_FILTER_FUNNEL_SQL = """
WITH g AS (SELECT *, count(*) AS copies FROM directory_export GROUP BY ALL),
r AS (SELECT *, max(when_changed) OVER (PARTITION BY object_guid) AS latest FROM g),
c AS (SELECT copies, CASE
        WHEN when_changed < latest THEN 'old_version'
        WHEN lower(parent_dn) <> lower('OU=People,DC=ad,DC=example,DC=org') THEN 'other_container'
        WHEN lower(object_category) IS DISTINCT FROM 'person' THEN 'not_person'
        WHEN NOT coalesce(len(list_filter(object_class, lambda x: lower(x) = 'user')) > 0, FALSE) THEN 'not_user'
        WHEN (coalesce(account_flags, 0) & 2) <> 0 THEN 'disabled'
        ELSE 'kept' END AS reason FROM r)
SELECT reason, sum(n) AS row_count FROM (
  SELECT reason, 1 AS n FROM c UNION ALL
  SELECT 'repeat', copies - 1 FROM c WHERE copies > 1) x GROUP BY reason"""
LOCATION_DATA_QUALITY_SQL = f"""
WITH used AS (SELECT DISTINCT loc_id FROM legacy_employee WHERE {ACTIVE} AND loc_id IS NOT NULL),
sites AS (SELECT * FROM legacy_location WHERE id IN (SELECT loc_id FROM used))
SELECT loc_id AS location_id, 'missing_site' AS issue, NULL::VARCHAR AS column_name FROM used
WHERE loc_id NOT IN (SELECT id FROM legacy_location)
""" + "".join(
    f"UNION ALL SELECT id, 'null_value', '{c}' FROM sites WHERE {c} IS NULL\n"
    for c in ["facility", "address1", "address2", "city", "state", "zip", "main_phone"])
REPORTING_CHAIN_SQL = """
WITH RECURSIVE e AS (SELECT id, manager_id FROM legacy_employee),
walk(employee_id, ancestor_id, distance, path) AS (
  SELECT c.id, c.manager_id, 1, [c.id, c.manager_id]
  FROM e c JOIN e p ON c.manager_id = p.id WHERE c.manager_id <> c.id
  UNION ALL
  SELECT w.employee_id, p.manager_id, w.distance + 1, list_append(w.path, p.manager_id)
  FROM walk w JOIN e p ON w.ancestor_id = p.id JOIN e q ON p.manager_id = q.id
  WHERE NOT list_contains(w.path, p.manager_id))
SELECT employee_id, ancestor_id, distance FROM walk"""


CHAIN_CTES = REPORTING_CHAIN_SQL.replace("SELECT employee_id, ancestor_id, distance FROM walk",
                                        ", chain AS (SELECT employee_id, ancestor_id, distance FROM walk)")
ORG_DEPTH_SQL = CHAIN_CTES + """,
per AS (SELECT employee_id, count(*) AS depth, arg_max(ancestor_id, distance) AS top_id
        FROM chain GROUP BY employee_id),
rows AS (SELECT l.id AS employee_id, coalesce(p.depth, 0) AS depth, p.top_id,
                coalesce(p.top_id, l.id) AS last_id FROM legacy_employee l LEFT JOIN per p ON l.id = p.employee_id)
SELECT r.employee_id, CAST(r.depth AS INT) AS depth, r.top_id, CASE
    WHEN x.manager_id IS NULL THEN 'top'
    WHEN x.manager_id NOT IN (SELECT id FROM legacy_employee) THEN 'missing'
    ELSE 'cycle' END AS chain_end
FROM rows r JOIN legacy_employee x ON r.last_id = x.id"""
TOTAL_HEADCOUNT_SQL = CHAIN_CTES + f"""
SELECT c.ancestor_id AS manager_id, count(*) AS total_reports,
       count(*) FILTER (WHERE {ACTIVE.replace('status', 'l.status')}) AS active_reports,
       (SELECT count(*) FROM legacy_employee d WHERE d.manager_id = c.ancestor_id) AS direct_reports
FROM chain c JOIN legacy_employee l ON c.employee_id = l.id
GROUP BY c.ancestor_id"""
REPORTING_CYCLES_SQL = CHAIN_CTES + """,
per AS (SELECT employee_id, count(*) AS depth, arg_max(ancestor_id, distance) AS top_id,
               min(ancestor_id) AS low FROM chain GROUP BY employee_id),
rows AS (SELECT l.id AS employee_id, coalesce(p.depth, 0) AS depth, coalesce(p.top_id, l.id) AS last_id, p.low
         FROM legacy_employee l LEFT JOIN per p ON l.id = p.employee_id)
SELECT r.employee_id, least(r.employee_id, coalesce(r.low, r.employee_id)) AS cycle_id,
       CAST(r.depth + 1 AS INT) AS cycle_length
FROM rows r JOIN legacy_employee x ON r.last_id = x.id WHERE x.manager_id = r.employee_id"""
TEAM_MEMBERS_SQL = CHAIN_CTES + """
SELECT c.employee_id, CAST(c.distance AS INT) AS distance, l.status, l.first_name, l.last_name
FROM chain c JOIN legacy_employee l ON c.employee_id = l.id WHERE c.ancestor_id = 1000001"""


LATE_EDITS_SQL = " UNION ALL ".join(f"""
SELECT '{feed}' AS feed, change_id, submitted_at, latest_before,
       CAST(epoch_us(latest_before) - epoch_us(submitted_at) AS DOUBLE) / 1000000.0 AS seconds_early
FROM (SELECT change_id, submitted_at,
             max(submitted_at) OVER (ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS latest_before
      FROM (SELECT DISTINCT change_id, submitted_at FROM {table}))
WHERE submitted_at < latest_before""" for feed, table in [("contact", "contact_change"),
                                                         ("answer", "answer_change")])

REFERENCE_SQL: dict[str, str] = {
    "title_spellings": TITLE_SPELLINGS_SQL,
    "direct_report_counts": DIRECT_REPORT_COUNTS_SQL,
    "answer_question_coverage": ANSWER_COVERAGE_SQL,
    "repeated_answers": REPEATED_ANSWERS_SQL,
    "department_name_conflicts": DEPARTMENT_NAME_CONFLICTS_SQL,
    "duplicate_external_ids": DUPLICATE_EXTERNAL_IDS_SQL,
    "answers_wide_to_long": ANSWERS_WIDE_TO_LONG_SQL,
    "answers_long_to_wide": ANSWERS_LONG_TO_WIDE_SQL,
    "rejected_phones": REJECTED_PHONES_SQL,
    "duplicate_person_candidates": DUPLICATE_PERSONS_SQL,
    "directory_filter_funnel": DIRECTORY_FILTER_FUNNEL_SQL,
    "location_data_quality": LOCATION_DATA_QUALITY_SQL,
    "reporting_chain": REPORTING_CHAIN_SQL,
    "org_depth": ORG_DEPTH_SQL,
    "total_headcount_under": TOTAL_HEADCOUNT_SQL,
    "reporting_cycles": REPORTING_CYCLES_SQL,
    "team_members_under": TEAM_MEMBERS_SQL,
    "late_edits": LATE_EDITS_SQL,
}
