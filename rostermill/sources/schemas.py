"""Declared schemas of the source tables.

Sources are always read with these schemas, never inferred, so a changed or
malformed extract fails at the scan instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()
TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


LEGACY_EMPLOYEE = _schema(
    ("id", L), ("status", S), ("external_id", S), ("title", S), ("first_name", S),
    ("last_name", S), ("alias", S), ("manager_id", L), ("dept_id", L), ("loc_id", L),
    ("anniversary", TS), ("business_phone", S), ("mobile", S), ("escalation1", S),
    ("escalation2", S), ("escalation3", S),
)

DIRECTORY_EXPORT = _schema(
    ("external_id", S), ("account_name", S), ("mail", S), ("object_guid", T.BinaryType()),
    ("account_flags", I), ("object_category", S), ("object_class", T.ArrayType(S, True)),
    ("parent_dn", S), ("given_name", S), ("surname", S), ("telephone", S), ("when_changed", TS),
)

LEGACY_LOCATION = _schema(
    ("id", L), ("facility", S), ("address1", S), ("address2", S), ("city", S),
    ("state", S), ("zip", S), ("main_phone", S),
)

LEGACY_DEPARTMENT = _schema(("id", L), ("number", I), ("name", S))

ORGANIZATION = _schema(("organization_id", L), ("organization", S))

QUESTION = _schema(("question_id", L), ("question_text", S))

EMPLOYEE_ANSWER = _schema(
    ("employee_answer_id", L), ("employee_id", L), ("question_number", I),
    ("question_id", L), ("answer", S),
)

EMPLOYEE_ANSWER_WIDE = _schema(
    ("employee_answer_id", L), ("employee_id", L), ("question1_id", L),
    ("question2_id", L), ("answer1", S), ("answer2", S),
)

CONTACT_CHANGE = _schema(
    ("change_id", L), ("op", S), ("contact_id", L), ("employee_id", L), ("contact", S),
    ("contact_type_id", L), ("submitted_at", TS),
)

ANSWER_CHANGE = _schema(
    ("change_id", L), ("op", S), ("employee_answer_id", L), ("employee_id", L),
    ("question_number", I), ("question_id", L), ("answer", S), ("submitted_at", TS),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "legacy_employee": LEGACY_EMPLOYEE,
    "legacy_employee_update": LEGACY_EMPLOYEE,
    "directory_export": DIRECTORY_EXPORT,
    "legacy_location": LEGACY_LOCATION,
    "legacy_department": LEGACY_DEPARTMENT,
    "organization": ORGANIZATION,
    "question": QUESTION,
    "employee_answer": EMPLOYEE_ANSWER,
    "employee_answer_wide": EMPLOYEE_ANSWER_WIDE,
    "contact_change": CONTACT_CHANGE,
    "answer_change": ANSWER_CHANGE,
}
