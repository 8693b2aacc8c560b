import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostermill.functions import (
    any_equals,
    capitalize_first,
    concat_text,
    fixed_width_number,
    flag_clear,
    guid_text,
    is_rejected_phone,
    parse_phone,
    position_of,
    text_key,
    trimmed_length,
)


# Names, phone numbers and GUID bytes in these tests are made up for the test.
def one_col(spark, values, kind=T.StringType()):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", kind)]))


def column(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_capitalize_first(spark):
    df = one_col(spark, ["mARY ann", "o'NEIL", "", None, "éLODIE"])
    assert column(df, capitalize_first("v")) == ["Mary ann", "O'neil", "", None, "Élodie"]


def test_trimmed_length_ignores_trailing_spaces_only(spark):
    df = one_col(spark, ["ab  ", "  ab", None])
    assert column(df, trimmed_length("v")) == [2, 4, None]


def test_position_of_ignores_case(spark):
    df = one_col(spark, ["IT CONTRACTOR", "Clerk", None])
    assert column(df, position_of("Contractor", "v")) == [4, 0, None]


def test_concat_text_counts_null_as_empty(spark):
    df = spark.createDataFrame([("Lee", None)], "last string, first string")
    assert column(df, concat_text("last", F.lit(", "), "first")) == ["Lee, "]


def test_text_key(spark):
    df = one_col(spark, ["Clerk", "CLERK", "clerk ", " clerk"])
    assert column(df, text_key("v")) == ["clerk", "clerk", "clerk", " clerk"]


@pytest.mark.parametrize("raw, number", [
    ("", 0), ("   ", 0), ("0", 0), ("5550100", 5550100), ("0123456789", 123456789),
    ("-123456789", -123456789), (" 5125550100 ", 5125550100), ("555-0100", None),
    ("(512) 555-0100", None), ("5125550100 x12", None), ("99999999999999999999", None),
    (None, None),
])
def test_parse_phone(spark, raw, number):
    assert column(one_col(spark, [raw]), parse_phone("v")) == [number]


def test_rejected_phone_rule(spark):
    values = ["", "0", "5550100", "555-0100", "99999999999999999999", None, " 42 ", "+15125550100"]
    assert column(one_col(spark, values), is_rejected_phone("v")) == [
        False, False, False, True, True, False, False, True]


def test_fixed_width_number(spark):
    df = one_col(spark, [0, 5550100, 123456789, -123456789, 5125550100, 15125550100, None],
                 T.LongType())
    assert column(df, fixed_width_number("v")) == [
        None, None, None, "-123456789", "5125550100", None, None]


def test_guid_text(spark):
    raw = bytes.fromhex("00112233445566778899aabbccddeeff")
    df = one_col(spark, [bytearray(raw), None], T.BinaryType())
    assert column(df, guid_text("v")) == ["33221100-5544-7766-8899-AABBCCDDEEFF", None]


def test_guid_text_matches_little_endian_uuid(spark):
    import uuid
    raw = uuid.uuid4().bytes
    df = one_col(spark, [bytearray(raw)], T.BinaryType())
    assert column(df, guid_text("v")) == [str(uuid.UUID(bytes_le=raw)).upper()]


def test_flag_clear(spark):
    df = one_col(spark, [512, 514, 66050, None], T.IntegerType())
    assert column(df, flag_clear("v", 2)) == [True, False, False, True]


def test_any_equals_never_matches_null(spark):
    df = spark.createDataFrame([("", None), (None, None), ("1", "2")], "a string, b string")
    assert column(df, any_equals(["a", "b"], "")) == [True, False, False]


def test_strict_phone_cast_fails_on_bad_text(spark):
    from rostermill.functions import to_bigint
    assert column(one_col(spark, ["", "42"]), to_bigint("v", strict=True)) == [0, 42]
    with pytest.raises(Exception):
        one_col(spark, ["555-0100"]).select(to_bigint("v", strict=True)).collect()


def test_number_before_a_line_break_is_rejected(spark):
    row = spark.createDataFrame([("5125550100\n",)], "t string").select(
        parse_phone("t").alias("value"), is_rejected_phone("t").alias("rejected")).first()
    assert row["value"] is None and row["rejected"]
