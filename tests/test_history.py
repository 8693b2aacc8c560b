"""Changes between two directories over hand-written rows (all made up for the test)."""

from rostermill.plans.history import DirectoryHistory, directory_changes

SCHEMA = "object_guid string, employee_id long, title string, mail string"


def test_joined_left_and_changed(spark):
    before = [("same", 1, "Clerk", None), ("gone", 2, "Clerk", "a"), ("moved", 3, "Clerk", "b"), ("emptied", 4, "Clerk", "c"),
              ("twice", 5, "A", "x"), ("twice", 5, "B", "y"), ("fewer", 6, "A", "x"), ("fewer", 6, "A", "x"), (None, 7, "A", "x")]
    after = [("same", 9, "Clerk", None), ("new", 2, "Clerk", "a"), ("moved", 8, "clerk", "B"), ("emptied", 4, "Clerk", None),
             ("twice", 5, "A", "y"), ("twice", 5, "B", "x"), ("fewer", 6, "A", "x"), (None, 7, "Z", "x"), (None, 8, "Z", "x")]
    got = directory_changes(spark.createDataFrame(before, SCHEMA), spark.createDataFrame(after, SCHEMA))
    # The two rows of "twice" swapped their mail: the values over both are the same.
    assert {r["object_guid"]: (r["change"], r["changed_columns"]) for r in got.collect()} == {
        "gone": ("left", []), "new": ("joined", []), "moved": ("changed", ["mail", "title"]), "emptied": ("changed", ["mail"]),
        "fewer": ("changed", ["mail", "title"])}


def test_refresh_is_kept_once(spark, tmp_path):
    kept = DirectoryHistory(str(tmp_path))
    kept.keep(1, spark.range(3))
    (tmp_path / "refresh=2" / "directory-stopped").mkdir(parents=True)  # a refresh that was stopped before its end
    assert kept.has(spark, 1) and not kept.has(spark, 2)
    assert kept.keep(1, spark.range(9)).count() == 3
    assert kept.keep(2, spark.range(5)).count() == 5 and kept.read(spark, 1).count() == 3


def test_a_person_with_one_row_gone_and_one_unchanged_has_changed(spark):
    before = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), ("b", "x")], "object_guid string, city string")
    after = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "x")], "object_guid string, city string")
    assert [tuple(r) for r in directory_changes(before, after).collect()] == [("a", "changed", ["city"])]
