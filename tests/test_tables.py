import pytest

from rostermill.operators.constraints import TableSpec
from rostermill.sources.tables import LoadRefused, current, load, recreate, stage

SPEC = TableSpec("person", (("id", "bigint"), ("name", "string")), key="id", widths={"name": 5})


def test_recreate_then_load_then_refuse(spark, tmp_path):
    root = str(tmp_path)
    empty = recreate(spark, root, SPEC)
    assert empty.count() == 0 and empty.columns == ["id", "name"]
    load(spark.createDataFrame([(1, "ann"), (2, "bo")], "id int, name string"), root, SPEC)
    assert current(spark, root).count() == 2
    with pytest.raises(LoadRefused):
        load(spark.createDataFrame([(2, "dup")], "id long, name string"), root, SPEC)
    with pytest.raises(LoadRefused):
        load(spark.createDataFrame([(3, "toolong")], "id long, name string"), root, SPEC)
    assert current(spark, root).count() == 2
    assert dict(current(spark, root).dtypes)["id"] == "bigint"


def test_stage_replaces_for_readers(spark, tmp_path):
    root = str(tmp_path)
    stage(spark.range(3), root)
    stage(spark.range(7), root)
    assert current(spark, root).count() == 7
