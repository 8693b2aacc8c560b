"""Stages of the corpus pipeline over small texts made up for the test."""

import re
from collections import Counter

import pytest

import corpus_pipeline

CLASHES = "name string, kept string, original string, rest string, document string, digest string, n_words string"


def prose(word, n=60):
    """Running text of ``n`` different words."""
    return " ".join(f"{word}{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(n)) + "."


def documents(spark, rows):
    """Rows of (doc_id, text) with columns whose names the stages use themselves."""
    extra = tuple(c.split()[0] for c in CLASHES.split(", "))
    return spark.createDataFrame([(i, t, *extra) for i, t in rows], f"doc_id long, text string, {CLASHES}").repartition(3)


def check(docs, left, expected):
    """The rows left, and every other column as it was."""
    assert left.columns == docs.columns and dict(left.dtypes) == dict(docs.dtypes)
    rows = [r.asDict() for r in left.collect()]
    assert Counter((r.pop("doc_id"), r.pop("text")) for r in rows) == Counter(expected)
    assert all(k == v for r in rows for k, v in r.items())


def function_runs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"ArrowEvalPython", plan.split("== Initial Plan ==")[0]))


def test_quality(spark):
    good = prose("ma")
    docs = documents(spark, [(1, good), (2, f"Home | About\n{good}"), (3, "Too short."), (4, None), (5, ""), (None, good), (1, good)])
    left = corpus_pipeline.quality(spark, docs, "")
    check(docs, left, [(1, good), (2, good), (None, good), (1, good)])
    assert function_runs(left) == 1


def test_near_duplicates(spark):
    text, other = prose("ma"), prose("zu")
    docs = documents(spark, [(3, text), (2, text), (5, text.replace("maaa", "x")), (7, other), (None, other), (9, None), (8, ""), (7, text)])
    left = corpus_pipeline.near_duplicates(spark, docs, "")
    check(docs, left, [(2, text), (7, other), (9, None), (8, "")])


def test_repeated_passages(spark):
    passage, a, b = prose("pa", 50), prose("a"), prose("b")
    docs = documents(spark, [(1, f"{a} {passage}"), (2, f"{passage} {b}"), (3, "Short\n text."), (4, passage), (5, None), (6, "")])
    left = corpus_pipeline.repeated_passages(spark, docs, "")
    check(docs, left, [(1, a), (2, b), (3, "Short\n text.")])
    assert function_runs(left) == 1


def test_decontamination_judges_texts_not_ids(spark, tmp_path):
    question = "which of these nine rivers flows north through the old harbour town"
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, [(1, "Clean text."), (1, f"Copied: {question}?"), (None, question.upper()), (None, "Clean too."), (2, None), (3, "")])
    left = corpus_pipeline.decontamination(spark, docs, str(tmp_path))
    check(docs, left, [(1, "Clean text."), (None, "Clean too."), (2, None), (3, "")])


def test_packing(spark):
    docs = documents(spark, [(1, prose("ma", 3000)), (2, "Short."), (3, None), (None, "No id.")])
    pieces = corpus_pipeline.packing(spark, docs, "").collect()
    assert {p["doc_id"] for p in pieces} == {1, 2, 3, None} and all(len(p["ids"]) == 4 * p["length"] for p in pieces)
    ends = Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends[p["sequence_id"]]
        ends[p["sequence_id"]] += p["length"]
    assert max(ends.values()) <= corpus_pipeline.SEQUENCE_TOKENS


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_table(spark, tmp_path, name, stage):
    spark.createDataFrame([("q", "one two three")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert stage(spark, documents(spark, [(1, "x")]).where("doc_id > 1"), str(tmp_path)).count() == 0
