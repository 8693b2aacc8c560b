"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is written and read
again as the next stage's documents. All but the last keep the columns of ``documents``. The
columns travel in one struct, so that none of them clashes with what a stage adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.llm.benchmark_overlap import find_overlaps
from rostermill.llm.columns import content_key
from rostermill.llm.line_quality import judge_lines
from rostermill.llm.packing import pack_documents
from rostermill.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, table, vocabulary
from rostermill.llm.repeated_passages import remove_repeated
from rostermill.llm.similar_documents import near_duplicate_groups
from rostermill.session import materialize


def _as_rows(docs: DataFrame) -> DataFrame:
    """Each document as a struct, with its text beside it."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "text")


def _documents(rows: DataFrame, columns: list[str], text: str | None = None) -> DataFrame:
    """The documents of ``rows`` with their own columns; ``text`` names the column of their new text."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")} if text else {}
    return rows.select(*[new.get(c, F.col("document")[c]).alias(c) for c in columns])


def quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove lines that are no running text, and documents that are mostly such lines."""
    return _documents(judge_lines(_as_rows(docs)).where("kept"), docs.columns, "clean_text")


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    The text is part of a document's name here, so rows without an id and
    different texts under one id are kept apart.
    """
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
                    content_key(F.col("text")).alias("content"))
    named = docs.select(name.alias("name"), "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    kept = near_duplicate_groups(named.select("name", "text"), doc_id="name").where("name = component_id")
    first = named.drop("text").join(kept.select("name").distinct(), "name", "left_semi").dropDuplicates(["name"])
    return _documents(first, docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that occur more than once."""
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("document")["text"])
    cleaned = remove_repeated(_as_rows(docs)).withColumn("rest", text)
    return _documents(cleaned.where("rest <> ''"), docs.columns, "rest")


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage.

    They are named by their text, so rows without an id go as well, and
    clean texts stay that share an id with a copied one.
    """
    found = find_overlaps(docs.select(content_key(F.col("text")).alias("digest"), "text"),
                          table(spark, source_dir, "benchmark")).where(F.size("hits") > 0)
    return docs.join(found, content_key(docs["text"]) == found["digest"], "left_anti")


def packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Training sequences: every piece with its token ids, its sequence and its offset there."""
    return pack_documents(docs.select("doc_id", "text"), vocabulary(), END_OF_DOCUMENT, SEQUENCE_TOKENS)


STAGES = [("quality", quality), ("near duplicates", near_duplicates), ("repeated passages", repeated_passages),
          ("decontamination", decontamination), ("packing", packing)]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir))
    return docs
