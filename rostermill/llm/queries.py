"""Runnable corpus queries: each takes a session and a folder of ``<table>.parquet`` and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.llm.benchmark_overlap import find_overlaps, words_hit
from rostermill.llm.columns import or_empty
from rostermill.llm.filter_audit import audit_filters, text_failures, with_copies_marked
from rostermill.llm.fingerprints import fingerprint_groups
from rostermill.llm.license_scan import scan_licenses
from rostermill.llm.line_quality import judge_lines
from rostermill.llm.main_text import extract_main_text
from rostermill.llm.packing import pack_documents
from rostermill.llm.repeated_passages import remove_repeated
from rostermill.llm.shards import shuffle_into_shards
from rostermill.llm.similar_documents import near_duplicate_groups
from rostermill.llm.token_counts import count_tokens
from rostermill.llm.url_rules import judge_urls
from rostermill.llm.whitening import fixed_point, whiten
from rostermill.session import work_root

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096
TOKEN_LIMIT = 2048
SHARDS = 8
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents against benchmark items: words inside copied 10-word windows and the items they come from."""
    found = find_overlaps(table(spark, source_dir, "documents").select("doc_id", "text"),
                          table(spark, source_dir, "benchmark"))
    hit = words_hit(F.col("hits")).cast("long")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, source_dir, "pages").select("page_id", "url", "html"))


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that lie in 35-word windows found more than once, and a digest of the rest."""
    return (remove_repeated(table(spark, source_dir, "documents").select("doc_id", "text"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def training_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each tokenized document goes among training sequences of 4,096 tokens."""
    return pack_documents(table(spark, source_dir, "documents").select("doc_id", "text"), vocabulary(), END_OF_DOCUMENT,
                          SEQUENCE_TOKENS, with_ids=False)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's URL against the allow and block rules."""
    rules = spark.range(1).select(F.inline(F.array(*[F.struct(
        F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict"))
        for host, path, verdict in URL_RULES])))
    return (judge_urls(table(spark, source_dir, "pages").select("page_id", "url"), rules)
            .select("page_id", "host", "path", "rule", "verdict"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line-first quality verdict of every document, with the counts behind it."""
    return judge_lines(table(spark, source_dir, "documents").select("doc_id", "text"), with_text=False).drop("text")


def shuffled_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """A uniform shuffle of all documents into eight shards whose row counts differ by one at most."""
    text = or_empty(F.col("text"))
    rows = table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"))
    return shuffle_into_shards(rows, SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.75 or more over five-word runs."""
    return near_duplicate_groups(table(spark, source_dir, "documents").select("doc_id", "text"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document, counted through a cache that starts empty for this call.

    To keep counts between runs, call ``count_tokens`` with a folder of your own.
    """
    counted = count_tokens(table(spark, source_dir, "documents").select("doc_id", "text"), vocabulary(),
                           f"{work_root(spark)}/token-counts/{uuid.uuid4().hex}")
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that each document names, and the licence sentences found in it."""
    return scan_licenses(table(spark, source_dir, "documents").select("doc_id", "text"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five document filters remove in each language, for all orders in which they could run.

    A: too few words, B: too few different words, C: too many capitals, D: symbols, E: a copy of an earlier document.
    Losses of documents labelled good or toxic are counted as well.
    """
    docs = with_copies_marked(
        table(spark, source_dir, "documents").select("doc_id", "lang", "text", text_failures(F.col("text")).alias("fails")),
        "copied")
    labels = (table(spark, source_dir, "labels").groupBy("doc_id")
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    failures = {"A": F.col("fails.short"), "B": F.col("fails.repetitive"), "C": F.col("fails.shouting"),
                "D": F.col("fails.symbols"), "E": F.col("copied")}
    return audit_filters(docs.join(labels, "doc_id", "left"), "lang", failures,
                         {"good": F.col("good"), "toxic": F.col("toxic")})


def fingerprint_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by fingerprints that differ in three bits at most."""
    found = fingerprint_groups(table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight components of largest variance of every embedding, scaled to unit variance."""
    vectors = table(spark, source_dir, "embeddings").select("vec_id", fixed_point(F.col("embedding")).alias("vector"))
    rows, fit = whiten(vectors)
    explained = F.lit([float(e) for e in fit.explained] if fit else []).cast("array<double>")
    return rows.select("vec_id", F.posexplode("whitened").alias("place", "whitened"), "deviation").select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.centre.rows if fit else 0).cast("long").alias("n"),
        "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
        F.lit(fit.identity_error if fit else None).cast("double").alias("identity_error"))
