"""Token counts through a cache of content digests.

Counting tokens is the slowest step of a corpus census, and most of a corpus
is unchanged between two runs. A stored table maps (text digest, tokenizer
digest) to a count. A run joins its texts to that table, encodes each missing
text once however many rows carry it, and appends the new counts.
"""

from __future__ import annotations

import hashlib
import pathlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.llm.columns import content_key, or_empty
from rostermill.llm.tokenizers import text_encoder

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer file: counts of another version are never reused."""
    return hashlib.sha256(pathlib.Path(path).read_bytes()).hexdigest()


def _count(path: str):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = text_encoder(path)
        for texts in batches:
            yield pa.array([len(ids) // 4 for ids in encode(texts.to_pylist())], pa.int64())
    return F.arrow_udf(run, "long", F.ArrowUDFType.SCALAR_ITER)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to every row and drop the text column.

    ``tokenizer`` is a vocabulary file that every executor can read, ``cache``
    a shared folder that this function creates on first use and appends to.
    NULL counts as the empty text, which has no tokens. Rows with equal texts
    share one cached count. Input columns named ``n_bytes``, ``n_tokens`` or
    ``digest`` are replaced.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").partitionBy("tokenizer").parquet(cache)

    def known() -> DataFrame:
        # Two runs at the same time may both append a text's count.
        return (spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
                .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))

    content = or_empty(F.col(f"`{text}`"))
    missing = (docs.select(content_key(content).alias("digest"), content.alias("text"))
               .join(known(), "digest", "left_anti").dropDuplicates(["digest"]))
    (missing.select("digest", _count(tokenizer)("text").alias("n_tokens"), F.lit(version).alias("tokenizer"))
     .write.mode("append").partitionBy("tokenizer").parquet(cache))

    sized = docs.withColumns({"digest": content_key(content), "n_bytes": F.octet_length(content).cast("long")})
    return sized.drop(text, "n_tokens").join(known(), "digest", "left").drop("digest")
