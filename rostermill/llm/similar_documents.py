"""Exact near-duplicate search: documents whose word n-grams have a high Jaccard similarity.

Two similar sets differ in few n-grams. If the universe of n-grams is hashed into
more segments than that, some segments hold the same n-grams in both sets, so
equal segment contents find every similar pair. The number of segments follows from
the size band of a set. Each set indexes just as many filled segments as the
similarity demands, plus some to spare; the spare ones let it ignore its most
frequent segments, which come from passages that many unrelated documents
quote. Pairs that remain are compared n-gram by n-gram.

Groups of copies are never expanded into all pairs. Equal sets are one node.
In each group of candidates all nodes are first compared with one of them, and
only nodes that still lie in different components are compared with each other.
Set sizes and parity bits (each n-gram flips one bit, so two sets differ in at
least as many n-grams as bits) rule out nearly all of those pairs unread.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostermill.llm.columns import content_key, or_empty
from rostermill.llm.ngrams import MIX, gram_hashes
from rostermill.operators.components import components
from rostermill.session import materialize

BAND = 3.0
SPARE = 0.05
SEEN_SETS = 1_000_000
PARITY_WORDS = 16


def shingle_hashes(text: str, gram: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``gram`` lower-cased words; a shorter text is one run."""
    words = text.encode().lower().split()
    return np.unique(gram_hashes(words, min(gram, len(words)))).view(np.uint64) if words else np.empty(0, np.uint64)


def segment_keys(shingles: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """Size bands with the keys of the filled segments that a set indexes in them.

    A set of n differs from a similar one in at most n * (1 - t) / t n-grams, t being the
    threshold. That many filled segments plus the spare ones, taken in
    universe order, always leave an equal one. A set near the top of its band
    also joins the next band, where larger partners are.
    """
    size = len(shingles)
    if not size:
        return []
    needed = size * (100 - percent) // percent + 1 + int(SPARE * size)
    band = int(math.log(size, BAND) + 1e-9)
    found = []
    for b in (band, band + 1) if size * 100 >= percent * BAND ** (band + 1) else (band,):
        top = BAND ** (b + 1)
        segments = int(top * (100 - percent) / percent * 1.3 + SPARE * top) + 24
        mixed = (shingles ^ (shingles >> np.uint64(31))) * MIX
        place = ((mixed >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        order = np.argsort(place, kind="stable")
        place = place[order]
        firsts = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1])
        content = np.add.reduceat((mixed ^ (mixed >> np.uint64(29)))[order] * MIX, firsts)
        keys = (content ^ ((place[firsts] + np.uint64(b << 32)) * MIX)) * MIX
        if len(firsts) < needed:  # too few filled segments: such sets also meet by single n-grams
            found.append((-1 - b, shingles.view(np.int64)))
        found.append((b, keys.view(np.int64)[:needed]))
    return found


def _index(percent: int, gram: int):
    """Size of each text's set and the segments it indexes; a text this task has seen already indexes none."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen: set[int] = set()
        for texts in batches:
            sizes, counts, bands, keys = [], [0], [], [np.empty(0, np.int64)]
            for text in texts:
                text = text.as_py()
                shingles, name = shingle_hashes(text, gram), hash(text)
                found = [] if name in seen else segment_keys(shingles, percent)
                seen.add(name)
                sizes.append(len(shingles))
                counts.append(sum(len(k) for _, k in found))
                bands += [(b, len(k)) for b, k in found]
                keys += [k for _, k in found]
            if len(seen) > SEEN_SETS:
                seen.clear()
            names, repeats = zip(*bands) if bands else ((), ())
            segments = pa.StructArray.from_arrays(
                [pa.array(np.repeat(np.array(names, np.int8), repeats)), pa.array(np.concatenate(keys))], ["band", "key"])
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), segments)],
                ["size", "segments"])
    return F.arrow_udf(run, "size long, segments array<struct<band:tinyint,key:long>>", F.ArrowUDFType.SCALAR_ITER)


def _shingles(gram: int):
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_hashes(t.as_py(), gram).view(np.int64) for t in texts], pa.list_(pa.int64()))
    return F.arrow_udf(run, "array<long>")


def _parity(gram: int):
    """For each text ``PARITY_WORDS`` 64-bit words in which every n-gram of the set flips one bit."""
    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            places = (shingle_hashes(text.as_py(), gram) * MIX) >> np.uint64(32)
            odd = np.bincount((places % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
            rows.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
        return pa.array(rows, pa.list_(pa.int64()))
    return F.arrow_udf(run, "array<long>")


def _may_link(percent: int):
    """Whether sizes and parity bits of ``x`` and ``y`` allow the similarity."""
    bits = sum((F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(PARITY_WORDS)), F.lit(0))
    small, large = F.least("x.size", "y.size"), F.greatest("x.size", "y.size")
    return (small * 100 >= large * percent) & (bits * (100 + percent) <= (small + large) * (100 - percent))


def _similar(percent: int, gram: int):
    """Whether two texts have a similarity of ``percent`` or more, on the words themselves."""
    def shingles(text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        n = min(gram, len(words))
        return set(zip(*(words[i:] for i in range(n))))

    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        out, last, a = [], None, set()
        for x, y in zip(left, right):
            x, y = x.as_py(), y.as_py()
            if x != last:
                last, a = x, shingles(x)
            b = shingles(y)
            common = len(a & b)
            out.append(100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(out)
    return F.arrow_udf(run, "boolean")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int, gram: int) -> DataFrame:
    left, right = (texts.select(F.col("node").alias(n), F.col("text").alias(f"text_{n}")) for n in "ab")
    return materialize(pairs.join(left, "a").join(right, "b")
                       .where(_similar(percent, gram)("text_a", "text_b")).select("a", "b"))


def text_names(docs: DataFrame, source: Column) -> Column:
    """A 64-bit name for each text that no other text of ``docs`` has.

    Names are hashes. In billions of texts a few different ones share a hash,
    and these take a hash of their digest instead. About n * n / 2**65 hashes are
    shared, 270 at a hundred billion texts.
    """
    name, digest = F.xxhash64(source), content_key(source)
    shared = [r["name"] for r in docs.groupBy(name.alias("name")).agg(F.min(digest).alias("low"), F.max(digest).alias("high"))
              .where("low <> high").select("name").collect()]
    return F.when(name.isin(shared), F.xxhash64(digest)).otherwise(name) if shared else name


def near_duplicate_groups(docs: DataFrame, percent: int = 75, gram: int = 5, text: str = "text",
                          doc_id: str = "doc_id") -> DataFrame:
    """Add ``n_shingles`` and ``component_id`` to every document and drop its text.

    Two documents are linked when their sets of ``gram``-word runs have a
    Jaccard similarity of ``percent`` or more; ``component_id`` is the smallest
    id that links lead to. A text of fewer words is one run. NULL texts and
    texts without words have no runs, link to nothing and keep their own id.
    Rows with equal texts are always together. Input columns named like a
    result column are replaced.
    """
    source, name = or_empty(F.col(f"`{text}`")), F.col(f"`{doc_id}`")
    node = text_names(docs, source)
    keep = [F.col(f"`{c}`") for c in docs.columns if c != text and c.lower() not in ("n_shingles", "component_id")]
    indexed = materialize(docs.select(F.struct(*keep).alias("row"), node.alias("node"), _index(percent, gram)(source)
                                      .alias("set")).select("row", "node", "set.*"))

    by_key = Window.partitionBy("key")
    shared = materialize(
        indexed.select("node", F.inline("segments"))
        .select("node", "band", "key", F.count("*").over(by_key).alias("nodes"),
                (F.min("node").over(by_key) != F.max("node").over(by_key)).alias("shared"))
        .where("shared").drop("shared").dropDuplicates(["key", "node"]))
    sizes = indexed.select("row", "node", "size")

    # A similar partner shares at least this many segments, or one where single n-grams are indexed.
    spare = F.when(F.col("band") < 0, 0).otherwise(F.floor(F.lit(SPARE * percent / 100) * F.col("size")))
    per_node = (shared.groupBy("node", "band").count().join(sizes.select("node", "size").distinct(), "node")
                .where(F.col("count") > spare))
    texts = docs.select(node.alias("node"), source.alias("text"))
    suspects = materialize(texts.join(per_node.select("node").distinct(), "node").dropDuplicates(["node"]))

    # Most of a similar pair's n-grams are in both, so they occur twice among the suspects.
    grams = suspects.select("node", F.explode(_shingles(gram)("text")).alias("shingle"))
    common = grams.join(grams.groupBy("shingle").count().where("count > 1").select("shingle"), "shingle", "left_semi")
    likely = materialize(common.groupBy("node").count().join(sizes.select("node", "size").distinct(), "node")
                         .where(F.col("count") * 100 >= F.col("size") * percent)
                         .select("node", "size", (F.col("count") / F.col("size")).alias("share")))
    texts = materialize(suspects.join(likely, "node").withColumn("parity", _parity(gram)("text")))

    frequent_first = Window.partitionBy("node", "band").orderBy(F.desc("nodes"), "key")
    groups = materialize(shared.join(likely, "node").withColumn("place", F.row_number().over(frequent_first))
                         .where(F.col("place") > spare).select("key", "node", "share"))

    # An original shares all its n-grams with its copies, so it is the best one to compare them with.
    centres = groups.groupBy("key").agg(F.max(F.struct("share", "node"))["node"].alias("a"))
    stars = groups.join(centres, "key").select("a", F.col("node").alias("b")).where("a <> b").distinct()
    links = _confirmed(stars, texts, percent, gram)
    parts = components(links)
    placed = groups.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    split = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    apart = materialize(placed.join(split, "key").select("key", "node", "part")
                        .join(texts.select("node", "size", "parity"), "node"))
    crossing = (apart.alias("x").join(apart.alias("y"), (F.col("x.key") == F.col("y.key")) & _may_link(percent)
                                      & F.expr("x.node < y.node AND x.part <> y.part"))
                .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    missed = _confirmed(crossing, texts, percent, gram)
    if not missed.isEmpty():
        parts = components(links.unionByName(missed))

    whole = sizes.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    least = whole.where("size > 0").groupBy("part").agg(F.min(F.col("row")[doc_id]).alias("component_id"))
    own = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("row")[doc_id])
    return whole.join(least, "part", "left").select("row.*", F.col("size").alias("n_shingles"), own.alias("component_id"))
