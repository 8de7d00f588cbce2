"""Document fingerprints by winnowing, in DataFrame expressions only.

A text is read as units: parts of words of up to four letters, and single signs
or characters of scripts without spaces. Every unit is hashed once, and each run
of `GRAM` units gets its hash from theirs. Of every
`WINDOW` consecutive run hashes the smallest is kept, the rightmost of equal
ones, with its position. Any passage of GRAM + WINDOW - 1 units that two texts
share therefore leaves a common hash in both fingerprints. White space and
case don't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovelake.operators.joins import join_dimension
from groovelake.session import materialize

GRAM, WINDOW, PART = 4, 8, 4
# Up to 4 letters and digits of scripts with spaces (Latin to Armenian, combining
# marks, scripts of India), or any other character but white space.
UNIT = r"[a-z0-9ß-֏ऀ-෿]{1,4}|[^\s\p{Z}]"
# Low bits of a window's entries hold the position counted down, so that the
# least entry is the rightmost one of equal hashes.
_POSITIONS = (1 << 31) - 1


def _runs(array: str, count: int, apart: int, joined) -> Column:
    """`joined` of `count` entries, `apart` places from each other, from each place on."""
    left = F.greatest(F.size(array) - (count - 1) * apart, F.lit(0))
    return F.transform(F.slice(array, 1, left), lambda x, i: joined(x, *[F.get(F.col(array), i + k * apart) for k in range(1, count)]))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column `name`: array of (position, hash), positions in units from 0.

    A text with fewer than `GRAM` units has one hash, of all of them; a null,
    empty or blank text has none.
    """
    units, grams, least = (f"__{name}_{k}" for k in ("units", "grams", "least"))
    df = df.withColumn(units, F.transform(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(UNIT), F.lit(0)), lambda u: F.xxhash64(u)))
    few = F.when(F.size(units) > 0, F.array(F.xxhash64(units))).otherwise(F.array().cast("array<bigint>"))
    df = df.withColumn(grams, F.when(F.size(units) < GRAM, few).otherwise(_runs(units, GRAM, 1, F.xxhash64)))
    df = df.withColumn(least, F.transform(grams, lambda h, i: h.bitwiseAND(F.lit(~_POSITIONS)).bitwiseOR((F.lit(_POSITIONS) - i).cast("long"))))
    one = F.size(grams) <= WINDOW
    # A window's least entry is the least of its parts' least entries.
    df = df.withColumn(least, F.when(one, F.col(least)).otherwise(_runs(least, PART, 1, F.least)))
    df = df.withColumn(least, F.when(~one, _runs(least, WINDOW // PART, PART, F.least)).when(F.size(grams) > 0, F.array(F.array_min(least)))
                       .otherwise(F.col(least)))
    position = lambda e: (F.lit(_POSITIONS) - e.bitwiseAND(F.lit(_POSITIONS))).cast("int")
    kept = F.transform(F.array_distinct(least), lambda e: F.struct(position(e).alias("position"), F.get(F.col(grams), position(e)).alias("hash")))
    return df.withColumn(name, kept).drop(units, grams, least)


def likeness(a: str, b: str) -> Column:
    """Shared hashes over all hashes of two fingerprints, given as columns of
    hashes; two empty ones are alike."""
    x, y = F.col(a), F.col(b)
    union = F.size(F.array_union(x, y))
    return F.when(union > 0, F.size(F.array_intersect(x, y)) / union).otherwise(1.0)


def digest(fingerprint: str) -> Column:
    """A fingerprint's hashes and positions as one short string."""
    return F.lower(F.concat(F.lpad(F.hex(F.xxhash64(fingerprint)), 16, "0"), F.lpad(F.hex(F.hash(fingerprint)), 8, "0")))


_KEY = ["key", "rest"]


def following(docs: DataFrame) -> DataFrame:
    """For each document (doc_id, key, rest, text), the key of the document
    before it in descending order of doc_id, then key, and a third of that
    one's length. The last document precedes the first."""
    rank = [F.col("doc_id").desc_nulls_last(), F.col("key")]
    own = F.struct(*_KEY, "third")
    parts = materialize(docs.select("doc_id", *_KEY, F.floor(F.length("text") / 3).alias("third")).dropDuplicates(_KEY)
                        .repartitionByRange(*rank).withColumn("part", F.spark_partition_id()), "order")
    inner = parts.select(*_KEY, "part", F.lag(own).over(Window.partitionBy("part").orderBy(*rank)).alias("before"))
    # One row per partition: its last document precedes the next partition's first.
    last = F.max_by(own, F.struct(F.col("doc_id").isNull(), F.bitwise_not("doc_id"), F.col("key")))
    ends = parts.groupBy("part").agg(last.alias("last"))
    across = Window.orderBy("part")
    final = F.last("last").over(across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    links = ends.select("part", F.coalesce(F.lag("last").over(across), final).alias("earlier"))
    return (inner.join(F.broadcast(links), "part").withColumn("before", F.coalesce("before", "earlier"))
            .select(*_KEY, F.col("before.key").alias("to"), F.col("before.rest").alias("to_rest"), F.col("before.third").alias("need")))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its edited text, whose last third comes
    from the start of the next document in descending id order.

    `docs` needs doc_id and text (null: empty); other columns are ignored.
    Returns one row per input row: doc_id, n_chars, edited, own and changed
    (fingerprints), next_hashes. Rows without an id come after all others; rows
    equal in id and text count as one document and get equal results.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("key"), F.hash("doc_id", text).alias("rest"))
    sent = join_dimension(docs, following(docs), _KEY)
    sent = with_fingerprint(sent, "text", "next_print").select(
        F.col("to").alias("key"), F.col("to_rest").alias("rest"), F.expr("substring(text, 1, need)").alias("tail"), F.col("next_print.hash").alias("next_hashes")).dropDuplicates(_KEY)
    both = docs.join(sent, _KEY).withColumn("n_chars", F.length("text").cast("long"))
    both = both.withColumn("edited", F.expr("concat(substring(text, 1, n_chars - n_chars div 3), tail)"))
    return with_fingerprint(with_fingerprint(both, "text", "own"), "edited", "changed").select(
        "doc_id", "n_chars", "edited", "own", "changed", "next_hashes")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and their edited texts, with how alike they are."""
    found = fingerprint_edits(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), digest("own").alias("fingerprint"),
                        digest("changed").alias("edited_fingerprint"), likeness("own.hash", "changed.hash").alias("near_edited"),
                        likeness("own.hash", "next_hashes").alias("near_next"))
