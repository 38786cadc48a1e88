"""Bottom-k fingerprints of documents, in Spark column expressions only.

A fingerprint holds the k least hashes of a text's distinct five-word shingles.
The fingerprint of two parts together follows from theirs, so large texts or
whole collections can be sketched in parts. Two fingerprints tell how alike
the shingle sets are, how much of one lies in the other, and how many distinct
shingles there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm import tables

K, WORDS = 256, 5
#: Hashes keep so many bits: enough for trillions of shingles, and shorter to store than 64.
BITS = 48


def sketch(text: Column, k: int = K, words: int = WORDS) -> Column:
    """The ``k`` least shingle hashes of ``text``, ascending; a null text counts as empty.

    Words are what white space separates. A text with fewer than ``words`` words
    is one shingle; one without words has an empty sketch.
    """
    # Single spaces, which most words have between them, need no replacing.
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\S ]\s*| \s+", " ")
    codes = F.transform(F.split(F.trim(spaced), " "), lambda word: F.xxhash64(word))
    no_words = F.array().cast("array<bigint>")

    def shingles(c: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(c) - words, F.lit(0)))
        hashed = F.transform(starts, lambda i: F.shiftrightunsigned(F.xxhash64(*(F.get(c, i + n) for n in range(words))), 64 - BITS))
        return F.when(c[0] == F.xxhash64(F.lit("")), no_words).otherwise(hashed)

    # Bound to a lambda's variable, the words are hashed once, not once for each shingle.
    hashes = F.transform(F.array(codes), shingles)[0]
    return least(hashes, k)


def least(hashes: Column, k: int = K) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of both parts together."""
    return least(F.concat(a, b), k)


def distinct_shingles(a: Column, k: int = K) -> Column:
    """About how many distinct shingles the sketched text has; exact below ``k``."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) * float(1 << BITS) / F.element_at(a, -1))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity of the shingle sets, 0 to 1; two empty ones are alike."""
    both = merge(a, b, k)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of a's shingles that b has too, 0 to 1; an empty text lies in any."""
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """The sketch as one string, with 12 hexadecimal digits a hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), BITS // 4, "0")), "")


def with_neighbour_bucket(docs: DataFrame, rows: int = 2000) -> DataFrame:
    """``docs`` with ``bucket`` (ranges of ``doc_id`` of about ``rows`` rows) and ``guest``.

    The first row of each range also appears as the guest of the range before,
    and the very first as that of the last, so that in each range every own row
    finds its successor. There are at most 65,536 ranges.
    """
    ids = docs.select(F.col("doc_id").cast("double").alias("id"))
    n = ids.count()
    coarse, fine = min(256, 1 + n // rows), min(256, 1 + n // (256 * rows))
    cuts = ids.agg(F.percentile_approx("id", [k / coarse for k in range(coarse + 1)], 10_000)).first()[0] or [0.0]
    cuts = sorted(set(cuts))

    def descend(low: int, high: int) -> Column:
        if high - low <= 1:
            width = (cuts[low + 1] - cuts[low]) if low + 1 < len(cuts) else 1.0
            inner = F.floor((F.col("doc_id").cast("double") - F.lit(cuts[low])) / F.lit(width) * fine)
            return F.lit(low * fine) + F.greatest(F.lit(0), F.least(F.lit(fine - 1), inner))
        middle = (low + high) // 2
        return F.when(F.col("doc_id").cast("double") < cuts[middle], descend(low, middle)).otherwise(descend(middle, high))

    bucket = F.coalesce(descend(0, len(cuts)), F.lit(0)).cast("int")  # a null id sorts first
    firsts = docs.select("doc_id", bucket.alias("bucket")).groupBy("bucket").agg(F.min(F.struct("doc_id")).alias("first"))
    order = Window.orderBy("bucket")  # one row for each range
    before = firsts.select(
        F.col("first.doc_id").alias("_first"), F.col("bucket").alias("_own"),
        F.coalesce(F.lag("bucket").over(order), F.max("bucket").over(Window.partitionBy())).alias("_before"),
    )
    placed = docs.withColumn("_own_bucket", bucket).join(
        F.broadcast(before), (F.col("_own_bucket") == F.col("_own")) & F.col("doc_id").eqNullSafe(F.col("_first")), "left"
    )
    seats = F.array(F.struct(F.col("_own_bucket").alias("bucket"), F.lit(False).alias("guest")))
    guest = F.array(F.struct(F.col("_before").alias("bucket"), F.lit(True).alias("guest")))
    seats = F.when(F.col("_own").isNull(), seats).otherwise(F.concat(seats, guest))
    return placed.select(*docs.columns, F.inline(seats))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy whose last half comes from the next document.

    The last half (rounded down) of a text's characters is replaced by as many
    from the start of the next text in ``doc_id`` order; the first follows
    the last. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and the resemblance of the
    fingerprint to the edited text's (``near_edited``) and to the next
    document's (``near_next``). Null texts count as empty. Rows that share an
    ``doc_id`` follow each other in the order of their texts.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = with_neighbour_bucket(texts).repartition("bucket").withColumn("sketch", sketch(F.col("text")))
    following = Window.partitionBy("bucket").orderBy("guest", "doc_id", "text")
    paired = own.select(
        "doc_id", "text", "sketch", "guest", F.lead("text").over(following).alias("next_text"), F.lead("sketch").over(following).alias("next_sketch")
    ).where("NOT guest")
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = paired.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)))
    done = edited.withColumn("edited_sketch", sketch(F.col("edited")))
    return done.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def fingerprint_edits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fingerprint_edits(tables.documents(spark, base_dir))
