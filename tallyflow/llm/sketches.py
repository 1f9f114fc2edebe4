"""Document fingerprints that keep every shingle hash below a fixed fraction.

Since the threshold is the same for all documents, the sketch of a union is the
union of the sketches, and the share of a short document that a long one
contains can be read off their sketches however unequal they are. The smallest
hash is always kept, so that short documents have a sketch too; this survives
merging as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.tables import load_table

#: Words of a shingle; one hash in 2^KEPT_BITS is kept.
SHINGLE_WORDS, KEPT_BITS = 5, 2
#: Quantiles of the ids that neighbours are looked up between, and documents of one window.
QUANTILES, WINDOW_ROWS = 256, 4_000
#: Windows whose first ids (16 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_WINDOWS = 500_000


def sketch(text: Column) -> Column:
    """Sorted hashes of the text's word shingles that fall below the threshold.

    Words are runs without ASCII white space, lower-cased. A text shorter than
    a shingle is one shingle. Missing and wordless texts have an empty sketch.
    """
    return F.coalesce(_kept(_word_hashes(text)), F.array().cast("array<bigint>"))


def _word_hashes(text: Column) -> Column:
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _shingles(words: Column, length: Column | int) -> Column:
    """Hashes of all stretches of ``length`` words; fewer words are one shingle."""
    last = F.greatest(F.size(words) - length + 1, F.least(F.size(words), F.lit(1)))
    at = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(F.slice(words, i, length)))


def _kept(words: Column) -> Column:
    # Bound once as the only element of an array: each use of a column repeats its work.
    def below(hashes: Column) -> Column:
        few = F.filter(hashes, lambda h: F.shiftrightunsigned(h, 64 - KEPT_BITS) == 0)
        # Order of unsigned hashes: the smallest non-negative one, if there is any.
        least = F.coalesce(F.array_min(F.filter(hashes, lambda h: h >= 0)), F.array_min(hashes))
        return F.array_sort(F.array_distinct(F.array_compact(F.concat(few, F.array(least)))))

    return _bound(_bound(words, lambda all_words: _shingles(all_words, SHINGLE_WORDS)), below)


def _bound(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller document's shingles that the other has, 0 to 1.

    Two documents without words are alike, one without words is unlike any other.
    """
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def likeness(text_a: Column, text_b: Column, a: Column, b: Column) -> Column:
    """``containment`` of the sketches ``a`` and ``b`` of two texts, exact where one holds a single hash.

    Such a sketch, of a text with few words, says too little: its only hash may
    lie above the threshold, where a long text's sketch has none. There, all
    shingles of both texts are compared, as long as the shorter text if that has
    fewer words than a shingle.
    """
    def shared(words: Column) -> Column:
        length = F.least(F.size(words[0]), F.size(words[1]), F.lit(SHINGLE_WORDS))
        return _bound(F.transform(words, lambda w: F.array_distinct(_shingles(w, length))), lambda s: containment(s[0], s[1]))

    exact = _bound(F.array(_word_hashes(text_a), _word_hashes(text_b)), shared)
    return F.when(F.least(F.size(a), F.size(b)) == 1, exact).otherwise(containment(a, b))


def merge(a: Column, b: Column) -> Column:
    """Sketch of two documents together, up to a few smallest hashes that only one of them had to keep."""
    return F.array_sort(F.array_union(a, b))


def as_text(hashes: Column) -> Column:
    """A sketch as hexadecimal hashes between dots."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), ".")


def with_next(docs: DataFrame, columns: list[str], doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with ``next_...`` for each of ``columns``: the value of the next row by ``doc_id``, the first after the last.

    Rows are dealt into windows of neighbouring ids: between quantiles of all
    ids and, there, in equal steps. The first row of a window also visits the
    one before, whose last row looks at it. Rows with equal ids follow each
    other in order of ``columns``; rows without an id come first.
    """
    shares = F.array(*(F.lit(k / QUANTILES) for k in range(QUANTILES + 1)))
    cuts, rows = docs.agg(F.percentile_approx(doc_id, shares, 10_000), F.count(F.lit(1))).first()
    edges = F.array(*(F.lit(c) for c in sorted(set(cuts or [0]))))
    steps = -(-rows // (QUANTILES * WINDOW_ROWS)) or 1
    inside = F.greatest(F.size(F.filter(edges, lambda e: e <= F.col(doc_id))), F.lit(1))
    low, high = F.element_at(edges, F.col("_inside")), F.try_element_at(edges, F.col("_inside") + 1)
    step = F.coalesce(F.floor((F.col(doc_id) - low) / (high - low) * steps), F.lit(0))
    placed = docs.withColumn("_inside", inside).withColumn(
        "_window", F.when(F.col(doc_id).isNull(), -1).otherwise(F.col("_inside") * steps + F.greatest(step, F.lit(0)))
    ).drop("_inside")
    everything = Window.orderBy("_window")
    firsts = placed.groupBy("_window").agg(F.min(doc_id).alias("_first")).select(
        "_window", "_first",
        F.coalesce(F.lag("_window").over(everything),
                   F.max("_window").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .alias("_visited"),
    )
    few = (QUANTILES + 1) * steps <= BROADCAST_WINDOWS
    visits = placed.join(F.broadcast(firsts) if few else firsts, "_window").where(F.col(doc_id).eqNullSafe(F.col("_first")))
    both = placed.withColumn("_visit", F.lit(False)).unionByName(
        visits.drop("_window", "_first").withColumnRenamed("_visited", "_window").withColumn("_visit", F.lit(True)))
    order = Window.partitionBy("_window").orderBy("_visit", doc_id, *columns)
    return both.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where(~F.col("_visit")).drop("_window", "_visit")


def edited_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's sketch beside that of an edited copy, whose last quarter is the start of the next document."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs.withColumn("sketch", sketch(F.col("text"))), ["text", "sketch"])
    size = F.length("text")
    replaced = F.floor(size / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), size - replaced), F.substr("next_text", F.lit(1), replaced))
    return (
        pairs.select("doc_id", "text", "sketch", edited.alias("edited"), size.cast("long").alias("n_chars"),
                     likeness(F.col("text"), F.col("next_text"), F.col("sketch"), F.col("next_sketch")).alias("near_next"))
        .withColumn("edited_sketch", sketch(F.col("edited")))
        .select(
            "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("sketch")).alias("fingerprint"),
            as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
            likeness(F.col("text"), F.col("edited"), F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
            "near_next",
        )
    )
