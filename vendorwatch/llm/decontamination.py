"""Benchmark passages in documents, by a prefix-filtered join.

Items are cut into windows of consecutive words. A document can only hold a
window if it holds the window's rarest word, so that one word is the prefix that
is joined; where it stands in the window then fixes the only place at which the
document can hold the rest, and the words there are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorwatch.llm.columns import ascii_lower, split_words, with_value
from vendorwatch.llm.tables import read_columns

#: ASCII characters other than letters and digits; all other characters belong to words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
#: Bytes of benchmark text up to which its windows are sent to every task instead of shuffled.
BROADCAST_BYTES = 4 << 20


def words(text: Column) -> Column:
    """Runs of letters and digits, with A-Z in lower case."""
    return split_words(ascii_lower(text), GAP)


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """Windows of `size` consecutive words of each item; a shorter item with any word is one window."""
    cut = with_value(items.select("item_id", "text"), "words", words(F.col("text"))).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = F.array_distinct(F.transform(starts, lambda i: F.slice("words", i, size)))
    return cut.select("item_id", F.explode(windows).alias("window"))


def anchored(windows: DataFrame, documents: DataFrame, hint) -> DataFrame:
    """Each distinct window with its items, its rarest word and where that word stands in it.

    Words are ranked by how often they occur in all documents.
    """
    distinct = windows.groupBy("window").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    counts = (
        documents.select(F.explode("words").alias("word"))
        .join(hint(vocabulary), "word", "left_semi")
        .groupBy("word")
        .count()
    )
    placed = distinct.select("window", "items", F.posexplode("window").alias("offset", "word"))
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "offset"))
    return (
        placed.join(counts, "word", "left")
        .groupBy("window", "items")
        .agg(rarest.alias("anchor"))
        .select("window", "items", F.col("anchor.word").alias("word"), F.col("anchor.offset").alias("offset"))
    )


def find_items(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Words of each document inside occurrences of benchmark windows, and the items they belong to.

    `docs` has doc_id and text, `items` item_id and text. Returns one row per
    input row: doc_id, version (a hash of its text), n_words, n_hit and items
    (sorted ids). Rows that repeat an id and its text get equal results, null ids
    included. Null and empty texts have no words; neither they nor items without
    words match anything.
    """
    small = (items.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0) <= BROADCAST_BYTES
    hint = F.broadcast if small else lambda df: df
    keys = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    cut = with_value(keys, "words", words(F.col("text"))).drop("text")
    windows = anchored(item_windows(items, size), cut, hint)
    # Only the words within reach of a window travel with each word when windows are shuffled.
    around = F.col("words") if small else F.slice("words", F.greatest(F.col("at") - size + 2, F.lit(1)), 2 * size - 1)
    placed = cut.select("doc_id", "version", "words", F.posexplode("words").alias("at", "word"))
    shift = F.lit(0) if small else F.greatest(F.col("at") - size + 1, F.lit(0))
    placed = placed.select("doc_id", "version", "at", "word", around.alias("near"), shift.alias("shift"))
    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (F.slice("near", F.greatest(start - F.col("shift"), F.lit(0)) + 1, F.size("window")) == F.col("window"))
    found = (
        placed.join(hint(windows), "word")
        .filter(fits)
        .select("doc_id", "version", start.alias("start"), (start + F.size("window")).alias("end"), "items")
    )
    # Occurrences overlap: each adds the words beyond the furthest end before it.
    earlier = Window.partitionBy("doc_id", "version").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(F.max("end").over(earlier), F.lit(0))
    hits = (
        found.withColumn("new", F.greatest(F.col("end") - F.greatest("start", reach), F.lit(0)))
        .groupBy("doc_id", "version")
        .agg(F.sum("new").alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    )
    sized = cut.select("doc_id", "version", F.size("words").cast("long").alias("n_words"))
    same = sized["doc_id"].eqNullSafe(hits["doc_id"]) & (sized["version"] == hits["version"])
    no_items = F.array().cast(hits.schema["items"].dataType)
    return sized.join(hits, same, "left").select(
        sized["doc_id"],
        sized["version"],
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", no_items).alias("items"),
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """The rows of `docs`, with all their columns, that hold no benchmark window.

    Rows are matched by id and text, so a null id or a repeated id is judged by its own text.
    """
    tagged = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("version"))
    bad = find_items(docs, items, size).filter("n_hit > 0")
    same = tagged["doc_id"].eqNullSafe(bad["doc_id"]) & (tagged["version"] == bad["version"])
    return tagged.join(bad, same, "left_anti").select("row.*")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, hit words and matching benchmark items of every document."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    found = find_items(docs, read_columns(spark, tables_dir, "benchmark", "item_id", "text"))
    listed = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
