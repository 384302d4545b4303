"""Lines that many documents repeat, dropped from all but one of them.

Long lines are hashed, range-partitioned by hash and sorted by document, so a
line that stands in very many documents is spread over tasks. Each task streams
the first occurrence of a line in a document, which is one row however often the
document repeats it. What comes back to a document isn't text but a compressed
bitmap of the lines that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorwatch.llm.columns import ascii_lower, with_value
from vendorwatch.llm.tables import read_columns, run_folder, stored

#: Lines that hold at least this share of all rows go to every task, so there can't be more than its inverse.
HOT_SHARE = 1 / 10_000
#: What the ends of a line may have without making it another line.
EDGE = " \t\n\x0b\x0c\r"
WORD = 64


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Each row's number of lines, and position and 128-bit hash of its long lines."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(_text()).alias("version"), ascii_lower(_text()).alias("text"))
    rows = with_value(rows, "lines", F.split("text", "\n"))
    trimmed = F.transform("lines", lambda line, i: F.struct(i.alias("at"), F.btrim(line, F.lit(EDGE)).alias("key")))
    rows = with_value(rows.drop("text"), "trimmed", F.filter(trimmed, lambda x: F.length(x["key"]) >= min_chars))
    # Two hashes with different seeds: one alone would meet by chance in a very large corpus.
    hashed = F.transform("trimmed", lambda x: F.struct(F.xxhash64(x["key"]).alias("a"), F.xxhash64(F.lit(1), x["key"]).alias("b"), x["at"].alias("at")))
    return rows.select("doc_id", "version", F.size("lines").cast("long").alias("n_lines"), hashed.alias("keys"))


def repeated_lines(keys: DataFrame, min_docs: int) -> DataFrame:
    """The lines that at least `min_docs` documents hold, with the largest id of these: a, b, n, last."""
    lines = with_value(keys.select("doc_id", "keys"), "ordered", F.sort_array(F.transform("keys", lambda k: F.struct(k["a"], k["b"]))))
    new = F.filter("ordered", lambda k, i: (i == 0) | (k != F.get("ordered", i - 1)))
    lines = lines.select("doc_id", F.explode(new).alias("k"))
    order = ["a", "b", "doc_id"]
    ranged = lines.select("k.a", "k.b", "doc_id").repartitionByRange(*order).sortWithinPartitions(*order)
    # Rows that share an id are one document. Neighbours in the order, they need no further shuffle.
    firsts = ranged.groupBy(*order).agg(F.lit(1).alias("n"))
    return firsts.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("doc_id").alias("last")).filter(F.col("n") >= min_docs)


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Which lines stay in the documents that lose any.

    Takes doc_id (an integer) and text. Lines are parted by \\n; two are equal if
    they differ in ASCII white space at their ends or in the case of A-Z alone. A
    line of at least `min_chars` code points that at least `min_docs` documents hold
    stays only in the one with the largest doc_id, there with all its repeats.

    Returns one row per distinct doc_id and text that loses lines: doc_id, version
    (a hash of the text), n_dropped, and keep, an array of `word` and `bits` for each
    64 lines of which some go: bit i says that line 64 * word + i stays. Rows that
    share an id count as one document; rows without one count together as a
    document before all others. Null and empty texts are one empty line, which stays.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "line-dedup")
    keys = stored(line_keys(docs, min_chars), folder, "keys")
    repeated = stored(repeated_lines(keys, min_docs), folder, "repeated")
    total = repeated.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]
    hot = F.broadcast(repeated.filter(F.col("n") >= total * HOT_SHARE))
    rare = repeated.filter(F.col("n") < total * HOT_SHARE)
    lines = keys.select("doc_id", "version", F.explode("keys").alias("k")).select("doc_id", "version", "k.*")
    found = lines.join(hot, ["a", "b"]).unionByName(lines.join(hot, ["a", "b"], "left_anti").join(rare, ["a", "b"]))
    gone = found.filter(~F.col("doc_id").eqNullSafe(F.col("last"))).select("doc_id", "version", "at").distinct()
    bit = F.expr(f"shiftleft(1L, at % {WORD})")
    words = gone.groupBy("doc_id", "version", F.expr(f"at div {WORD}").cast("int").alias("word")).agg(
        F.bitwise_not(F.bit_or(bit)).alias("bits"), F.count("*").alias("n")
    )
    return words.groupBy("doc_id", "version").agg(
        F.sum("n").alias("n_dropped"), F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep")
    )


def kept_lines(lines: Column, keep: Column) -> Column:
    """The lines that a document's bitmap keeps; without a bitmap all stay."""
    # Every word that the bitmap leaves out keeps all its lines.
    gap = F.lit(-1).cast("long")

    def with_gap(w: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get(keep, i - 1)["word"]).otherwise(-1)
        return F.concat(F.array_repeat(gap, w["word"] - before - 1), F.array(w["bits"]))

    def stays(dense: Column) -> Column:
        def bit(i: Column) -> Column:
            word = F.coalesce(F.get(dense, F.floor(i / WORD).cast("int")), gap)
            return F.call_function("shiftright", word, i % WORD).bitwiseAND(F.lit(1).cast("long")) == 1

        return F.filter(lines, lambda _, i: bit(i))

    dense = F.flatten(F.transform(keep, with_gap))
    return F.when(keep.isNull(), lines).otherwise(F.transform(F.array(dense), stays)[0])


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """All rows and columns of `docs`, without the lines that `keep_bitmaps` drops, and with n_lines and n_dropped.

    Null texts stay null. The text's column keeps its place, and a column of `docs` that has a new one's name gives way to it.
    """
    return _applied(docs, keep_bitmaps(docs, min_chars, min_docs)).select(
        F.col("row").withField("text", F.when(F.col("row.text").isNotNull(), F.array_join("lines", "\n"))).alias("row"), "n_lines", "n_dropped"
    ).select(*[f"row.{c}" for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")


def _applied(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Each row as a struct, with its remaining lines and the numbers of lines before and of those dropped."""
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(_text()).alias("version"))
    same = rows["doc_id"].eqNullSafe(bitmaps["doc_id"]) & (rows["version"] == bitmaps["version"])
    joined = rows.join(bitmaps, same, "left").select("row", "n_dropped", "keep")
    joined = with_value(joined, "all", F.split(F.coalesce(F.col("row.text").cast("string"), F.lit("")), "\n"))
    return joined.select(
        "row",
        kept_lines(F.col("all"), F.col("keep")).alias("lines"),
        F.size("all").cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, with a digest of the text that is left."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    left = F.sha2(F.array_join("lines", "\n"), 256).alias("kept_sha256")
    return _applied(docs, keep_bitmaps(docs)).select("row.doc_id", "n_lines", "n_dropped", left)
