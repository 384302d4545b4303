"""Rules that reject low-quality documents by their own counts and by how far they stray from their language.

Base rules count words, symbols, repeated lines and repeated runs of words. The
others compare two histograms of a document, of character classes and of common
words, with those of its language over the whole corpus by Jensen-Shannon
distance. Histograms of short texts vary more, so short texts may be further away.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorwatch.llm.columns import SPACE, split_words, with_value
from vendorwatch.llm.tables import read_columns, run_folder, stored

#: Common function words of the languages that have a reference.
COMMON_WORDS = {
    "en": "the of and to a in that is was for it with",
    "de": "der die und in den von zu das mit sich des auf",
    "fr": "de la le et les des en un du une que est",
    "es": "de la que el en y a los se del las un",
}
ALL_COMMON = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
#: Character classes besides white space and all other characters, which have classes of their own.
CHARACTER_CLASSES = ["[A-Z]", "[0-9]", "[.,;:!?]", "[#*$%&|<>]"]
#: Bits that hold a word's position beside its hash; no text that fits a row has more words.
POSITION_BITS = 26


@dataclass(frozen=True)
class Limits:
    """A document fails below `min_words`, above a share of repeated words, or beyond a distance.

    Distances are square roots of divergences to base 2, from 0 to 1. Below
    `steady_words` words the squared limits grow by `spread` times what 1 / words
    exceeds 1 / steady_words, since chance adds to a divergence in that way.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    steady_words: int = 120
    spread: float = 2.0
    max_character_distance: float = 0.25
    max_word_distance: float = 0.28


def covered(starts: Column) -> Column:
    """How many words the three-word windows at these sorted starts cover; windows overlap."""
    new = F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
    return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)


def with_repeated_words(df: DataFrame) -> DataFrame:
    """Add n_repeat_words: how many of `words` lie in a three-word window that occurs again in the text.

    Each window gives one number, the upper bits of its hash and its position. In
    sorted order equal windows are neighbours, and their full hashes confirm them.
    """
    place = F.lit((1 << POSITION_BITS) - 1)
    # The last two windows cover fewer than three words and so equal no other.
    keys = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    df = with_value(df, "keys", keys)
    packed = F.transform("keys", lambda k, i: k.bitwiseAND(F.bitwise_not(place)).bitwiseOR(i.cast("long")))
    some = F.size(F.array_distinct("keys")) < F.size("keys")
    df = with_value(df, "packed", F.when(some, F.sort_array(packed)).otherwise(F.array().cast("array<long>")))

    # Neighbours that differ in their position alone; the full hashes then confirm them.
    def equal(i: Column) -> Column:
        x, y = F.get("packed", i), F.get("packed", i + 1)
        near = F.shiftrightunsigned(x.bitwiseXOR(y), POSITION_BITS) == 0
        return near & (F.get("keys", x.bitwiseAND(place).cast("int")) == F.get("keys", y.bitwiseAND(place).cast("int")))

    firsts = F.when(F.size("packed") > 1, F.filter(F.sequence(F.lit(0), F.size("packed") - 2), equal))
    both = F.flatten(F.transform(firsts, lambda i: F.slice("packed", i + 1, 2)))
    again = F.coalesce(F.array_distinct(both), F.array().cast("array<long>"))
    df = with_value(df, "starts", F.sort_array(F.transform(again, lambda x: x.bitwiseAND(place))))
    return df.withColumn("n_repeat_words", covered(F.col("starts"))).drop("keys", "packed", "starts")


def occurrences(joined: Column, word: str) -> Column:
    """How often a word stands in words that two spaces part."""
    around = F.concat(F.lit(" "), joined, F.lit(" "))
    without = F.replace(around, F.lit(f" {word} "), F.lit(""))
    return ((F.length(around) - F.length(without)) / (len(word) + 2)).cast("long")


def measured(docs: DataFrame, carried: list[str]) -> DataFrame:
    """Counts and histograms of every whole text, beside the carried columns of its row.

    `row` holds those as one struct, so that no column name can clash.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = docs.select(F.struct(*carried).alias("row"), text.alias("text"), F.col("lang").alias("lang"))
    base = with_repeated_words(with_value(base, "words", split_words(F.col("text"), SPACE)))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    forms = [*ALL_COMMON, *(w.capitalize() for w in ALL_COMMON)]
    base = with_value(base, "lines", lines)
    base = with_value(base, "found", F.lower(F.array_join(F.filter("words", lambda w: w.isin(forms)), "  ")))
    return base.select(
        "row",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.length("text").cast("long").alias("n_chars"),
        F.array(*[F.regexp_count("text", F.lit(c)).cast("long") for c in CHARACTER_CLASSES]).alias("characters"),
        F.array(*[occurrences(F.col("found"), w) for w in ALL_COMMON]).alias("common"),
    ).withColumn("characters", F.concat("characters", F.array(F.col("n_chars") - F.col("word_chars"))))


def shares(counts: list[int], total: int) -> list[float]:
    """A histogram with what no class counts as its last class, summing to 1."""
    return [c / max(total, 1) for c in [*counts, total - sum(counts)]]


def language_references(profile: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Character and word histograms of each language in `COMMON_WORDS`, over all its documents."""
    long_form = profile.filter(F.col("lang").isin([*COMMON_WORDS])).select(
        "lang", F.posexplode(F.concat("characters", F.array("n_chars"), "common", F.array("n_words"))).alias("at", "n")
    )
    sums: dict[str, dict[int, int]] = {}
    for row in long_form.groupBy("lang", "at").agg(F.sum("n").alias("n")).collect():
        sums.setdefault(row.lang, {})[row["at"]] = row.n
    cut = len(CHARACTER_CLASSES) + 1
    found = {lang: [n[i] for i in range(len(n))] for lang, n in sums.items()}
    return {lang: (shares(n[:cut], n[cut]), shares(n[cut + 1 : -1], n[-1])) for lang, n in found.items()}


def distance(counts: Column, total: Column, reference: Column) -> Column:
    """Jensen-Shannon distance between a document's histogram and a reference's."""

    def term(p: Column, q: Column) -> Column:
        half = (p + q) / 2
        return (F.when(p > 0, p * F.log2(p / half)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / half)).otherwise(0.0)) / 2

    rest = total - F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    own = F.transform(F.concat(counts, F.array(rest)), lambda n: n / F.greatest(total, F.lit(1)))
    parts = F.zip_with(own, reference, term)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def judge(docs: DataFrame, carried: list[str] | None = None, limits: Limits = Limits()) -> DataFrame:
    """Counts, distances and the verdict for every document.

    Takes text and lang, and carries the named columns along, by default all.
    Returns one row per input row, repeated rows included: `row` (the carried
    columns as one struct), the counts, the two distances (null where there is
    nothing to compare), base_failed and kept. A null text has no words and
    fails; a language without a reference, null included, is judged by the base
    rules alone. An empty table gives no rows. Texts are read once: what was
    measured is stored in the shared folder, for the references and the verdict.
    """
    spark = docs.sparkSession
    profile = stored(measured(docs, carried or docs.columns), run_folder(spark, "quality-rules"), "measured")
    lang, known = F.col("lang"), F.col("n_words") >= limits.min_words
    own_characters = own_words = F.lit(None).cast("array<double>")
    for name, (characters, words) in language_references(profile).items():
        own_characters = F.when(lang == name, F.array(*map(F.lit, characters))).otherwise(own_characters)
        own_words = F.when(lang == name, F.array(*map(F.lit, words))).otherwise(own_words)
    failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeated_percent * F.col("n_words")
    )
    wider = limits.spread * F.greatest(1 / F.greatest("n_words", F.lit(1)) - 1 / limits.steady_words, F.lit(0.0))
    near = (F.col("character_distance") <= F.sqrt(limits.max_character_distance**2 + wider)) & (
        F.col("word_distance") <= F.sqrt(limits.max_word_distance**2 + wider)
    )
    return (
        profile.withColumn(
            "character_distance", F.when(known, distance(F.col("characters"), F.col("n_chars"), own_characters))
        )
        .withColumn("word_distance", F.when(known, distance(F.col("common"), F.col("n_words"), own_words)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & F.coalesce(near, F.lit(True)))
    )


def accepted(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows that pass, with the columns they came with."""
    return judge(docs, limits=limits).filter("kept").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = judge(read_columns(spark, tables_dir, "documents", "doc_id", "text", "lang"), ["doc_id"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("row.doc_id", *counts, "base_failed", "kept", "character_distance", "word_distance")
