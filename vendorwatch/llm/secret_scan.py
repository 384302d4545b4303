"""Secrets in texts, found once per distinct text and rule version.

Every version of a document is addressed by a digest of its content. A ledger
records which digests the current rules have scanned and what they found; only
digests it lacks are scanned, and findings are joined back to every document
that holds the content.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorwatch.llm.columns import let
from vendorwatch.llm.tables import read_columns, run_folder, stored


@dataclass(frozen=True)
class Rule:
    """A pattern; matches whose group is shorter than `at_least` are dropped after matching."""

    kind: str
    pattern: str
    group: int
    at_least: int


#: What stands between the lines of a private key: line breaks, also written out as \n, quotes and line marks.
BREAK = r"""(?:\\[rn]|[\s"'+,>#*|])"""
#: A private key from its BEGIN line to its END line, or to its last base-64 line where no END line follows.
#: The last of these may be short.
PRIVATE_KEY = (
    "-----BEGIN [A-Z ]*PRIVATE KEY-----"
    rf"(?:(?:{BREAK}*+(?:(?:Proc-Type|DEK-Info):\s*+[^\s\\]++|[A-Za-z0-9+/\\]{{16,}}+=*+))++"
    rf"(?:{BREAK}*+[A-Za-z0-9+/]++=*+(?=[\"',]*+(?:\\[rn]|[\r\n]|\s*+-----END|\z)))?+)?+"
    f"(?:{BREAK}*+-----END [A-Z ]*PRIVATE KEY-----)?+"
)
#: Rules in the order in which findings with the same start are listed.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", "AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", "[0-9a-f]{16,}", 0, 16),
    Rule("private_key", PRIVATE_KEY, 0, 1),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 1),
)
#: Changes with the rules; findings of other versions are not reused.
RULE_VERSION = "2"
FINDINGS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def digest(text: Column) -> Column:
    """The address of a text's content; null has that of the empty text."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def spans(text: Column, rank: int, rule: Rule) -> Column:
    """Findings of one rule, leftmost first and without overlap, in code points with the end exclusive."""
    hits = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    gaps = F.transform(F.split(text, rule.pattern), F.length)

    def located(found: Column) -> Column:
        # Each step moves past the text before a match and the match itself.
        nothing = F.array().cast(FINDINGS)

        def step(state: Column, hit: Column) -> Column:
            start = state["at"] + hit["gap"]
            end = start + hit["size"]
            span = F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind")
            )
            more = F.when(hit["judged"] >= rule.at_least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
            return F.struct(end.alias("at"), more.alias("spans"))

        return F.aggregate(found, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step, lambda s: s["spans"])

    matches = F.zip_with(
        F.arrays_zip(gaps.alias("gap"), F.transform(hits, F.length).alias("size")),
        F.transform(judged, F.length),
        lambda m, n: F.struct(m["gap"].alias("gap"), m["size"].alias("size"), n.alias("judged")),
    )
    # The text after the last match follows no match.
    complete = F.filter(matches, lambda m: m["judged"].isNotNull())
    return F.when(text.rlike(rule.pattern), let(complete, located))


def scan(versions: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Ledger rows for the contents that `ledger` has not seen under the current rules.

    `versions` has digest and text; rows with equal digests are one content and
    are scanned once. Returns digest, rule_version and findings, contents without
    findings included, so that no later run scans them again.
    """
    if ledger is not None:
        known = ledger.filter(F.col("rule_version") == RULE_VERSION).select("digest")
        versions = versions.join(known, "digest", "left_anti")
    contents = versions.select("digest", F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["digest"])
    found = [F.coalesce(spans(F.col("text"), i, r), F.array().cast(FINDINGS)) for i, r in enumerate(RULES)]
    return contents.select(
        "digest", F.lit(RULE_VERSION).alias("rule_version"), F.sort_array(F.concat(*found)).alias("findings")
    )


def find_secrets(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Findings for every document, from the ledger and a scan of what it lacks.

    Takes doc_id and text. Returns one row per input row, repeated rows and null
    ids included: doc_id and findings, sorted by start and rule, empty for a text
    without secrets, null texts included. New ledger rows are stored in the
    shared folder before they are joined back.
    """
    spark = docs.sparkSession
    versions = docs.select("doc_id", digest(F.col("text")).alias("digest"), "text")
    scanned = stored(scan(versions, ledger), run_folder(spark, "secret-ledger"), "scanned")
    if ledger is not None:
        scanned = scanned.unionByName(ledger.filter(F.col("rule_version") == RULE_VERSION))
    secrets = scanned.filter(F.size("findings") > 0).select("digest", "findings")
    nothing = F.array().cast(FINDINGS)
    return versions.drop("text").join(secrets, "digest", "left").select(
        "doc_id", F.coalesce("findings", nothing).alias("findings")
    )


def masked(text: Column, findings: Column) -> Column:
    """The text with each finding, or run of overlapping ones, replaced by its first rule's kind in brackets."""

    def step(state: Column, f: Column) -> Column:
        new = F.concat(
            state["text"],
            F.substring(text, state["at"] + 1, f["start"] - state["at"]),
            F.lit("["),
            f["kind"],
            F.lit("]"),
        )
        return F.struct(
            F.when(f["start"] >= state["at"], new).otherwise(state["text"]).alias("text"),
            F.greatest(state["at"], f["end"]).alias("at"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    return F.aggregate(
        findings, start, step, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text)))
    )


def mask_secrets(docs: DataFrame) -> DataFrame:
    """All rows and columns of `docs`, with secrets masked in the column text.

    Texts without secrets, null ones included, stay as they are.
    """
    spark = docs.sparkSession
    rows = docs.select(digest(F.col("text")).alias("digest"), F.col("text").alias("text"), F.struct("*").alias("row"))
    scanned = stored(scan(rows), run_folder(spark, "secret-ledger"), "scanned").filter(F.size("findings") > 0)
    clean = F.when(F.col("findings").isNull(), F.col("row.text")).otherwise(masked(F.col("row.text"), F.col("findings")))
    return (
        rows.drop("text")
        .join(scanned.select("digest", "findings"), "digest", "left")
        .select(F.col("row").withField("text", clean).alias("row"))
        .select("row.*")
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of findings by base rule, their digest, and all spans as text, for every document."""
    found = find_secrets(read_columns(spark, tables_dir, "documents", "doc_id", "text"))

    def listed(kinds: list[str]) -> Column:
        chosen = F.filter("findings", lambda f: f["kind"].isin(kinds))
        return F.array_join(F.transform(chosen, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = [r.kind for r in RULES[:3]]
    return found.select(
        "doc_id", *map(count, base), F.sha2(listed(base), 256).alias("base_sha256"), listed([r.kind for r in RULES]).alias("spans")
    )
