"""The audit of filters, against a plain version that applies every order to every document."""

from __future__ import annotations

import random
import re
from itertools import permutations

from vendorwatch.llm import filter_audit


def plain(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    good, toxic = ({r[0] for r in labels if r[k] == 1} for k in (1, 2))
    judged = []
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and first[text] < doc_id,
        }
        judged.append((lang or "", {f for f, failed in fails.items() if failed}, doc_id in good, doc_id in toxic))
    rows = []
    for part in {j[0] for j in judged}:
        found, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [j for j in judged if j[0] == part]
            everyone = left
            for step, f in enumerate(order, 1):
                gone, left = [j for j in left if f in j[1]], [j for j in left if f not in j[1]]
                shapley[f] += len(gone)
                redundant = sum(f in j[1] for j in everyone) - len(gone)
                counts = [len(left), len(gone), redundant, sum(j[1] == {f} for j in everyone), sum(j[2] for j in gone), sum(j[3] for j in gone)]
                found.append((part, "".join(order), step, *counts))
        rows += [(*r, shapley[r[1][r[2] - 1]]) for r in found]
    return sorted(rows)


def test_audit_equals_a_plain_version(spark):
    chance = random.Random(5)
    words = [f"w{n}" for n in range(400)]
    texts = [" ".join(chance.choices(words[: chance.choice([30, 400])], k=chance.choice([20, 99, 100, 160]))) for _ in range(25)]
    texts += [t.upper() for t in texts[:4]] + [t + " #" for t in texts[4:9]] + [None, "", " \n", "a|b " * 5000]
    docs = [(n, chance.choice(texts), chance.choice(["en", "de", None, ""])) for n in range(150)]
    # Repeated ids with equal and other texts and languages, a repeated row, and rows without an id.
    docs += [(0, docs[0][1], "fr"), (0, docs[0][1], "en"), (3, docs[9][1], "en"), docs[5], docs[5], (None, docs[1][1], "en"), (None, "unseen", "en")]
    labels = [(n, chance.choice([0, 1, None]), chance.choice([0, 0, 1])) for n in range(0, 150, 2)] + [(4, 1, 0), (4, 0, 1)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, part int").repartition(5)
    found = filter_audit.audit_filters(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert sorted(map(tuple, found.collect())) == plain(docs, labels)


def test_audit_of_all_documents(spark, odd_dir):
    docs, labels = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("documents", "labels"))
    docs = [tuple(r) for r in docs.select("doc_id", "text", "lang").collect()]
    labels = [tuple(r) for r in labels.select("doc_id", "quality", "toxic").collect()]
    assert sorted(map(tuple, filter_audit.document_filters(spark, odd_dir).collect())) == plain(docs, labels)


def test_counts_beyond_32_bits_keep_apart():
    """More documents than any field of a narrower counter could hold."""
    many = 5_000_000_000
    total = many * filter_audit.wide_integers()[0b00011] + 3 * filter_audit.wide_integers()[0]
    rows = filter_audit.steps_of("en", total.to_bytes(filter_audit.FIELDS * 8 + 1, "little", signed=True)).to_pylist()
    first = next(r for r in rows if r["filter_order"] == "BACDE" and r["step"] == 1)
    second = next(r for r in rows if r["filter_order"] == "BACDE" and r["step"] == 2)
    assert (first["removed"], first["kept"], second["redundant"], second["kept"]) == (many, 3, many, 3)


def test_a_table_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
