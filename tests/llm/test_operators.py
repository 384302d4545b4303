"""Small cases with odd rows for the corpus operators, against plain Python versions."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from vendorwatch.llm import (
    components,
    decontamination,
    near_dedup,
    piece_codec,
    quality_classifier,
    quality_rules,
    secret_scan,
    shingles,
    suffix_tree_lm,
    token_files,
    warc,
)

WORDS = [f"w{a}{b}" for a in "abcdefgh" for b in "klmnopqr"]


def prose(seed: int, n: int) -> str:
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Ties, copies, a repeated row, nulls, an empty and a long text."""
    base = prose(1, 200)
    near = " ".join(["changed", *base.split()[1:]])
    return [
        (1, base), (2, base.upper()), (3, near), (4, prose(2, 60)), (4, prose(2, 60)),
        (5, None), (6, ""), (7, " \t\n"), (8, "three short words"), (9, "Three  short words"),
        (None, base), (None, None), (10, prose(3, 20_000)), (11, "é É x y ▁ " * 30),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names could clash with an operator's own."""
    rows = [(i, t, "en" if n % 2 else None, n, "x") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int, row string")


def by_text(rows) -> list:
    return sorted((tuple(r) for r in rows), key=repr)


def test_codes_equal_the_library(docs, texts):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=piece_codec.model_in())
    expected = [(i, e := library.encode(t or "", add_eos=True), library.decode(e)) for i, t in texts]
    assert by_text(piece_codec.encode_decode(docs, piece_codec.model_in()).collect()) == by_text(expected)
    packed = piece_codec.packed_ids(docs, piece_codec.model_in()).collect()
    assert by_text((i, np.frombuffer(d, "<u2").tolist()) for i, d in packed) == by_text((i, e[:-1]) for i, e, _ in expected)
    digest = piece_codec.coding_digests(docs.filter("doc_id = 10"), piece_codec.model_in()).first()
    ids = next(e for i, e, _ in expected if i == 10)
    assert digest.n_tokens == len(ids)
    assert digest.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_a_chunk_table_decodes_only_where_asked():
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=piece_codec.model_in())
    packing, coding = piece_codec.ChunkTable(library, decodes=False), piece_codec.ChunkTable(library)
    assert packing.codes(["one", "", "one"]).tolist() == coding.codes(["one", "", "one"]).tolist() == [0, 1, 0]
    assert packing.ids == coding.ids and packing.decoded == [] and coding.decoded == [" one", " "]


def test_a_chunk_table_takes_few_bytes_a_chunk():
    import sentencepiece

    table = piece_codec.ChunkTable(sentencepiece.SentencePieceProcessor(model_file=piece_codec.model_in()), decodes=False)
    words = [f"word{n}" for n in range(50_000)]
    tracemalloc.start()
    try:
        table.codes(words)
        held, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert held < 150 * len(words)


def test_near_duplicates_match_all_pairs(spark, docs, texts):
    def shingled(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingled(t) for i, t in texts if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = near_dedup.near_duplicates(docs).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id} == {i: (len(sets[i]), group[i]) for i in sets}
    assert all(r.kept and r.component_id is None for r in found if r.doc_id is None)
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted([0, 0, *{g for g in group.values()}])
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_that_share_an_id_all_stay(spark):
    a, b, c = (prose(n, 80) for n in (1, 2, 3))
    rows = [(1, a, 1), (1, b, 2), (2, a, 3), (3, b, 4), (3, c, 5), (3, c, 6), (4, f"{c} more", 7)]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, version int"))
    assert kept.columns == ["doc_id", "text", "version"]
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(1, a), (1, b), (3, c)])


def test_links_among_many_texts_with_a_common_passage(spark):
    """Each text adds 36 words of its own to one passage; a pair is similar enough only if it shares four of them."""
    passage = prose(1, 204)
    own = {i: [f"n{i if k > 3 else i // 2}x{k}" for k in range(36)] for i in range(600)}
    docs = spark.createDataFrame([(i, " ".join([passage, *w])) for i, w in own.items()], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {i: i - i % 2 for i in range(600)}


def test_every_similar_pair_is_possible(spark, scratch, monkeypatch):
    monkeypatch.setattr(near_dedup, "SQUARE", 7)
    chance = random.Random(4)
    sets = [set(range(1, 41)) - set(chance.sample(range(1, 41), chance.choice([0, 2, 5, 9, 20]))) for _ in range(60)]
    rows = [(i, i % 50, np.array(sorted(s), np.uint64).tobytes()) for i, s in enumerate(sets)]
    table = spark.createDataFrame(rows, "id long, component long, shingles binary")
    found = {(r.a, r.b) for r in near_dedup.possible_pairs(table, 75, f"{scratch}/pairs").collect()}
    pairs = [(a, b) for a in range(60) for b in range(a + 1, 60) if b - a != 50]
    similar = {(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert similar and similar <= found <= set(pairs)


def test_signatures_estimate_similarity():
    values = np.random.default_rng(1).integers(0, 1 << 63, 1500).astype(np.uint64)
    sets = [values[:1000], values[250:1250]]
    signature = shingles.super_minhash(np.concatenate(sets), np.array([1000, 1000]), 256)
    assert abs((signature[0] == signature[1]).mean() - 0.6) < 0.1


def test_components_of_a_chain_and_a_hub(spark, scratch):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(1000, 1300)]
    links = spark.createDataFrame(chain + hub + chain[:5], "a long, b long").repartition(5)
    found = {r.id: r.component for r in components.connected(links, f"{scratch}/groups").collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(1000, 1300)]}


def test_quality_counts_match_a_plain_count(docs, texts):
    def counts(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again)

    short = docs.filter("doc_id is null or doc_id <> 10")
    judged = quality_rules.judge(short, ["doc_id"]).selectExpr(
        "row.doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words"
    )
    assert by_text(judged.collect()) == by_text((i, *counts(t)) for i, t in texts if i != 10)
    assert quality_rules.accepted(docs).columns == docs.columns
    assert quality_rules.accepted(docs.limit(0)).count() == 0


def test_symbols_set_a_document_apart(spark):
    common = "the of and to a in that is was for it with".split()
    clean = [(i, " ".join(w for p in prose(i, 200).split() for w in (p, common[hash(p) % 12])), "en") for i in range(30)]
    junk = [(99, " ".join(w + "###" for w in prose(99, 300).split()), "en")]
    kept = quality_rules.accepted(spark.createDataFrame(clean + junk, "doc_id long, text string, lang string"))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(30))


def test_short_texts_are_compared_with_their_language(spark):
    common, chance = "the of and to a in that is was for it with".split(), random.Random(8)

    def clean(i, n):
        return " ".join(w for p in prose(i, n).split() for w in (p, *chance.choices(common, [1 / k for k in range(1, 13)])))

    rows = [(i, clean(i, 200 if i < 30 else 28), "en") for i in range(60)]
    junk = [(90 + n, " ".join(w + "###" for w in prose(90 + n, n).split()), "en") for n in (50, 80, 119)]
    kept = quality_rules.accepted(spark.createDataFrame(rows + junk, "doc_id long, text string, lang string"))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))


def test_benchmark_windows_match_a_plain_search(spark, docs, texts):
    base = prose(1, 200).split()
    # Made-up items: a passage, one shorter than a window, one of common words, one absent, one without words.
    items = [(1, " ".join(base[20:45])), (2, "Three short"), (3, " ".join([base[0]] * 12)), (4, prose(77, 30)), (5, "--"), (6, None)]
    found = decontamination.find_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    rows = {(r.doc_id, r.n_words): (r.n_hit, r["items"]) for r in found}
    assert len(found) == len(texts)
    assert rows[1, 200] == rows[2, 200] == rows[3, 200] == rows[None, 200] == (25, [1])
    assert rows[8, 3] == rows[9, 3] == (2, [2])
    assert rows[5, 0] == rows[6, 0] == rows[None, 0] == rows[10, 20_000] == (0, [])


def test_rows_with_equal_ids_are_judged_by_their_own_text(spark):
    passage = prose(1, 60)
    rows = [(None, passage, "a"), (None, prose(2, 60), "b"), (5, passage, "c"), (5, prose(3, 60), "d"), (6, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, version string")
    items = spark.createDataFrame([(1, " ".join(passage.split()[5:30]))], "item_id long, text string")
    left = decontamination.remove_contaminated(docs, items)
    assert left.columns == docs.columns
    assert sorted(r.version for r in left.collect()) == ["b", "d", "e"]


def test_large_benchmarks_are_shuffled_with_equal_results(spark, docs, monkeypatch):
    items = spark.createDataFrame([(1, " ".join(prose(1, 200).split()[5:30])), (2, "short words")], "item_id long, text string")
    sent = by_text(decontamination.find_items(docs, items).collect())
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 0)
    assert by_text(decontamination.find_items(docs, items).collect()) == sent


def test_secrets_are_found_masked_and_scanned_once(spark):
    # Made-up credentials.
    rows = [
        (1, "é token = 'abcdefghijkl' end"), (2, "é token = 'abcdefghijkl' end"), (3, "token=password:abcdefghijklmnop"),
        (4, "AKIA" + "A" * 14 + " 0123456789abcdef"), (5, None), (6, ""), (None, "AKIA123"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit(1))
    found = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in secret_scan.find_secrets(docs).collect()}
    assert found == {
        1: [("assign", 2, 23)], 2: [("assign", 2, 23)], 3: [], 4: [("access", 0, 18), ("hex", 19, 35)], 5: [], 6: [], None: []
    }
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[1] == "é [assign]' end" and masked[4] == "[access] [hex]" and masked[5] is None
    versions = docs.select(secret_scan.digest(F.col("text")).alias("digest"), "text")
    ledger = secret_scan.scan(versions)
    assert ledger.count() == 5
    assert secret_scan.scan(versions, ledger).count() == 0


def test_private_keys_are_masked_to_their_end(spark):
    # Made-up keys of random letters.
    chance = random.Random(6)
    lines = ["".join(chance.choices("ABCXYZabcxyz0189+/", k=64)) for _ in range(25)] + ["Qx7+/a=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    header = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123456789ABCDEF0123456789ABCDEF\n"
    key = "\n".join([begin, *lines, end])
    cases = [
        (f"a\n{key}\nb {key} c", "a\n[private_key]\nb [private_key] c"),
        (key.replace(begin, f"{begin}\n{header}") + "\nafter", "[private_key]\nafter"),
        ("\n".join([begin, *lines]) + "\nNo end line here", "[private_key]\nNo end line here"),
        ('{"k": "' + key.replace("\n", "\\n") + '\\n"}', '{"k": "[private_key]\\n"}'),
        (key.replace("\n", "\r\n    ") + " x", "[private_key] x"),
        (key.replace("\n", " ") + " x", "[private_key] x"),
        (f"The line {begin} starts a key.", "The line [private_key] starts a key."),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert masked == {i: clean for i, (_, clean) in enumerate(cases)}


def test_archives_round_trip(spark, scratch):
    rows = [(3, "http://a/3", "same"), (1, "http://a/1", "same"), (2, None, "é\r\n\r\nWARC/1.1\r\n"), (4, "http://a/4", None), (4, "http://a/4", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archives")
    found = warc.captures(warc.read_archives(spark, f"{scratch}/archives")).collect()
    assert len(found) == 4 and all(len(r.requests) == len(r.metadata) == 1 for r in found)
    by_page = {int(r.metadata[0].fields["page-id"]): r.response for r in found}
    assert [by_page[i].type for i in (1, 2, 3, 4)] == ["response", "response", "revisit", "response"]
    assert bytes(by_page[2].payload).decode() == rows[2][2] and by_page[3].payload_bytes == 4
    assert by_page[3].refers_to == by_page[1].record_id
    assert by_page[1].payload_digest == base64.b32encode(hashlib.sha1(b"same").digest()).decode()


def test_damaged_archives(spark, scratch):
    """Made-up records: a changed body, a header of 100 KB, damaged lengths, and a cut file."""

    def record(name: str, body: str, size: str | None = None, header: str = "X: y") -> str:
        block = f"HTTP/1.1 200 OK\r\n{header}\r\n\r\n{body}"
        about = f"WARC-Type: response\r\nWARC-Record-ID: {name}\r\nWARC-Payload-Digest: sha1:STATED\r\nContent-Type: application/http"
        return f"WARC/1.1\r\n{about}\r\nContent-Length: {size or len(block)}\r\n\r\n{block}\r\n\r\n"

    parts = [record("a", "changed"), record("b", "x", "many"), record("c", "", header="Long: " + "z" * 100_000), record("d", "x", "-5")]
    with open(f"{scratch}/one.warc", "w", newline="") as f:
        f.write("".join(parts) + record("e", "long body " * 50_000) + record("f", "cut off")[:-9])
    found = {r.record_id: r for r in warc.read_archives(spark, f"{scratch}/one.warc").collect()}
    assert {k: bytes(r.payload).decode() for k, r in found.items()} == {"a": "changed", "c": "", "e": "long body " * 50_000}
    assert all(r.payload_bytes == len(r.payload) for r in found.values())
    assert all(r.payload_digest == base64.b32encode(hashlib.sha1(r.payload).digest()).decode() for r in found.values())


def test_no_pages_give_no_archives(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert warc.captures(warc.read_archives(spark, f"{scratch}/none")).count() == 0


def test_separators_across_blocks_and_files(spark, scratch):
    chance, stream = random.Random(3), []
    for n in range(5):
        ids = [chance.choice([2] + [7] * 9) for _ in range(chance.choice([0, 3, 40, 100]))]
        stream += ids
        with open(f"{scratch}/part-{n}", "wb") as f:
            f.write(np.array(ids, "<u2").tobytes())
    expected = [len(run) + 1 for run in "".join("|" if i == 2 else "x" for i in stream).split("|")]
    expected = expected[:-1] + ([expected[-1] - 1] if expected[-1] > 1 else [])
    found = token_files.token_counts(spark, scratch, separator=2, block_tokens=8)
    assert [r.n_tokens for r in found.orderBy("file", F.col("block").asc_nulls_last(), "document").collect()] == expected


def test_classifier_separates_held_out_documents(spark):
    good = [(i, prose(i, 80), 1) for i in range(120)]
    bad = [(1000 + i, " ".join(w + "###" for w in prose(i, 80).split()), 0) for i in range(60)]
    table = spark.createDataFrame(good + bad + [(5000, None, 1), (5001, "", None)], "doc_id long, text string, quality int")
    model = quality_classifier.fit(table, table.filter("doc_id % 3 <> 0").select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in quality_classifier.score(table, model).collect()}
    assert len(scores) == 182 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == bool(q) for i, _, q in good + bad if i % 3 == 0)
    assert quality_classifier.fit(table.limit(0), table.limit(0).select("doc_id", "quality")).offset == 0


def test_language_model_base_and_score(spark, docs, texts):
    import math
    from collections import Counter

    cut = [(i, [*(t or "").encode().lower().split(), b""]) for i, t in texts]
    counts = Counter(w for _, words in cut for w in words)
    total = sum(counts.values())
    base = [(i, len(w), sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in w)) for i, w in cut]
    found = suffix_tree_lm.log_probabilities(docs, docs).collect()

    def key(row):
        return row[0] or 0, row[1]

    for row, (doc_id, n, score) in zip(sorted(((r.doc_id, r.n_tokens, r) for r in found), key=key), sorted(base, key=key)):
        assert row[:2] == (doc_id, n) and row[2].train_tokens == total and row[2].n_known == n
        assert row[2].base_score == pytest.approx(score) and row[2].score < 0
    unseen = spark.createDataFrame([(1, "wak wbl"), (2, "kaw lbw")], "doc_id long, text string")
    likely, unlikely = sorted(suffix_tree_lm.log_probabilities(unseen, docs).collect(), key=lambda r: r.doc_id)
    assert likely.score > unlikely.score
    assert suffix_tree_lm.log_probabilities(unseen, docs.limit(0)).count() == 2


def test_a_longer_word_is_less_likely(spark, docs):
    """However long a word is, each further letter costs something."""
    words = spark.createDataFrame([(n, "q" * n) for n in (200, 2_000, 20_000)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in suffix_tree_lm.log_probabilities(words, docs).collect()}
    assert scores[20_000] < 5 * scores[2_000] < 25 * scores[200] < 0


def test_successors_of_a_state_sum_to_one():
    rows = [(0, s, 100) for s in range(97, 100)] + [((1 << 48) | 97, 98, 60), ((1 << 48) | 97, 99, 5)]
    tree = suffix_tree_lm.grow(rows, {(1 << 48) | 97: 70}, suffix_tree_lm.TreeOptions())
    assert len(tree.codes) == 2
    assert tree.chance(np.ones(256, np.int64), np.arange(256)).sum() == pytest.approx(1)
