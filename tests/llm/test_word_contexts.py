"""Word contexts of the language model against a plain version that keeps all counts in dictionaries."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from vendorwatch.llm import suffix_tree_lm, word_contexts
from vendorwatch.session import shared_dir

OPTIONS = suffix_tree_lm.TreeOptions()


def tokens(text: str | None) -> list[str]:
    return [*(text or "").lower().split(), ""]


def contexts(texts: list[list[str]], alone: dict[str, float]) -> list[dict]:
    """By length: for each context that is a state, what it leaves to shorter ones and its successors' probabilities."""
    states: list[dict] = []

    def before(run: tuple) -> float:
        return chance(run, states, alone)

    for length in range(1, OPTIONS.words + 1):
        total, after = Counter(), defaultdict(Counter)
        for words in texts:
            for i in range(length, len(words)):
                total[tuple(words[i - length : i])] += 1
                after[tuple(words[i - length : i])][words[i]] += 1
        found = {}
        for context, seen in after.items():
            often = {w: n for w, n in seen.items() if n >= OPTIONS.least_count}
            left = 1 - sum((n - 0.5) / total[context] for n in often.values())
            new = {w: (n - 0.5) / total[context] + left * before((*context[1:], w)) for w, n in often.items()}
            gain = sum(n * math.log(new[w] / before((*context[1:], w))) for w, n in often.items())
            gain += (total[context] - sum(often.values())) * math.log(left)
            if often and gain >= OPTIONS.least_word_gain:
                found[context] = (left, new)
        states.append(found)
    return states


def chance(run: tuple, states: list[dict], alone: dict[str, float]) -> float:
    """The probability of a run's last word after those before it."""
    *context, word = run
    if not context:
        return alone[word]
    shorter = chance(run[1:], states, alone)
    if len(context) > len(states) or tuple(context) not in states[len(context) - 1]:
        return shorter
    left, new = states[len(context) - 1][tuple(context)]
    return new.get(word, left * shorter)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Texts with habits in word order, and empty, null, repeated and long ones."""
    draw = random.Random(5)
    habits = ["the red fox ran", "the red hen sat", "a red fox sat", "The cat", "ran the cat", "odd"]
    made = [" ".join(draw.choice(habits) for _ in range(draw.randint(1, 12))) for _ in range(60)]
    return [*made, made[0], None, "", " \n", " ".join(draw.choice(habits) for _ in range(5_000))]


def test_scores_equal_a_plain_version(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = [*texts[:20], None, "the red fox", "fox red the", "unseen words the red", "ran ran"]
    queries = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    words = sorted({w for t in [*texts, *asked] for w in tokens(t)})
    single = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    no_contexts = suffix_tree_lm.TreeOptions(words=0)
    found = {r.doc_id: r.score for r in suffix_tree_lm.log_probabilities(single, docs, no_contexts).collect()}
    end = found[words.index("")]
    alone = {w: 10 ** (found[i] - end if w else end) for i, w in enumerate(words)}

    states = contexts([tokens(t) for t in texts], alone)
    assert all(states)
    scores = {r.doc_id: r.score for r in suffix_tree_lm.log_probabilities(queries, docs).collect()}
    for i, text in enumerate(asked):
        run = tokens(text)
        expected = sum(math.log10(chance(tuple(run[max(0, j - OPTIONS.words) : j + 1]), states, alone)) for j in range(len(run)))
        assert scores[i] == pytest.approx(expected), text
    assert scores[asked.index("the red fox")] > scores[asked.index("fox red the")] + 1


def test_keys_agree_between_tasks_and_columns(spark):
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 50)
    one, two, three = word_contexts.run_keys(hashes, 3)
    rows = [(int(two[i - 1]), int(two[i]), int(three[i])) for i in range(2, 50)]
    df = spark.createDataFrame(rows, "context long, rest long, run long")
    assert df.filter(word_contexts.longer_key(df.context, df.rest, 2) != df.run).count() == 0
    assert len({*one, *two[1:], *three[2:]}) == 50 + 49 + 48


def test_runs_are_counted_whole_however_many_parts_there_are(spark, texts):
    """Tasks exchange a few packed rows for each part of the keys, not a row for each run."""
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    hashes = {w: xxhash.xxh64_intdigest(w.encode(), 42) for t in texts for w in tokens(t)}
    expected = Counter(pair for t in texts for pair in zip(tokens(t), tokens(t)[1:]))
    signed = lambda word: int(np.uint64(hashes[word]).astype(np.int64))
    expected = {(signed(a), signed(b)): n for (a, b), n in expected.items() if n >= 2}
    coded = word_contexts.coded_texts(docs).cache()
    assert coded.count() < len(texts)
    everything = np.full(2**word_contexts.FILTER_BITS // 8, 255, np.uint8)
    for bits in (1, 5, 18):
        found = word_contexts.successor_runs(coded, 1, everything, 2, bits).collect()
        assert len(found) == len(expected) and {(r.context, r.rest): r.n for r in found} == expected
    assert word_contexts.part_bits(0) == 1 and word_contexts.part_bits(10**10) > word_contexts.part_bits(10**8)


def test_look_ups_in_many_parts_change_no_score(spark, texts, monkeypatch):
    docs = spark.createDataFrame([*enumerate(texts), (None, "unseen the red fox")], "doc_id long, text string")
    training = docs.filter("doc_id % 3 <> 0")
    few = sorted(suffix_tree_lm.log_probabilities(docs, training).collect(), key=str)
    monkeypatch.setattr(word_contexts, "PART_WORDS", 50)
    many = sorted(suffix_tree_lm.log_probabilities(docs, training).collect(), key=str)
    assert len(few) == len(many) == len(texts) + 1
    for one, other in zip(few, many):
        assert one[:4] == other[:4] and one[4:] == pytest.approx(other[4:])


def test_a_filter_passes_all_its_keys_and_few_others(spark):
    keys = np.random.default_rng(2).integers(-(2**63), 2**63 - 1, 20_000)
    bitmap = word_contexts.key_filter(spark.createDataFrame([(int(k),) for k in keys[:10_000]], "key long"))
    passed = word_contexts.passes(bitmap, keys)
    assert passed[:10_000].all() and passed[10_000:].sum() < 10
    assert not word_contexts.passes(word_contexts.key_filter(spark.createDataFrame([], "key long")), keys).any()


def test_only_the_model_is_kept_while_texts_are_scored(spark):
    shared = shared_dir(spark).replace("file:", "")
    folders = lambda: {f for f in os.listdir(shared) if f.startswith("suffix-tree-")} if os.path.isdir(shared) else set()
    before, settings = folders(), spark.conf.getAll
    docs = spark.createDataFrame([(1, "a b a b a b"), (2, "a b c")], "doc_id long, text string")
    scores = suffix_tree_lm.log_probabilities(docs, docs)
    (folder,) = folders() - before
    assert os.listdir(f"{shared}/{folder}") == ["model"]
    assert spark.conf.getAll == settings
    assert len(scores.collect()) == len(scores.collect()) == 2


def test_each_turn_counts_its_own_share_of_the_runs(spark, texts):
    """Only one share is exchanged between tasks at a time, and together they are all runs."""
    coded = word_contexts.coded_texts(spark.createDataFrame([(t,) for t in texts], "text string")).cache()
    everything = np.full(2**word_contexts.FILTER_BITS // 8, 255, np.uint8)
    whole = sorted(word_contexts.successor_runs(coded, 1, everything, 2, 1).collect())
    shares = [word_contexts.successor_runs(coded, 1, everything, 2, 1, turn, 3).collect() for turn in range(3)]
    assert all(0 < len(share) < len(whole) for share in shares)
    assert sorted(row for share in shares for row in share) == whole


def test_the_stored_model_has_one_row_for_each_part_of_the_keys(spark):
    rows = [(1, 2, 0.5), (-1, 3, 1.0), (1, 0, 0.25), (7, 0, -1.0)]
    model = suffix_tree_lm.packed_model(spark.createDataFrame(rows, "key long, count long, value double").repartition(3), 1)
    found = {r.part: [np.frombuffer(c, t).tolist() for c, t in zip(r[1:], (np.int64, np.int64, np.float64))] for r in model.collect()}
    assert found == {0: [[1, 7], [2, 0], [0.75, -1.0]], 1: [[-1], [3], [1.0]]}
