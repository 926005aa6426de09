"""Near-duplicate groups and repeated passages against brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import near_duplicates, rows, substring_dedup
from storepulse.llm.suffix_automaton import SuffixAutomaton
from storepulse.operators.components import connected_components
from tests.llm.conftest import documents, sentence


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(texts):
    """Smallest linked id of each text, comparing all pairs."""
    label, sets = {i: i for i in texts}, {i: _shingles(t) for i, t in texts.items()}
    for _ in texts:
        for a, b in itertools.combinations(texts, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i], label[i] == i) for i in texts}


def _edited(base, edits, seed):
    pick, words = random.Random(seed), base.split()
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"edit{pick.random()}"
    return " ".join(words)


def test_groups_match_all_pairs(spark, odd_texts):
    base = sentence(3, 150)
    copies = {100 + i: _edited(base, i % 6, i) for i in range(40)}
    texts = odd_texts | {99: base} | copies | {200: base.replace(" ", "  ")}
    found = {r.doc_id: tuple(r)[1:] for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert found == _groups(texts)


def test_members_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    base = sentence(4, 120)
    texts = {i: _edited(base, 3 + i % 3, i) for i in range(30)}
    found = {r.doc_id: tuple(r)[1:] for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert found == _groups(texts)


def test_removal_keeps_columns_and_repeated_rows(spark, odd_documents, no_documents):
    kept = near_duplicates.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 12}
    assert near_duplicates.near_duplicates(no_documents).count() == 0
    twice = near_duplicates.near_duplicates(odd_documents.union(odd_documents))
    assert twice.count() == 24
    once = near_duplicates.drop_near_duplicates(odd_documents.union(odd_documents))
    assert once.columns == odd_documents.columns
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, kept.collect()), key=repr)


def test_removal_keeps_one_row_of_each_group_for_any_ids(spark):
    copied, alone = sentence(20, 60), sentence(21, 60)
    rows = [(1, copied), (2, copied + " more"), (2, alone), (None, copied), (None, copied), (None, sentence(22, 60)), (None, sentence(22, 60).upper()),
            (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, (r.text or "").lower()) for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=repr) == sorted([(1, copied), (2, alone), (None, sentence(22, 60)), (None, ""), (None, "")], key=repr)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = dict(connected_components(edges).collect())
    assert found == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def _without_repeats(texts, window=35):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    seen = Counter(tuple(w[k:k + window]) for w in words.values() for k in range(len(w) - window + 1))
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] > 1 for j in range(window)}
        out[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    return out


@pytest.mark.parametrize("options", [{}, {"crowd_words": 1}, {"shard_words": 100}])
def test_repeats_match_brute_force(spark, odd_texts, options):
    passage = sentence(5, 90)
    variants = {50 + i: f"{sentence(i, 10)} {_edited(passage, i % 3, i)} {sentence(90 + i, 10)}" for i in range(12)}
    texts = odd_texts | variants
    found = substring_dedup.remove_repeats(documents(spark, texts), **options).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, (r.text or "").encode().split()) for r in found} == _without_repeats(texts)


def test_lines_repeated_in_one_document_go(spark):
    texts = {i: " ".join([sentence(i, 10), *[sentence(100 + i, 27 + i % 3)] * (3 + i // 3), sentence(200 + i, 10)]) for i in range(9)}
    found = substring_dedup.remove_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text.encode().split()) for r in found} == _without_repeats(texts)


def test_rows_that_share_half_of_their_name_are_cut_apart(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(rows, "short_name", lambda: F.lit(1).cast("long"))
    found = substring_dedup.remove_repeats(documents(spark, odd_texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, (r.text or "").encode().split()) for r in found} == _without_repeats(odd_texts)


def test_texts_without_repeats_stay_as_they_are(spark, odd_documents, odd_texts, no_documents):
    cut = substring_dedup.cut_repeats(odd_documents)
    assert cut.schema.names == odd_documents.schema.names
    rows = {r.doc_id: r for r in cut.collect()}
    assert all(rows[i].text == odd_texts[i] for i in (1, 2, 3, 4, 5, 6, 8, 10, 11))
    assert rows[7].text == "" and rows[7].n_words == 3
    assert substring_dedup.cut_repeats(no_documents).count() == 0


def test_automaton_counts_windows():
    rng = np.random.default_rng(0)
    sequences = [rng.integers(0, 3, 40).tolist() for _ in range(8)]
    weights = [1, 1, 2, 1, 1, 1, 1, 3]
    automaton = SuffixAutomaton(sequences, weights)
    for size in (1, 4, 7):
        seen = Counter()
        for s, w in zip(sequences, weights):
            seen.update({tuple(s[k:k + size]): 0 for k in range(len(s) - size + 1)})
            for k in range(len(s) - size + 1):
                seen[tuple(s[k:k + size])] += w
        for s in sequences:
            assert automaton.repeated_windows(s, size) == [seen[tuple(s[k:k + size])] > 1 for k in range(len(s) - size + 1)]
