"""Mixing, benchmark search, vector search and chat formatting on small made-up rows."""

from __future__ import annotations

import gc
import math
import weakref

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import chat, decontamination, mixing, vector_search
from tests.llm.conftest import documents, sentence


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 100), (None, 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found["b"] == 30 and found["c"] == 300 and found[None] == 0 and math.isclose(found["a"], 780)


def test_mix_comes_near_its_targets(spark, odd_documents, no_documents):
    docs = documents(spark, {i: sentence(i, 10 + i % 40) for i in range(600)}, source={i: (None, "s", "t", "s")[i % 4] for i in range(600)})
    rows = mixing.mix_sources(docs).orderBy("doc_id").collect()
    assert len(rows) == 600 and rows == mixing.mix_sources(docs.repartition(5)).orderBy("doc_id").collect()
    for source in (None, "s", "t"):
        of = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in of) - of[0].target) <= 0.01 * of[0].target + 10
        assert all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in of)
    assert {r.doc_id for r in mixing.mix_sources(odd_documents).where("size = 0").collect()} == {1, 2, 3}
    assert mixing.mix_documents(odd_documents).columns == [*odd_documents.columns, "copies"]
    assert mixing.mix_sources(no_documents).count() == 0


def test_long_documents_leave_room_for_others(spark):
    texts = {0: sentence(0, 20_000), 999: sentence(999, 15_000)} | {i: sentence(i, 100) for i in range(1, 101)}
    rows = mixing.mix_sources(documents(spark, texts, source={i: "b" if i == 999 else "a" for i in texts})).where("source = 'a'").collect()
    assert rows[0].target == 15_000 and sum(r.taken for r in rows) == 10_000


@pytest.mark.parametrize("bins", [2, 4096])
def test_documents_are_taken_in_rank_order_while_they_fit(spark, monkeypatch, bins):
    monkeypatch.setattr(mixing, "RANK_BINS", bins)
    sizes = {i: (1 + i * 37 % 90, 2000 + i, 300)[i % 3 if i % 7 else 0] for i in range(200)}
    docs = documents(spark, {i: sentence(i, n) for i, n in sizes.items()}, source={i: (None, "s", "t")[i // 3 % 3] for i in sizes})
    # Rows equal in all columns are taken together.
    rows = mixing.mix_sources(docs.union(docs.where("doc_id % 5 = 0"))).collect()
    for source in (None, "s", "t"):
        of = [r for r in rows if r.source == source]
        whole = int(of[0].target / of[0].source_size + 1e-12)
        gap, alike = of[0].target - whole * of[0].source_size, {}
        for r in of:
            alike.setdefault((r.text_key % (1 << 64)) >> 11, []).append(r)
        for _, same in sorted(alike.items()):
            fits = sum(r.size for r in same) <= gap and gap > 0
            gap -= fits * sum(r.size for r in same)
            assert {r.copies for r in same} == {whole + fits}


def test_benchmark_items_are_found(spark, odd_documents, odd_texts, no_documents):
    item, other = sentence(70, 30), sentence(71, 25)
    words = item.split()
    near = " ".join([*words[:-1], "changed"])
    texts = odd_texts | {70: f"{sentence(1, 9)} {item} {sentence(2, 9)}", 71: f"x\n{near.upper()} y", 72: " ".join(words[:15]), 73: other}
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, ""), (5, "two words")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_items(documents(spark, texts), items).collect()}
    assert set(found) == {(70, 1), (71, 1), (73, 2), (5, 5)}
    assert found[70, 1].first_word == 9 and found[70, 1].similarity == 1 > found[71, 1].similarity >= 0.8
    assert {r.doc_id for r in decontamination.decontaminate(odd_documents, items).collect()} == set(odd_texts) - {5}
    nameless = documents(spark, {None: f"a {item} b", 5: "other words"})
    assert [r.text for r in decontamination.decontaminate(nameless.union(odd_documents.where("doc_id = 5")), items).collect()] == ["other words"]
    assert decontamination.decontaminate(odd_documents, items.limit(0)).count() == len(odd_texts)
    assert decontamination.decontaminate(no_documents, items).count() == 0


def test_items_that_lack_their_last_words_are_found(spark):
    item = sentence(70, 30)
    texts = {n: " ".join(item.split()[:n]) for n in (3, 20, 24, 26, 28, 29)}
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in decontamination.find_items(documents(spark, texts), items).collect()}
    assert found == {n: (1, 0, n, (n - 4) / 26) for n in (26, 28, 29)}


def test_items_are_held_one_part_at_a_time(spark, monkeypatch):
    alive, most, finder = weakref.WeakSet(), [], decontamination._finder

    def counted(indexes, similarity):
        gc.collect()
        alive.update(indexes)
        most.append(len(alive))
        return finder(indexes, similarity)

    monkeypatch.setattr(decontamination, "_finder", counted)
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 1)
    texts = {i: sentence(i, 30) for i in range(5)}
    items = spark.createDataFrame(list(texts.items()), "item_id long, text string")
    found = decontamination.find_items(documents(spark, texts), items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in texts}
    assert len(most) == 5 and max(most) <= 2


def test_hamming_index_misses_nothing_within_its_radius():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 1 << 63, 50, dtype=np.uint64)
    flips = [rng.choice(64, rng.integers(0, 30), replace=False) for _ in prints]
    queries = prints ^ np.array([sum(1 << int(b) for b in f) for f in flips], np.uint64)
    found = set(zip(*(x.tolist() for x in decontamination.HammingIndex(prints).near(queries))))
    apart = np.bitwise_count(queries[:, None] ^ prints[None])
    assert found == set(zip(*(x.tolist() for x in np.nonzero(apart <= decontamination.RADIUS))))


@pytest.mark.parametrize("width", [3, 40])
def test_nearest_vectors_match_brute_force(spark, width):
    rng = np.random.default_rng(width)
    vectors = {i: [float(x) for x in rng.normal(size=width).round(1)] for i in range(300)}
    vectors |= {300: vectors[0], 301: vectors[0]}
    odd = [(400, None), (401, [None] * width), (402, [float("nan")] * width), (403, [float("inf")] * width), (404, [])]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    expected = set()
    for q in (i for i in whole if i % 100 == 0):
        order = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(order, 1)}
    found = vector_search.nearest(vector_search.integer_vectors(frame), F.col("vec_id") % 100 == 0)
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("spread", [1, 100_000])
def test_most_candidates_leave_before_their_last_dimensions(spread):
    rng = np.random.default_rng(5)
    vectors = np.floor(rng.normal(size=(64, 8000)) * 128).astype(np.int64) * spread
    vectors[:, 5000:5020] = vectors[:, :1]  # ties
    ids = rng.permutation(8000)
    squares, read = vectors.astype(float) ** 2, 0
    for i, at, score in vector_search.best_in_block(vectors[:, :20], ids[:20], vectors, ids, 10):
        scores = vectors[:, i] @ vectors
        expected = [j for j in np.lexsort((ids, -scores)) if j != i][:10]
        assert at.tolist() == expected and score.tolist() == scores[expected].tolist()
        read += vector_search.best_of_query(vectors[:, i], vectors, squares, squares.sum(0), 11)[2]
    assert read < 0.65 * 20 * vectors.size


# Chat turns made up for the tests; some imitate control strings of chat templates.
TURNS = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 2, "user", None), (1, 3, "assistant", "<\\s> <\\\\/s>\n</s>\n<s>"),
         (2, 0, None, "no role"), (3, 5, "odd role\n", "<"), (None, 1, "assistant", "漢字")]


def test_chats_can_be_read_back(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    chats = chat.read_chats(chat.format_chats(chat.reply_chain(rows)))
    found = {r.tree_id: ([tuple(t) for t in r.turns], r.learned) for r in chats.collect()}
    assert found == {c: ([(role or "", text or "") for i, _, role, text in TURNS if i == c],
                         [text or "" for i, _, role, text in TURNS if i == c and role == "assistant"]) for c in (1, 2, 3, None)}
    assert chat.format_chats(chat.reply_chain(rows.limit(0))).count() == 0


def test_branches_are_ranked_by_score(spark):
    tree = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9),
            (1, 4, 3, "user", "more", 0.0), (1, 5, 4, "assistant", "best", 0.5), (1, 6, 4, "assistant", "tie", 0.5)]
    messages = spark.createDataFrame(tree, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    found = chat.read_chats(chat.format_chats(messages, branches=3)).orderBy("branch").collect()
    assert [[t.text for t in r.turns] for r in found] == [["q", "good", "more", "best"], ["q", "good", "more", "tie"], ["q", "bad"]]
