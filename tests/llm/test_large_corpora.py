"""What only a very large corpus brings about: huge counts, vocabularies and names that collide; long texts; a plain model."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storepulse.llm import decontamination, language_model, near_duplicates, quality, rows, toxicity
from storepulse.llm.shared_arrays import SharedArrays
from tests.llm.conftest import documents, sentence


def _model(folder, vocabulary: int, pair_bits: int) -> language_model.BigramModel:
    return language_model.BigramModel(SharedArrays(str(folder)), 0, pair_bits, np.array([0, vocabulary]), 9, np.zeros(3), (0.0, 1.0))


@pytest.mark.parametrize("vocabulary, pair_bits", [(5, 0), (1000, 3), ((1 << 32) + 7, 12), ((1 << 40) - 3, 19)])
def test_pairs_of_any_vocabulary_are_told_apart(tmp_path, vocabulary, pair_bits):
    model, rng = _model(tmp_path, vocabulary, pair_bits), np.random.default_rng(1)
    before, ids = rng.integers(0, vocabulary, (2, 5000), np.uint64)
    before[:50], before[50:100] = language_model.START_ID, vocabulary - 1
    shards, keys = model.pair_keys(before, ids)
    for shard, at in language_model._by_shard(shards, keys):
        first, second = model.pair_words(shard, keys[at])
        assert (first == before[at]).all() and (second == ids[at]).all()
    assert shards.max() < 1 << pair_bits
    # One word before many others is spread over the shards.
    spread, _ = model.pair_keys(np.full(5000, 3, np.uint64), rng.integers(0, vocabulary, 5000, np.uint64))
    assert pair_bits == 0 or np.bincount(spread).max() < 5000 / (1 << pair_bits) * 2 + 20


def test_pair_counts_pass_32_bits(tmp_path):
    model, most = _model(tmp_path, 10, 0), (1 << 32) - 2
    before, ids = np.array([1, 2, 3], np.uint64), np.array([4, 5, 6], np.uint64)
    _, keys = model.pair_keys(before, ids)
    parts = [(keys, [most, 7, 1]), (keys[:1], [3]), (keys[2:], [most])]
    sums = language_model._save_pairs(model)(pa.table({
        "shard": [0] * 3, "pairs": [k.tobytes() for k, _ in parts], "counts": [np.array(c, np.uint32).tobytes() for _, c in parts]}))
    assert model.pair_counts(before, ids).tolist() == [most + 3, 7, most + 1]
    assert model.pair_counts(before, ids[::-1].copy()).tolist() == [0, 7, 0]
    assert {r["id"]: r["total"] for r in sums.to_pylist() if r["kind"] == language_model.AFTER} == {1: most + 3, 2: 7, 3: most + 1}


def _plain_model(texts):
    """Log10 probabilities under the same model, counted word by word."""
    split = {i: [*t.lower().split(), None] for i, t in texts.items()}
    pairs = Counter(p for words in split.values() for p in zip(["<s>", *words], words))
    follow, befores = defaultdict(Counter), Counter(w for _, w in pairs)
    for (a, b), n in pairs.items():
        follow[a][b] = n
    less = [0, *language_model.discounts([sum(n == k for n in pairs.values()) for k in range(1, 5)])]
    less_alone = [0, *language_model.discounts([sum(n == k for n in befores.values()) for k in range(1, 5)])]
    equal = sum(less_alone[min(n, 3)] for n in befores.values()) / len(pairs) / (len(befores) + 1)

    def chance(a, b):
        alone = (befores[b] - less_alone[min(befores[b], 3)]) / len(pairs) + equal
        if a not in follow:
            return alone
        seen = sum(follow[a].values())
        return (follow[a][b] - less[min(follow[a][b], 3)]) / seen + sum(less[min(n, 3)] for n in follow[a].values()) / seen * alone

    return lambda text: sum(np.log10(chance(a, b)) for a, b in zip(["<s>", *text.lower().split()], [*text.lower().split(), None]))


def test_scores_match_a_model_counted_word_by_word(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_WORDS", 7)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 50)
    rng = np.random.default_rng(3)
    texts = {i: " ".join(f"w{int(x)}" for x in rng.zipf(1.5, int(rng.integers(0, 30))) % 40) for i in range(80)}
    model = language_model.fit_bigrams(documents(spark, texts))
    assert model.word_bits > 1 and model.pair_bits > 2
    plain = _plain_model(texts)
    asked = {**{i: texts[i] for i in range(5)}, 100: "W1 new w2", 101: "new newer w1"}
    for r in language_model.score_texts(documents(spark, asked), model).collect():
        assert r.score == pytest.approx(plain(asked[r.doc_id]), abs=1e-9)


def test_long_labelled_texts_are_learned_from(spark):
    # "vilething" is a made-up insult.
    loud = documents(spark, {i: (sentence(i, 2500).upper() if i % 2 else sentence(i, 2500)) for i in range(60)})
    labels = spark.createDataFrame([(i, 1 - i % 2, i % 2) for i in range(60)], "doc_id long, quality int, toxic int")
    scores = {r.doc_id: r.score for r in quality.score_quality(loud, quality.fit_quality(loud, labels)).collect()}
    assert min(scores[i] for i in range(0, 60, 2)) > max(scores[i] for i in range(1, 60, 2))
    rude = documents(spark, {i: " ".join(f"{sentence(100 * i + k, 20)} {'vilething' if i % 2 else ''}" for k in range(200)) for i in range(60)})
    graded = {r.doc_id: r.severity for r in toxicity.grade_toxicity(rude, toxicity.fit_toxicity(rude, labels)).collect()}
    assert min(graded[i] for i in range(1, 60, 2)) > max(graded[i] for i in range(0, 60, 2))


def test_items_without_an_id_are_found(spark):
    items = spark.createDataFrame([(None, sentence(1, 30)), (None, sentence(2, 30)), (3, sentence(3, 30))], "item_id long, text string")
    docs = documents(spark, {i: f"{sentence(50 + i, 20)} {sentence(i, 30)} end" for i in range(1, 6)})
    assert {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, items).collect()} == {(1, None), (2, None), (3, 3)}
    assert {r.doc_id for r in decontamination.decontaminate(docs, items).collect()} == {4, 5}


def test_rows_that_share_half_a_name_stay(spark, monkeypatch):
    texts = {i: sentence(i, 40) for i in range(6)}
    docs = documents(spark, {**texts, 10: texts[4], 11: texts[5]})
    collides = F.when(F.col("doc_id") < 4, F.lit(7).cast("long")).otherwise(F.xxhash64("doc_id", "text"))
    for module in (rows, near_duplicates):
        monkeypatch.setattr(module, "short_name", lambda: collides)
    assert sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()) == [0, 1, 2, 3, 4, 5]
    gone = rows.row_texts(docs.where("doc_id = 2"))
    assert sorted(r.doc_id for r in rows.without_rows(docs, gone).collect()) == [0, 1, 3, 4, 5, 10, 11]
