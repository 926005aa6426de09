"""Models trained on made-up texts: held-out accuracy, probabilities that add up, odd texts."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from storepulse.llm import language, language_model, quality, toxicity
from tests.llm.conftest import documents, sentence


def test_quality_tells_shouting_from_prose(spark, odd_documents, no_documents):
    texts = {i: sentence(i, 30 + i % 50) if i % 2 else (sentence(i, 30).upper() if i % 4 else "word " * 40) for i in range(400)}
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(301, None)], "doc_id long, quality int")
    docs = documents(spark, texts)
    model = quality.fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == i % 2 for i in range(300, 400)]) > 0.95
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd_documents, model).collect())
    untrained = quality.fit_quality(docs, labels.limit(0))
    assert quality.score_quality(docs, untrained).where("abs(score - 0.5) > 0.001").count() == 0
    assert quality.score_quality(no_documents, model).count() == 0


def test_chunks_cover_every_byte():
    texts = pa.array([None, "", "a", "x" * 16, "y" * 17, "z" * 1000])
    seen, first = quality.chunks(texts)
    last = np.append(first[1:], len(seen))
    whole = [set((np.arange(b - a)[:, None] * quality.STRIDE + np.arange(quality.WIDTH))[seen[a:b] != quality.PAD]) for a, b in zip(first, last)]
    assert [len(w) for w in whole] == [0, 0, 1, 16, 17, 1000]


def test_languages_are_told_apart(spark, odd_documents, no_documents):
    letters = {"aa": str.maketrans("abcdefghij", "aeioulmnrs"), "bb": str.maketrans("abcdefghij", "kzwxyjqvgh")}
    lang = {i: ("aa", "bb")[i % 2] for i in range(200)}
    docs = documents(spark, {i: sentence(i, 40).translate(letters[lang[i]]) for i in range(200)}, lang=lang)
    names, weights = language.fit_languages(docs.where("doc_id < 150"))
    found = {r.doc_id: r for r in language.identify_languages(docs, names, weights).collect()}
    assert names == ["aa", "bb"]
    assert all(found[i].lang_pred == lang[i] and 0 < found[i].score <= 1 for i in range(150, 200))
    odd = {r.doc_id: r.lang_pred for r in language.identify_languages(odd_documents, names, weights).collect()}
    assert {i for i, name in odd.items() if name == "und"} == {1, 2, 3}
    nothing = language.fit_languages(no_documents)
    assert {r.lang_pred for r in language.identify_languages(odd_documents, *nothing).collect()} == {"und"}


def test_texts_in_no_language_go(spark, odd_documents, odd_texts, no_documents):
    letters = documents(spark, {i: sentence(i, 20) for i in range(20, 40)}, lang=dict.fromkeys(range(20, 40), "aa"))
    # A row without an id, and one that shares its id with a text in no language.
    more = documents(spark, {None: "12 34", 1: "some words"})
    kept = language.keep_known_languages(odd_documents.union(letters).union(more))
    assert kept.columns == odd_documents.columns
    assert {(r.doc_id, r.text) for r in kept.where("doc_id < 20 or doc_id is null").collect()} == \
        {(i, t) for i, t in odd_texts.items() if i > 3} | {(1, "some words")}
    assert language.keep_known_languages(no_documents).count() == 0


def test_texts_with_letters_stay_without_labels(spark, odd_documents, odd_texts):
    kept = language.keep_known_languages(odd_documents.union(documents(spark, {50: "12 34"})))
    assert {r.doc_id for r in kept.collect()} == set(odd_texts) - {1, 2, 3}


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    texts, labels = pa.array(["abcab", "bca"]), np.array([0, 1])
    weights = language.train(texts, labels, 2, steps=0)
    weights = {k: v.astype(float) for k, v in weights.items()}
    seen, _, _ = language.runs(texts)
    seen, kept = seen[:5], []
    push = rng.normal(size=(5, language.STATE, 2))
    language.read_runs(weights, "forward_", seen, kept)
    gradients: dict = {}
    language._learn_back(weights, "forward_", seen, kept, push, gradients)
    loss = lambda: float((language.read_runs(weights, "forward_", seen) * push).sum())
    for name in ("gates_state", "new_state"):
        cell = weights["forward_" + name]
        before = loss()
        cell[1, 2] += 1e-3
        assert math.isclose((loss() - before) / 1e-3, gradients["forward_" + name][1, 2], rel_tol=0.05, abs_tol=5e-3)
        cell[1, 2] -= 1e-3


def test_toxicity_grades_by_marked_words(spark, odd_documents, no_documents):
    # "vilething" and "nastyword" are made-up insults.
    insult = {i: " Vilething, nastyword!" * (i % 3 + 1) if i % 4 == 0 else "" for i in range(400)}
    docs = documents(spark, {i: sentence(i, 40) + insult[i] for i in range(400)})
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    found = {r.doc_id: r for r in toxicity.grade_toxicity(docs, model).collect()}
    assert all(found[i].toxic == (i % 4 == 0) for i in range(300, 400))
    assert (np.diff(model.thresholds) > 0).all()
    assert found[302 - 302 % 12 + 8].severity > found[300].severity > found[301].severity
    assert not any(r.toxic for r in toxicity.grade_toxicity(odd_documents, model).collect())
    clean = toxicity.fit_toxicity(docs, labels.where("toxic = 0"))
    assert toxicity.grade_toxicity(docs, clean).where("severity > 0.001").count() == 0
    assert toxicity.grade_toxicity(no_documents, model).count() == 0


def test_bigram_probabilities_add_up(spark, odd_documents, no_documents):
    words = ["a", "b", "c", "d"]
    texts = {i: " ".join(words[(i * k) % 4] for k in range(i % 9)) for i in range(60)}
    model = language_model.fit_bigrams(documents(spark, texts))
    follow = pa.array([f"A {w}" for w in [*words, "new"]] + ["A"])
    first = model.score(pa.array(["a"]))[3][0] - np.log10(_chance(model, "a", None))
    chances = [_chance(model, "a", w) for w in [*words, "new", None]]
    assert math.isclose(sum(chances), 1, abs_tol=1e-9)
    assert len(follow) == 6 and first < 0
    scored = {r.doc_id: r for r in language_model.score_texts(odd_documents, model).collect()}
    assert scored[1].n_tokens == scored[2].n_tokens == scored[3].n_tokens == 1 and scored[1].n_known == 1
    assert scored[6].n_tokens == 50_001 and all(r.score < 0 and r.base_score < 0 for r in scored.values())
    empty = language_model.fit_bigrams(no_documents)
    assert {r.n_known for r in language_model.score_texts(odd_documents, empty).collect()} == {0}


def _chance(model, before: str, word: str | None) -> float:
    """Probability of a word (None: the end) after ``before``, from the model's own parts."""
    hashes, _ = language_model.tokens(pa.array([f"{before} {word}" if word else before]))
    ids = model.word_ids(hashes[:2])
    alone = model.of_words("alone", ids[1:], model.start[1])[0]
    pair = model.pair_counts(ids[:1], ids[1:])[0]
    less = pair - model.pair_discounts[int(min(pair, 3)) - 1] if pair else 0
    return less / model.of_words("followed", ids[:1], 0)[0] + model.of_words("hand_on", ids[:1], 1)[0] * alone
