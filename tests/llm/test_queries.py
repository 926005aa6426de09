"""The jobs over whole table folders: their columns, held-out rows and scores, and the pipeline stage by stage."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storepulse.llm import (decontamination, filter_audit, language, language_model, lexical_search, mixing, near_duplicates, quality,
                            simhash_groups, substring_dedup, toxicity, vector_search)
from storepulse.sources import tables
from tests.llm.conftest import documents, sentence

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return {r.doc_id: r.text for r in tables.load(spark, odd_dir, "documents").collect()}


def _by_id(df, columns):
    assert df.columns[:len(columns)] == columns
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def _held_out(found, folds, fold):
    return all(r.held_out == (zlib.crc32(str(i).encode()) % folds == fold) for i, r in found.items())


def test_quality_scores(spark, odd_dir, texts):
    found = _by_id(quality.document_quality(spark, odd_dir), ["doc_id", "held_out", "score", "predicted"])
    assert found.keys() == texts.keys() and _held_out(found, 5, 0)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found.values())
    labels = {r.doc_id: r.quality for r in tables.load(spark, odd_dir, "labels").collect() if r.quality is not None}
    asked = [r.predicted == labels[i] for i, r in found.items() if r.held_out and i in labels]
    assert np.mean(asked) > 0.9


def test_languages(spark, odd_dir, texts):
    found = _by_id(language.document_languages(spark, odd_dir), ["doc_id", "held_out", "lang_pred", "score"])
    assert found.keys() == texts.keys() and _held_out(found, 4, 2)
    known = {r.doc_id: r.lang for r in tables.load(spark, odd_dir, "documents").where("lang is not null").collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {i for i, t in texts.items() if not any(c.isalpha() for c in t or "")}
    assert np.mean([r.lang_pred == known[i] for i, r in found.items() if r.held_out and i in known and r.lang_pred != "und"]) > 0.9


def test_toxicity_and_leaks(spark, odd_dir, texts):
    toxic = _by_id(toxicity.document_toxicity(spark, odd_dir), ["doc_id", "severity", "score", "toxic"])
    leaks = _by_id(decontamination.benchmark_leaks(spark, odd_dir), ["doc_id", "contaminated", "item_ids", "similarity"])
    assert toxic.keys() == leaks.keys() == texts.keys()
    items = {r.item_id: " ".join((r.text or "").lower().split()) for r in tables.load(spark, odd_dir, "benchmark").collect()}
    whole = {i: {k for k, item in items.items() if item and item in " ".join((t or "").lower().split())} for i, t in texts.items()}
    assert all(found <= set(leaks[i].item_ids) and (not found or leaks[i].contaminated) for i, found in whole.items())


def test_repeats_and_mix(spark, odd_dir, texts):
    cut = _by_id(substring_dedup.document_repeats(spark, odd_dir), ["doc_id", "n_words", "n_removed", "kept_sha256"])
    mix = _by_id(mixing.corpus_mix(spark, odd_dir), ["doc_id", "size", "source_size", "target", "taken"])
    words = {i: re.findall(WORD, t or "") for i, t in texts.items()}
    assert {i: r.n_words for i, r in cut.items()} == {i: r["size"] for i, r in mix.items()} == {i: len(w) for i, w in words.items()}
    assert all(r.kept_sha256 == hashlib.sha256(" ".join(words[i]).encode()).hexdigest() for i, r in cut.items() if not r.n_removed)
    assert all(r.taken % max(r["size"], 1) == 0 and r.taken <= 3 * r["size"] for r in mix.values())


def test_likelihoods(spark, odd_dir, texts):
    found = _by_id(language_model.document_likelihoods(spark, odd_dir),
                   ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    tokens = {i: [*re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in texts.items()}
    learned = [w for i, ws in tokens.items() if not found[i].held_out for w in ws]
    counts = dict(zip(*np.unique([str(w) if w else "" for w in learned], return_counts=True)))
    assert _held_out(found, 7, 2) and {r.train_tokens for r in found.values()} == {len(learned)}
    for i, ws in tokens.items():
        seen = np.array([counts.get(w or "", 0) for w in ws])
        assert (found[i].n_tokens, found[i].n_known) == (len(ws), (seen > 0).sum())
        assert found[i].base_score == pytest.approx(np.log10((seen + 1) / (len(learned) + len(counts) + 1)).sum(), rel=1e-9)


def test_links_searches_and_audit(spark, odd_dir, texts):
    near = _by_id(near_duplicates.document_duplicates(spark, odd_dir), ["doc_id", "n_shingles", "component_id", "kept"])
    alike = _by_id(simhash_groups.document_fingerprint_groups(spark, odd_dir), ["doc_id", "fingerprint", "component_id"])
    assert near.keys() == alike.keys() == texts.keys() and all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in alike.values())
    first = {}
    for i in sorted(texts):
        first.setdefault(texts[i] or "", i)
    assert all(alike[i].component_id == alike[first[t or ""]].component_id <= i for i, t in texts.items())
    assert all(near[i].component_id == near[first[t]].component_id for i, t in texts.items() if re.search(WORD, t or ""))
    for found, asked in ((lexical_search.benchmark_matches(spark, odd_dir), "item_id"), (vector_search.nearest_embeddings(spark, odd_dir), "query_id")):
        rows = found.groupBy(asked).agg(F.sort_array(F.collect_list("rank")).alias("ranks")).collect()
        assert rows and all(r.ranks == list(range(1, len(r.ranks) + 1)) and len(r.ranks) <= 10 for r in rows)
    audit = filter_audit.corpus_filter_audit(spark, odd_dir)
    total = audit.where("step = 5 and filter_order = 'ABCDE'").agg(F.sum("kept")).first()[0]
    assert total + audit.where("filter_order = 'ABCDE'").agg(F.sum("removed")).first()[0] == len(texts)


def test_pipeline_stages_take_effect(spark, tmp_path):
    passage, item = sentence(90, 60), sentence(91, 30)
    letters = str.maketrans("abcdefghij", "kzwxyjqvgh")
    rows = {i: sentence(i, 60).translate(letters) if i % 2 else sentence(i, 60) for i in range(40)}
    rows |= {50: None, 51: "12 34", 52: rows[2], 53: rows[4] + " end", 54: f"{sentence(54, 80)} {passage}", 55: f"{sentence(55, 80)} {passage}",
             56: f"{sentence(56, 40)} {item}"}
    lang = {i: ("aa", "bb")[i % 2] for i in range(30)}
    source = {i: ("x", "y")[i % 3 == 0] for i in rows}
    documents(spark, rows, lang=lang, source=source).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs, kept = tables.load(spark, str(tmp_path), "documents"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept[name] = {r.doc_id: r for r in docs.collect()}
        docs = spark.createDataFrame(list(kept[name].values()), docs.schema)
    known, single, cut, clean = kept.values()
    assert rows.keys() - known.keys() == {50, 51}
    assert all(known[i].lang == ("aa", "bb")[i % 2] for i in range(40)) and known[54].lang == "aa"
    assert known.keys() - single.keys() == {52, 53}
    assert cut.keys() == single.keys() and passage not in cut[54].text + cut[55].text and cut[56].text == rows[56]
    assert cut.keys() - clean.keys() == {56}
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*columns, "copies"] and {r.doc_id for r in mixed.collect()} <= clean.keys() and mixed.count() > 10
