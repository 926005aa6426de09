"""Fingerprint groups, lexical search and the filter audit against plain Python on small made-up texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from storepulse.llm import filter_audit, lexical_search, simhash_groups
from tests.llm.conftest import documents, sentence


def _components(ids, linked):
    """Smallest id reachable from each id."""
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    return {i: top(i) for i in ids}


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_match_all_pairs(spark, odd_texts, no_documents):
    base, pick = sentence(3, 400).split(), random.Random(8)
    near = {}
    for i in range(100, 160):
        words = list(base)
        words[pick.randrange(400)] = f"changed{i}"
        near[i] = " ".join(words)
    texts = {**odd_texts, **near, 13: "ONE", 14: "ÉTÉ  two\tthree", 15: "Été two three"}
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in simhash_groups.simhash_groups(docs.union(docs.where("doc_id = 5"))).collect()}
    prints = {i: _plain_fingerprint(t) for i, t in texts.items()}
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == prints
    expected = _components(sorted(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert len({expected[i] for i in near}) < len(near)
    assert simhash_groups.simhash_groups(no_documents).count() == 0
    nameless = simhash_groups.simhash_groups(documents(spark, {None: "some words"})).collect()
    assert [(r.doc_id, r.component_id) for r in nameless] == [(None, None)]


@pytest.mark.parametrize("crowd", [0, 5, 1000])
def test_crowded_blocks_lose_no_link(spark, crowd):
    pick = random.Random(4)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        center = pick.getrandbits(64)
        values |= {center ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(6))) for _ in range(25)}
    prints = dict(enumerate(sorted(values)))
    signed = [(i, int(np.uint64(v).view(np.int64))) for i, v in prints.items()]
    links = simhash_groups.close_links(spark.createDataFrame(signed, "id long, fingerprint long"), crowd).collect()
    close = {(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2}
    assert {(r.a, r.b) for r in links} <= close
    pairs = {(r.a, r.b) for r in links}
    assert _components(list(prints), lambda a, b: (a, b) in pairs) == _components(list(prints), lambda a, b: (a, b) in close)


def _plain_search(texts, items, top=10):
    terms = {i: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for i, t in texts.items()}
    terms = {i: t for i, t in terms.items() if t}
    n, total = len(terms), sum(map(len, terms.values()))
    held = Counter(t for words in terms.values() for t in set(words))
    result = set()
    for item, text in items.items():
        wanted = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        scores = defaultdict(int)
        for i, words in terms.items():
            length, counts = 10 + 90 * len(words) * n // total, Counter(words)
            for t in wanted & counts.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                scores[i] += weight * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * length))
        ranked = sorted((-s, i) for i, s in scores.items() if s > 0)[:top]
        result |= {(item, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)}
    return result


def test_search_matches_plain_scores(spark, odd_texts, no_documents, monkeypatch):
    words = sentence(2, 60).split()
    pick = random.Random(3)
    # Few different texts, so that many documents tie.
    texts = {i: " ".join(pick.choices(words, k=pick.randrange(1, 12))) for i in range(100, 160)}
    texts |= {i: texts[100 + i % 7] for i in range(200, 260)} | odd_texts | {300: "x-ray: X;RAY été|ÉTÉ", 301: "--- ,,"}
    items = {1: " ".join(words[:30]), 2: "X ray, nothing", 3: None, 4: "!?", 5: "same été words", 6: " ".join(words).upper()}
    asked = spark.createDataFrame([(i, t, "x") for i, t in items.items()], "item_id long, text string, score string")
    docs = documents(spark, texts)
    expected = _plain_search(texts, items)
    assert {tuple(r) for r in lexical_search.search(docs, asked).collect()} == expected
    scored = lexical_search.best_of(np.array([1, 0, 1, 1]), np.array([5, 6, 4, 3]), np.array([7, 1, 7, 9]), 2)
    assert [x.tolist() for x in scored] == [[0, 1, 1], [6, 3, 4], [1, 9, 7]]
    # The same with items in several parts.
    monkeypatch.setattr(lexical_search, "item_parts", lambda rows, parts=lexical_search.item_parts: parts(rows, 40))
    assert {tuple(r) for r in lexical_search.search(docs, asked).collect()} == expected
    assert lexical_search.search(no_documents, asked).count() == 0
    assert lexical_search.search(docs, asked.limit(0)).count() == 0


def test_tiles_of_terms_and_items_add_up(monkeypatch):
    items = lexical_search.Items.of(pa.array([7, 8, 9]), pa.array(["a b c d", "c d e", "f"]))
    weights = np.arange(1.0, 7)
    owner, terms, impact = np.array([0, 0, 1, 1]), np.array([0, 3, 2, 5]), np.array([10, 100, 1000, 5])
    whole = lexical_search.tile_scores(items, weights, 0, 3, owner, terms, impact, 2)
    assert whole.tolist() == [[410, 3000], [400, 3000], [0, 30]]
    monkeypatch.setattr(lexical_search, "TERM_TILE", 2)
    assert (lexical_search.tile_scores(items, weights, 0, 3, owner, terms, impact, 2) == whole).all()
    assert (lexical_search.tile_scores(items, weights, 1, 3, owner, terms, impact, 2) == whole[1:]).all()


def _plain_audit(rows, labels):
    """Rows ``(doc_id, text, source)`` filtered one by one in every order."""
    def fails(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                "E": any((t or "") == text and j < i for j, t, _ in rows)}
    failed = {i: fails(i, text or "") for i, text, _ in rows}
    result, shares = {}, Counter()
    for part in {s or "" for _, _, s in rows}:
        ids = [i for i, _, s in rows if (s or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = list(ids)
            for step, letter in enumerate(order, 1):
                gone = [i for i in left if failed[i][letter]]
                left = [i for i in left if not failed[i][letter]]
                shares[part, letter] += len(gone)
                result[part, order, step] = (
                    len(left), len(gone), sum(failed[i][letter] for i in ids) - len(gone),
                    sum(failed[i][letter] and sum(failed[i].values()) == 1 for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone))
    return {(*k, *v, shares[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def test_audit_matches_filtering_one_by_one(spark, odd_texts, no_documents):
    long = sentence(5, 250)
    texts = {**odd_texts, 20: long, 21: long, 22: long + " $", 23: long.upper(), 24: "word " * 300, 25: "word " * 300, 26: long + " A&B " * 9, 27: ""}
    source = {i: ("a", "b", None, "")[zlib.crc32(str(i).encode()) % 4] for i in texts}
    labels = {i: (i % 2, i % 3 == 0) for i in texts if i % 5}
    table = spark.createDataFrame([(i, int(g), int(t)) for i, (g, t) in labels.items()] + [(99, 1, 1), (None, 1, 1), (1, None, None)],
                                  "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(documents(spark, texts, source=source), table).collect()
    assert {tuple(r) for r in found} == _plain_audit([(i, t, source[i]) for i, t in texts.items()], labels)
    assert len(found) == 600 * len({s or "" for s in source.values()})
    assert filter_audit.audit_filters(no_documents, table).count() == 0


def test_solved_shares_are_shapley_values():
    for players in (2, 3, 5):
        for i, row in enumerate(filter_audit.shapley_weights(players)):
            for s, weight in enumerate(row):
                others = (s & ~(1 << i)).bit_count()
                chance = math.factorial(others) * math.factorial(players - others - 1) / math.factorial(players)
                assert float(weight) == pytest.approx(chance if s >> i & 1 else -chance if s else 0)
