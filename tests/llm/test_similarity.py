"""Similarity joins against brute force over small rows, odd ones among them."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from dealscope.llm import fingerprints, shingle_join, vector_duplicates
from dealscope.llm.components import connected_components


def _components(ids, links):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            if (least[a], least[b]) != (low, low):
                least[a] = least[b] = low
                changed = True
    return least


def _shingles(text):
    fold = lambda w: "".join(c.lower() if "A" <= c <= "Z" else c for c in w)
    found = [fold(w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_components_of_chains_and_stars(spark):
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(draw.randrange(900, 990), draw.randrange(900, 990)) for _ in range(40)]
    links += [(7, 7), (None, 3)]
    draw.shuffle(links)
    got = {r.id: r.component for r in connected_components(spark, spark.createDataFrame(links, "x long, y long")).collect()}
    real = [x for x in links if None not in x and x[0] != x[1]]
    assert got == _components({i for link in real for i in link}, real)


@pytest.mark.parametrize("block", [400, 3])  # small blocks compare what a large group leaves over
def test_similar_documents_equal_brute_force(spark, documents, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", block)
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, "One  two"), (5, "two one"), (6, "a b c d e"), (7, "a b c d e"), (8, "x" * 5000)]
    for group in range(12):
        base = [draw.choice(vocabulary) for _ in range(draw.choice((12, 60, 400)))]
        for _ in range(draw.choice((1, 3, 12))):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    table = documents([(i, t, "en", "s") for i, t in rows] + [(None, "a b c d e", "en", "s")])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.join_similar(spark, table).collect()}
    sets = {i: _shingles(t) for i, t in rows}
    near = lambda a, b: a and b and 100 * len(a & b) >= 75 * len(a | b)
    least = _components(sets, [(a, b) for a in sets for b in sets if a < b and near(sets[a], sets[b])])
    assert got.pop(None) == (1, None)
    assert got == {i: (len(s), least[i]) for i, s in sets.items()}


def test_similar_documents_of_no_rows(spark, documents):
    assert shingle_join.join_similar(spark, documents([])).collect() == []


def test_one_document_of_each_group_stays_whatever_its_ids(spark):
    words = [f"w{i}" for i in range(300)]
    text = lambda at, last="": " ".join([*words[at : at + 60], last]).strip()
    rows = [
        (3, text(0)), (1, text(0, "near")), (None, text(0, "other")), (None, text(0)),  # one group, of which 1 stays
        (5, text(100)), (5, text(200)), (6, text(200, "near")), (5, text(100)),  # an id with two texts, both the first of their group
        (None, text(150)), (None, text(150)), (7, None), (8, ""), (9, " "),
    ]
    # User columns with names that are used inside.
    table = spark.createDataFrame([(*row, "a", "b", "c", "d") for row in rows], "doc_id int, text string, copy string, kept string, key string, row string")
    left = shingle_join.drop_similar(spark, table)
    assert left.columns == table.columns
    found = sorted(map(tuple, left.collect()), key=str)
    expected = [(1, text(0, "near")), (5, text(100)), (5, text(200)), (None, text(150)), (7, None), (8, ""), (9, " ")]
    assert found == sorted(((*row, "a", "b", "c", "d") for row in expected), key=str)
    assert shingle_join.drop_similar(spark, table.limit(0)).collect() == []


def test_components_of_a_node_with_many_links(spark):
    links = [(0, i) for i in range(1, 500)] + [(i, i + 1) for i in range(1000, 1040)] + [(1040, 700), (7, 7), (None, 3)]
    found = connected_components(spark, spark.createDataFrame(links, "x long, y long")).collect()
    assert {r.id: r.component for r in found} == {i: 0 for i in range(500)} | {i: 700 for i in [700, *range(1000, 1041)]}
    assert len(found) == 542


@pytest.mark.parametrize("block", [4096, 20])
def test_similar_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK_VECTORS", block)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(40, 16))
    vectors = [(c + draw.normal(size=16) * 0.25).tolist() for c in centres for _ in range(4)]
    rows = [(i, v, i % 3 // 2) for i, v in enumerate(vectors)]
    n = len(rows)
    # Unusable vectors, one of another length, a scaled copy, and a repeated row.
    bad = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0]]
    rows += [(n + i, v, 0) for i, v in enumerate(bad)] + [(n + 10, vectors[0], None), (n + 11, [3 * x for x in vectors[0]], 0), (n + 12, vectors[0], 0)]
    got = {r.vec_id: r for r in vector_duplicates.link_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if v in vectors + [rows[-2][1]] and label is not None}
    links = [(a, b) for a in usable for b in usable if a < b and usable[a][1] == usable[b][1] and usable[a][0] @ usable[b][0] >= 0.93]
    least = _components([r[0] for r in rows], links)
    assert {i: r.component_id for i, r in got.items()} == least
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in link for link in links) for i in got}
    assert all(r.kept == (i == least[i]) for i, r in got.items())


def test_fingerprints_estimate_weighted_likeness(spark, documents):
    draw = random.Random(5)
    text = lambda n: " ".join(f"w{int(draw.paretovariate(0.6)) % 2000}" for _ in range(n))
    texts = [text(900) for _ in range(60)] + ["", None, "a", "ab c", "same words", "same words"]
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(spark, documents([(i, t, "en", "s") for i, t in enumerate(texts)])).collect()}
    weights = lambda t: {w: t.split().count(w) for w in set(t.split())}

    def likeness(a, b):
        a, b = weights(a), weights(b)
        high = sum(max(a.get(w, 0), b.get(w, 0)) for w in a | b)
        return sum(min(a.get(w, 0), b.get(w, 0)) for w in a | b) / high if high else 1.0

    texts = [t or "" for t in texts]
    edited = [t[: len(t) - len(t) // 4] + texts[(i + 1) % len(texts)][: len(t) // 4] for i, t in enumerate(texts)]
    import hashlib

    assert [got[i].edited_sha256 for i in range(len(texts))] == [hashlib.sha256(t.encode()).hexdigest() for t in edited]
    errors = [got[i].near_edited - likeness(texts[i], edited[i]) for i in range(60)]
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.12
    assert got[64].fingerprint == got[65].fingerprint and got[64].near_next == 1.0
    assert got[60].fingerprint == []
