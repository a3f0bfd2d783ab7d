"""Source mixing: targets against a direct calculation, and what the mix takes of each document."""

from __future__ import annotations

import random
from collections import Counter

from dealscope.llm import mixing


def _targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        found = {s: rest * weight[s] / sum(weight[x] for x in names if x not in full) for s in names if s not in full}
        over = {s for s, t in found.items() if t > most * sizes[s]}
        if not over:
            return found | {s: most * sizes[s] for s in full}
        full |= over


def _rows():
    draw = random.Random(9)
    sources = ["b", "é", "a", None, "Z", "hot"]
    rows = [(i, "w " * draw.randrange(1, 60), "en", "hot" if i % 3 == 0 else draw.choice(sources)) for i in range(900)]
    # A third source made of one repeated row, and texts without words.
    return rows + [(7, "same row " * 5, "en", "same")] * 400 + [(2000, None, "en", "a"), (2001, " \n", "en", "none")]


def test_sources_reach_their_targets(spark, documents):
    rows = _rows()
    got = mixing.mix_sources(spark, documents(rows)).collect()
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    targets = _targets(sizes)
    taken = Counter()
    for r in got:
        taken[r.source] += r.taken
        assert r.taken == r.repeats * r.size and 0 <= r.repeats <= 2
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6 * (1 + r.target)
    assert len(got) == len(rows)
    assert all(abs(taken[s] - targets[s]) <= 60 for s in sizes)
    again = mixing.mix_sources(spark, documents(rows)).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))


def test_the_mix_holds_each_row_as_often_as_taken(spark, documents):
    table = documents(_rows())
    plan = Counter()
    for r in mixing.mix_sources(spark, table).collect():
        plan[r.doc_id, r.source] += r.repeats
    mix = mixing.take_mix(spark, table)
    assert mix.columns == table.columns
    assert Counter((r.doc_id, r.source) for r in mix.collect()) == +plan


def test_no_rows(spark, documents):
    assert mixing.mix_sources(spark, documents([])).collect() == []
