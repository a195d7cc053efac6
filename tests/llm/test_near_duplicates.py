import random

import pytest

from enrichlake.llm import near_duplicates as near
from enrichlake.llm.components import components

from .conftest import prose


def plain_groups(rows, percent=75):
    """(id, set size, smallest linked id) by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = [w for w in (text or "").encode().lower().split()]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (doc, _), g in zip(rows, group):
        least[g] = min(doc, least.get(g, doc))
    return sorted((doc, len(s), least[g]) for (doc, _), s, g in zip(rows, sets, group))


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


# The last two make small sets, of up to 30 shingles or all, enter under pairs of shingles, whatever the cost says.
@pytest.mark.parametrize("block, border", [(200, None), (3, None), (200, 30), (200, 10**9)])
def test_groups_equal_all_pairs(spark, odd_texts, monkeypatch, block, border):
    monkeypatch.setattr(near, "BLOCK", block)
    if border:
        monkeypatch.setattr(near, "_part_sizes", lambda sets, percent: border)
    rng = random.Random(3)
    texts = list(odd_texts)
    for size in (6, 12, 25, 60, 200):
        base = prose(size, size)
        texts += [edited(rng, base, rng.randrange(0, 2 + size // 12)) for _ in range(14)] + [base.upper(), base + " end"]
    chain = prose(99, 130).split()
    texts += [" ".join(chain[i : i + 60]) for i in range(0, 70, 5)]  # each overlaps the next, the ends share nothing
    passage = prose(77, 40)
    texts += [prose(300 + i, rng.randrange(5, 30)) + " " + passage for i in range(20)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = [(i, texts[k]) for i, k in enumerate(order)] + [(3, texts[order[3]])]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, slice string").repartition(3)
    docs, found = near.find_groups(docs)
    got = sorted((r.id, r.n_shingles, r.first_id) for r in found.collect())
    assert got == plain_groups(rows)
    if block == 3:
        kept = near.keep_one(docs)
        with_words = {first for _, n, first in got if n}
        assert kept.columns == docs.columns and kept.count() == len(with_words) + sum(n == 0 for _, n, _ in got)
        assert near.keep_one(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i * 7 % 101, (i + 1) * 7 % 101) for i in range(90)] + [(200, 201), (300, 300)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    chain = {i * 7 % 101 for i in range(91)}
    assert got == {**{n: min(chain) for n in chain}, 200: 200, 201: 200}
