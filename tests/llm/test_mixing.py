from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.mixing import fill_budget, mix_sources


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(0, 40), st.integers(1, 6), min_size=1, max_size=8), st.integers(0, 900))
def test_budget_is_filled_as_far_as_sizes_allow(bag, budget):
    sizes, counts = list(bag), list(bag.values())
    take = fill_budget(sizes, counts, budget)
    assert all(0 <= t <= c for t, c in zip(take, counts))
    total = sum(s * t for s, t in zip(sizes, take))
    assert total <= budget
    if sum(counts) <= 8:
        sums = {0}
        for size, count in bag.items():
            sums = {s + size * k for s in sums for k in range(count + 1)}
        best = max(s for s in sums if s <= budget)
        assert budget - total <= budget - best + max(sizes)


def expected_targets(sizes, weights=(5, 2, 1)):
    """Share all words by weight; cut what exceeds three times a source and share it again."""
    total, most = sum(sizes.values()), {s: 3.0 * n for s, n in sizes.items()}
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, full = dict.fromkeys(sizes, 0.0), set()
    while True:
        free = [s for s in sizes if s not in full]
        rest = total - sum(most[s] for s in full)
        target = {s: most[s] if s in full else rest * weight[s] / sum(weight[f] for f in free) for s in sizes}
        above = {s for s in free if target[s] > most[s]}
        if not above:
            return target
        full |= above


def test_sources_reach_their_targets(documents):
    rows = [(i, " ".join(["w"] * (i % 13 + 1)), "en", f"s{i % 4}") for i in range(400)]
    rows += [(1000 + i, "a b c", "en", None) for i in range(5)] + [(2000, None, "en", "s0"), (2001, "", "en", "s9")]
    rows += [(3000 + i, "x " * 50, "en", "s1") for i in range(100)]
    got = mix_sources(documents(*rows)).collect()
    assert len(got) == len(rows)
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len((r[1] or "").split())
    targets = expected_targets(sizes)
    taken = Counter()
    for r in got:
        taken[r["source"]] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 3 and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]])
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= 1


def test_reruns_take_the_same_documents(documents):
    rows = [(i, "w " * (i % 5 + 1), "en", f"s{i % 3}") for i in range(100)]
    first = sorted(map(tuple, mix_sources(documents(*rows)).collect()))
    again = sorted(map(tuple, mix_sources(documents(*reversed(rows)).repartition(7)).collect()))
    assert first == again


def test_an_empty_table_gives_no_rows(documents):
    assert mix_sources(documents()).collect() == []
