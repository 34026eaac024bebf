"""Closest names against comparing every pair; all names are made up."""

import random

from starloom.plans.name_matches import closest_names, suggest_products


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_closest_names_equal_those_of_comparing_every_pair(spark):
    rng = random.Random(4)
    known = sorted({"".join(rng.choices("abé", k=rng.randrange(0, 9))) for _ in range(120)} | {"steel desk lamp", "x" * 40})
    names = {"", "a", "steel dsek lamp", "stel desk lamps", "x" * 38, "x" * 43}
    for name in rng.sample(known, 60):
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "b", "é"]) + name[at + rng.randrange(2):]
        names.add(name)
    frame = lambda values: spark.createDataFrame([(v,) for v in sorted(values)], "name string")
    for edits in (0, 1, 2, 3):
        expected = set()
        for name in names:
            near = {k: distance(name, k) for k in known}
            least = min(near.values())
            expected |= {(name, k, d) for k, d in near.items() if d == least <= edits}
        assert {tuple(r) for r in closest_names(frame(names), frame(known), edits).collect()} == expected


def test_suggestions_ignore_case_and_space_and_prefer_the_highest_key(spark):
    products = spark.createDataFrame([(1, "Oak Shelf"), (2, " oak shelf"), (3, "Oak Shell"), (4, "Blue pen")],
                                     "product_key long, product_name string")
    entries = spark.createDataFrame(
        [("none", "　OAK SHELF ", 2), ("none", "　OAK SHELF ", 0), ("none", "oak shel", 1), ("none", "lamp", 4),
         ("none", None, 9), ("name", "Blue pen", 1)], "resolved_by string, given_name string, notes int")
    found = {tuple(r) for r in suggest_products(entries, products).collect()}
    assert found == {("　OAK SHELF ", 2, 2, 2, " oak shelf", 0), ("oak shel", 1, 1, 3, "Oak Shell", 1),
                     ("lamp", 1, 4, None, None, None)}
