"""Near-duplicate vectors by NN-descent: neighbours of neighbours are likely neighbours.

Every vector keeps a short list of its closest vectors. Lists start from runs of
vectors that fall on the same sides of random planes. The members of a list and those
that list the same vector are then compared with each other, and closer ones replace
farther ones. Every round adds runs by new planes, until vectors compared with all
others show that the lists hold enough of their links.

Pairs at or above the threshold are links and join vectors to components. A list full
of links may leave some out, so components larger than a list are searched for links
to each other without lists. Links are then counted exactly within each component:
members close to its first vector are certain to link with each other and are only
counted, all others are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.keyed import materialize
from .components import connected_components

PAIRS = "id long, other long, cosine double"


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors scaled to length one in double precision, shorter ones filled up with zeros."""
    width = max(map(len, vectors), default=0)
    rows = np.array([v if len(v) == width else np.pad(v, (0, width - len(v))) for v in vectors],
                    float).reshape(len(vectors), width)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def distinct_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector, copies): one row per distinct vector that has a direction."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        vector_col, lambda x: x != 0)
    return (rows.where(usable & F.col(id_col).isNotNull()).groupBy(F.col(vector_col).alias("vector"))
            .agg(F.min(id_col).alias("id"), F.count(F.lit(1)).alias("copies")))


def closest(pairs: DataFrame, size: int) -> DataFrame:
    """The ``size`` closest others of each vector; lists are cut before they are shuffled."""
    once = pairs.groupBy("id", "other").agg(F.max("cosine").alias("cosine"))
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("cosine"), "other"))
    return once.withColumn("place", place).where(F.col("place") <= size).drop("place")


def _top_pairs(ids: np.ndarray, cosines: np.ndarray, size: int, above: np.ndarray) -> pd.DataFrame:
    """The best ``size`` of each row of a similarity matrix that exceed the row's bound."""
    cosines[ids[:, None] == ids] = -2  # a run may hold a vector twice, at the end of one order and the start of the next
    best = np.argsort(-cosines, axis=1)[:, :size]
    found = np.take_along_axis(cosines, best, axis=1)
    row, at = np.nonzero(found > above[:, None])
    return pd.DataFrame({"id": ids[row], "other": ids[best[row, at]], "cosine": found[row, at]})


def first_lists(vectors: DataFrame, size: int, orders: int = 6, run: int = 512, seed: int = 11) -> DataFrame:
    """Lists from ``orders`` random orders in which similar vectors stand close together.

    An order sorts vectors by the sides of random planes they lie on, then by a hash;
    each run of ``run`` vectors is compared within itself, however many are alike.
    """
    def codes(vectors: pd.Series) -> pd.Series:
        rows = unit_rows(vectors)
        planes = np.random.default_rng(seed).standard_normal((rows.shape[1], orders * 24))
        sides = (rows @ planes > 0).reshape(len(rows), orders, 24)
        return pd.Series(list(sides @ (1 << np.arange(24)[::-1])))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), run):
                part = batch.iloc[at:at + run]
                rows = unit_rows(part["vector"])
                yield _top_pairs(part["id"].to_numpy(), rows @ rows.T, size, np.full(len(part), -1.0))

    placed = vectors.select("id", "vector", F.posexplode(F.pandas_udf(codes, "array<long>")("vector")).alias(
        "order", "code"))
    keys = ["order", "code", F.xxhash64("id", "order", F.lit(seed))]
    return placed.repartitionByRange(*keys).sortWithinPartitions(*keys).select("id", "vector").mapInPandas(
        compare, PAIRS)


def descend(vectors: DataFrame, lists: DataFrame, size: int) -> DataFrame:
    """One round: compare the vectors that stand on the same list or list the same vector."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A group that ends with its batch is compared in two parts; other lists hold the rest.
        for batch in batches:
            centre, ids = batch["centre"].to_numpy(), batch["id"].to_numpy()
            worst, rows = batch["worst"].to_numpy(float), unit_rows(batch["vector"])
            cuts = [0, *(np.flatnonzero(np.diff(centre)) + 1).tolist(), len(centre)]
            found = [_top_pairs(ids[a:b], rows[a:b] @ rows[a:b].T, size, worst[a:b])
                     for a, b in zip(cuts, cuts[1:]) if b - a > 1]
            if found:
                yield pd.concat(found)

    listed_by = closest(lists.select(F.col("other").alias("id"), F.col("id").alias("other"), "cosine"), size)
    around = lists.select(F.col("id").alias("centre"), F.col("other").alias("id")).union(
        listed_by.select("id", "other")).distinct()
    members = vectors.select("id", "vector").join(lists.groupBy("id").agg(
        F.when(F.count(F.lit(1)) < size, -2.0).otherwise(F.min("cosine")).alias("worst")), "id")
    grouped = around.join(members, "id").repartition("centre").sortWithinPartitions("centre")
    return closest(lists.union(grouped.mapInPandas(compare, PAIRS)), size)


def _count_in_components(members: DataFrame, threshold: float, block: int) -> DataFrame:
    """(id, links) for all members of components, counted exactly.

    ``members`` has component, id, vector and copies. Two vectors that are both
    within half the threshold's angle of a third link for certain.
    """
    half = float(np.cos(np.arccos(threshold) / 2)) + 1e-9

    def near(vector: pd.Series, first: pd.Series) -> pd.Series:
        both = unit_rows(pd.concat([vector, first]))
        return pd.Series((both[:len(vector)] * both[len(vector):]).sum(axis=1) >= half)

    first = members.where("id = component").select("component", F.col("vector").alias("first"))
    marked = materialize(members.join(first, "component").select(
        "component", "id", "vector", "copies", F.pandas_udf(near, "boolean")("vector", "first").alias("core")))
    sizes = marked.groupBy("component").agg(
        F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"),
        F.ceil(F.count_if(~F.col("core")) / block).cast("int").alias("outer_blocks"),
        F.coalesce(F.sum(F.when(F.col("core"), F.col("copies"))), F.lit(0)).alias("core_copies"))
    sized = marked.join(sizes, "component")
    own = sized.select("id", F.when(F.col("core"), F.col("core_copies")).otherwise(F.lit(0)).alias("links"))
    spread = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    place = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    some = sized.where("outer_blocks > 0")
    inner = some.select("component", "id", "vector", "copies", "core", F.lit(False).alias("outer"),
                        place("blocks").alias("i"), spread("outer_blocks").alias("j"))
    outer = some.where(~F.col("core")).select(
        "component", "id", "vector", "copies", "core", F.lit(True).alias("outer"),
        spread("blocks").alias("i"), place("outer_blocks").alias("j"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        rows, outer = unit_rows(group["vector"]), group["outer"].to_numpy()
        linked = rows[outer] @ rows[~outer].T >= threshold
        ids, copies, core = (group[c].to_numpy() for c in ("id", "copies", "core"))
        linked |= ids[outer][:, None] == ids[~outer]
        of_core = linked[:, core[~outer]].T @ copies[outer]
        return pd.DataFrame({"id": [*ids[outer], *ids[~outer & core]],
                             "links": [*(linked @ copies[~outer]), *of_core]}).astype("int64")

    compared = inner.union(outer).groupBy("component", "i", "j").applyInPandas(compare, "id long, links long")
    return own.union(compared).groupBy("id").agg((F.sum("links")).alias("links"))


def _count_in_small(members: DataFrame, threshold: float, block: int) -> DataFrame:
    """(id, links) for all members of components that are much smaller than a block; many share one."""
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        rows, component = unit_rows(group["vector"]), group["component"].to_numpy()
        linked = (rows @ rows.T >= threshold) & (component[:, None] == component)
        np.fill_diagonal(linked, True)
        return pd.DataFrame({"id": group["id"], "links": linked @ group["copies"].to_numpy()})

    blocks = members.count() // block + 1
    return members.groupBy(F.pmod(F.xxhash64("component"), F.lit(blocks))).applyInPandas(compare, "id long, links long")


def links_between(members: DataFrame, threshold: float, block: int) -> DataFrame:
    """(component, near): pairs of different components that some link joins.

    ``members`` has component, id and vector. A vector can link with a component only
    if its angle to the component's first vector is at most the threshold's angle plus
    the component's radius; the vectors that pass are compared with all its members.
    Of two components, the one of smaller radius is the one approached.
    """
    widest = float(np.arccos(threshold)) + 1e-6

    def angle(vector: pd.Series, first: pd.Series) -> pd.Series:
        both = unit_rows(pd.concat([vector, first]))
        return pd.Series(np.arccos(np.clip((both[:len(vector)] * both[len(vector):]).sum(axis=1), -1, 1)))

    first = members.where("id = component").select("component", F.col("vector").alias("first"))
    radii = materialize(members.join(first, "component").select(
        "component", F.pandas_udf(angle, "double")("vector", "first").alias("angle")).groupBy("component").agg(
        F.max("angle").alias("radius")))
    sized = materialize(members.select("component", "id", "vector").join(radii, "component"))
    firsts = sized.where("id = component")
    parts = firsts.count() // block + 1

    def approach(part: int) -> DataFrame:
        # A part of the first vectors is bounded, so it can be sent to every task.
        asked = firsts.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toPandas()
        near, radius = asked["component"].to_numpy(), asked["radius"].to_numpy(float)

        def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch) if len(asked) else 0, block):
                    some = batch.iloc[at:at + block]
                    rows = unit_rows(pd.concat([some["vector"], asked["vector"]]))
                    own, wide = some["component"].to_numpy()[:, None], some["radius"].to_numpy(float)[:, None]
                    reached = rows[:len(some)] @ rows[len(some):].T >= np.cos(np.minimum(widest + radius, np.pi))
                    row, to = np.nonzero(reached & ((radius < wide) | (radius == wide) & (near < own)) & (near != own))
                    yield some.iloc[row][["component", "id", "vector"]].assign(near=near[to])

        return sized.mapInPandas(compare, f"component long, id long, vector {kind}, near long")

    kind = members.schema["vector"].dataType.simpleString()
    guests = materialize(reduce(DataFrame.union, map(approach, range(parts))))
    blocks = lambda rows, key, name: rows.groupBy(F.col(key).alias("near")).agg(
        F.ceil(F.count(F.lit(1)) / block).cast("int").alias(name))
    sizes = blocks(guests, "near", "guest_blocks").join(blocks(members, "component", "blocks"), "near")
    spread = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    place = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    outer = guests.join(sizes, "near").select(
        "near", "component", "vector", place("guest_blocks").alias("i"), spread("blocks").alias("j"))
    inner = members.withColumn("near", F.col("component")).join(sizes, "near").select(
        "near", "component", "vector", spread("guest_blocks").alias("i"), place("blocks").alias("j"))

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        rows, guest = unit_rows(group["vector"]), (group["component"] != group["near"]).to_numpy()
        linked = (rows[guest] @ rows[~guest].T >= threshold).any(axis=1)
        return group.loc[guest, ["component", "near"]][linked].drop_duplicates()

    return outer.union(inner).groupBy("near", "i", "j").applyInPandas(meet, "component long, near long").distinct()


def recall_of(vectors: DataFrame, lists: DataFrame, threshold: float, size: int, sample: int, seed: int,
              enough: int = 200, most: int = 32) -> tuple[float, bool]:
    """Mean share of their links that vectors have on their lists, and whether enough were seen.

    Vectors drawn by a seeded hash are compared with all others, about ``sample`` at
    first, then as many again as before, until ``enough`` of them had links that fit on
    a list, all were drawn, or ``most`` samples were. Vectors with more links than a list
    holds should have a full one; they are judged apart, and the lower share counts.
    """
    total, drawn = max(1, vectors.count()), 0.0
    listed = lists.where(F.col("cosine") >= threshold).groupBy("id").agg(F.count(F.lit(1)).alias("listed"))
    place = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 30)) / (1 << 30)
    shares: dict[bool, list[float]] = {False: [], True: []}
    while drawn < 1 and drawn * total < most * sample and len(shares[False]) < enough:
        upto = min(1.0, max(2 * drawn, sample / total))
        asked = vectors.where((place >= drawn) & (place < upto)).join(listed, "id", "left").select(
            "id", "vector", F.coalesce("listed", F.lit(0)).alias("listed")).toPandas()
        drawn = upto

        def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows, ids = unit_rows(pd.concat([asked["vector"], batch["vector"]])), asked["id"].to_numpy()
                for at in range(0, len(asked), sample):
                    some = slice(at, min(at + sample, len(asked)))
                    linked = rows[some] @ rows[len(asked):].T >= threshold
                    met = (linked & (ids[some, None] != batch["id"].to_numpy())).sum(axis=1)
                    yield pd.DataFrame({"id": ids[some], "links": met})[met > 0]

        met = vectors.select("id", "vector").mapInPandas(compare, "id long, links long").groupBy("id").agg(
            F.sum("links").alias("links")).toPandas()
        for links, on_list in met.merge(asked, on="id")[["links", "listed"]].itertuples(index=False):
            shares[links >= size].append(min(1.0, on_list / min(links, size)))
    return min((float(np.mean(x)) for x in shares.values() if x), default=1.0), (
        drawn >= 1 or len(shares[False]) >= enough)


def complete_lists(vectors: DataFrame, threshold: float, size: int, rounds: int, recall: float, audited: int,
                   seed: int, run: int = 512) -> DataFrame:
    """Lists that hold the share ``recall`` of the links of vectors; raises an error if ``rounds`` do not suffice.

    Where links are too rare to be judged by a sample, new planes must in addition have
    brought hardly any link that was not on the lists.
    """
    lists, before, reached = None, 0, 0.0
    for turn in range(rounds):
        fresh = first_lists(vectors, size, run=run, seed=seed + turn)
        lists = materialize(closest(lists.union(fresh) if lists else fresh, size))
        lists = materialize(descend(vectors, lists, size))
        now, open_ends = lists.where(F.col("cosine") >= threshold).groupBy("id").agg(
            F.count(F.lit(1)).alias("n")).agg(F.sum("n"), F.sum(F.when(F.col("n") < size, F.col("n")))).first()
        added, before = (now or 0) - before, now or 0
        reached, certain = recall_of(vectors, lists, threshold, size, audited, seed + turn)
        if reached >= recall and (certain or added <= (1 - recall) / 2 * (open_ends or 0)):
            return lists
    raise RuntimeError(f"after {rounds} rounds, lists hold {reached:.3f} of the links, not {recall}")


def link_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9,
                 size: int = 10, rounds: int = 100, recall: float = 0.98, block: int = 1024,
                 audited: int = 1000, seed: int = 11) -> DataFrame:
    """(id, n_links, component) per row: other vectors at or above the cosine threshold.

    The component is the smallest id reachable over links. Vectors that are null,
    zero, or hold null or non-finite numbers link with nothing; shorter vectors
    count as filled up with zeros; equal vectors link with each other. Repeated rows
    count each; a null id has no links. Rounds go on until the audited recall is
    reached; if ``rounds`` do not suffice, an error says how far they came.
    """
    vectors = materialize(distinct_vectors(rows, id_col, vector_col))
    lists = complete_lists(vectors, threshold, size, rounds, recall, audited, seed)
    reached = connected_components(lists.where(F.col("cosine") >= threshold).select("id", "other"))
    sizes = reached.groupBy("component").agg((F.count(F.lit(1)) > size).alias("large"))
    named = materialize(vectors.join(reached.join(sizes, "component"), vectors["id"] == reached["node"]).select(
        "component", "id", "vector", "copies", "large"))
    small, large = named.where(~F.col("large")).drop("large"), named.where("large").drop("large")
    joined = connected_components(links_between(large, threshold, block)).withColumnRenamed("component", "whole")
    large = materialize(large.join(joined, large["component"] == joined["node"], "left").select(
        F.coalesce("whole", "component").alias("component"), "id", "vector", "copies"))
    counts = _count_in_small(small, threshold, block).union(_count_in_components(large, threshold, block))
    found = small.union(large).select("id", "component").join(counts, "id")
    classes = vectors.join(found, "id", "left").select(
        "vector", F.coalesce("links", "copies").alias("links"), F.coalesce("component", "id").alias("component"))
    every = rows.select(F.col(id_col).alias("id"), F.when(F.col(id_col).isNotNull(), F.col(vector_col)).alias("v"))
    return every.join(classes, every["v"] == classes["vector"], "left").select(
        "id", F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
