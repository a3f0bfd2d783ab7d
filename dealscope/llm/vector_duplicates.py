"""Near-duplicate vectors by collision-counting projections.

Vectors are projected on many random directions and sorted along each. Around a vector, the query, each
projection has a window, and the vectors in it collide with the query there. Along a Gaussian direction,
the distance of two vectors has a normal distribution with their distance as its deviation. So the number of
collisions of a pair is binomial, and the count to ask for follows from the chance of missing a pair at
the least similarity. Pairs that reach the count are verified by their cosine.

Equal vectors are one class and are compared once. Each group of vectors that may be linked is cut into
blocks, and every two blocks meet in one task, which returns counts and a few connecting links, not pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.components import connected_components
from dealscope.llm.tables import stored
from dealscope.session import ship_package

PROJECTIONS = 32
#: Half of a window, by the distance of two unit vectors at the least similarity.
HALF_WINDOW = 1.5
#: Chance to miss a pair at the least similarity; closer pairs are missed less often.
MISS = 1e-6
BLOCK_VECTORS = 4096


def least_collisions(miss: float = MISS) -> int:
    """The highest count that a pair at the least similarity fails to reach with a chance of at most ``miss``."""
    hit = math.erf(HALF_WINDOW / math.sqrt(2))
    below, count = 0.0, 0
    while True:
        below += math.comb(PROJECTIONS, count) * hit**count * (1 - hit) ** (PROJECTIONS - count)
        if below > miss:
            return count
        count += 1


def similar_pairs(queries: np.ndarray, others: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of unit vectors, a query and another, with at least this cosine."""
    directions = np.random.default_rng(93).normal(size=(queries.shape[1], PROJECTIONS))
    ours, theirs = queries @ directions, others @ directions
    half = HALF_WINDOW * math.sqrt(2 - 2 * least_cosine)
    order = np.argsort(theirs, axis=0).T.copy()
    ends = [np.searchsorted(theirs[o, k], (ours[:, k] - half, ours[:, k] + half)) for k, o in enumerate(order)]
    asked, found = least_collisions(), ([], [])
    for i, query in enumerate(queries):
        collisions = np.zeros(len(others), dtype=np.uint8)
        for along, (low, high) in zip(order, ends):
            collisions[along[low[i] : high[i]]] += 1
        near = np.flatnonzero(collisions >= asked)
        # Summed per pair, so that a pair has one cosine in every block and order.
        near = near[(others[near] * query).sum(axis=1) >= least_cosine]
        found[0].append(np.full(len(near), i))
        found[1].append(near)
    return np.concatenate(found[0]), np.concatenate(found[1])


def _least_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes, the least one that links lead to."""
    least = np.arange(n)
    while True:
        both = np.minimum(least[a], least[b])
        now = least.copy()
        np.minimum.at(now, a, both)
        np.minimum.at(now, b, both)
        now = now[now]
        if (now == least).all():
            return least
        least = now


def _compare_blocks(least_cosine: float):
    def compare(table: pa.Table) -> pa.Table:
        ids, sizes, block = (table[c].to_numpy() for c in ("vector", "n", "block"))
        flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        vectors = flat.reshape(len(ids), -1)
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        vectors = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
        first = np.flatnonzero(block == block.min())
        second = first if table["left"][0].as_py() == table["right"][0].as_py() else np.flatnonzero(block != block.min())
        if not len(second):
            return pa.table({c: pa.array([], pa.int64()) for c in ("vector", "other", "n_links")})
        a, b = similar_pairs(vectors[first], vectors[second], least_cosine)
        a, b = first[a], second[b]
        a, b = a[a != b], b[a != b]
        links = np.bincount(a, weights=sizes[b], minlength=len(ids))
        if second is not first:
            links += np.bincount(b, weights=sizes[a], minlength=len(ids))
        linked = links > 0
        other = ids[_least_reachable(len(ids), a, b)]
        return pa.table({"vector": ids[linked], "other": other[linked], "n_links": links[linked].astype(np.int64)})

    return compare


def link_vectors(spark: SparkSession, vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least_cosine``.

    ``vectors`` has an integer ``vec_id``, ``embedding`` (array of numbers) and ``label``; other columns are ignored.
    Returns, a row per input row, ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id that links reach, its own included) and ``kept`` (whether that is its own).

    Null labels, and vectors that are null, empty, zero or hold a null or non-finite number, link with nothing,
    and vectors of different lengths never with each other. Rows that repeat each other are linked rows.
    """
    ship_package(spark)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    embedding = F.col("embedding").cast("array<double>")
    usable = F.forall(embedding, finite) & F.exists(embedding, lambda x: x != 0) & F.col("label").isNotNull()
    vector = F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", embedding))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", embedding.alias("embedding"), vector.alias("vector"))
    classes = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("n"))
    classes = stored(spark, classes, "vector-classes")
    holders = rows.join(classes.withColumnRenamed("vector", "same"), (F.col("vector") == F.col("same")) & F.col("vec_id").eqNullSafe(F.col("least")))
    group = F.xxhash64("label", F.size("embedding"))
    holders = stored(spark, holders.select("vector", "n", "embedding", group.alias("group")).dropDuplicates(["vector"]), "vectors")

    blocks = holders.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("vector"), F.col("blocks")).cast("int"), F.col("other")
    placed = holders.join(blocks, "group").select("*", own.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = placed.select("group", "vector", "n", "embedding", "block", F.least("block", other).alias("left"), F.greatest("block", other).alias("right"))
    links = placed.groupBy("group", "left", "right").applyInArrow(_compare_blocks(least_cosine), "vector long, other long, n_links long")
    links = stored(spark, links, "vector-links")

    reached = connected_components(spark, links.select("vector", "other"))
    counts = links.groupBy("vector").agg(F.sum("n_links").alias("n_links"))
    named = (
        classes.join(counts, "vector", "left").join(reached, F.col("vector") == F.col("id"), "left")
        .select("vector", "least", (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "vector").alias("component"))
    )
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = stored(spark, named.join(smallest, "component").select(F.col("vector").alias("same"), "n_links", "component_id"), "vector-components")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "vector").join(named, F.col("vector") == F.col("same"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
