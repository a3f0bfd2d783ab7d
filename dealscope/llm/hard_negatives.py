"""Hard negatives for contrastive training, found by angular triangle filtering.

For an anchor, rows of its label that score highest are positives. Hard negatives are the best rows of other
labels whose score lies in a window below a positive's. Scores are inner products of whole-number vectors.

Each row stores its angles to a few reference directions. By the triangle inequality on the sphere, the angle
between two vectors lies between the difference and the sum of their angles to a reference, which bounds their
cosine and, multiplied by both lengths, their score. Rows arrive in runs of near angles. Only where the bounds of a
run overlap the window that an anchor still looks for are its scores computed.

Anchors are cut into blocks, and the rows into slices that stream past each block. A task thus holds one block of
anchors and the best rows they have met so far, whatever the size of the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.llm.tables import stored
from dealscope.session import ship_package

REFERENCES = 12
#: Rows from which the reference directions are chosen.
REFERENCE_CANDIDATES = 512
#: Numbers in a block of anchors, slices of the rows, and rows whose bounds are taken together.
BLOCK_NUMBERS = 1 << 20
SLICES = 32
RUN_ROWS = 128
#: Longest whole-number vector: products of two, and their partial sums, are exact in double precision.
LONGEST = 1 << 26
#: An arccosine of rounded numbers can be off by this much.
ANGLE_ERROR = 1e-7


def choose_references(vectors: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Unit vectors that lie far apart, chosen one after the other from those given."""
    lengths = np.linalg.norm(vectors, axis=1)
    units = vectors[lengths > 0] / lengths[lengths > 0, None]
    if not len(units):
        return np.zeros((0, vectors.shape[1]))
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(count, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def angles_to(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of each vector to each reference direction; any for a vector of zeros, whose scores are all 0."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(vectors @ references.T / np.maximum(lengths, 1), -1, 1))


def score_bounds(
    angles: np.ndarray, lengths: np.ndarray, low: np.ndarray, high: np.ndarray, shortest: float, longest: float
) -> tuple[np.ndarray, np.ndarray]:
    """Least and highest score that each anchor can have with any row of a run.

    ``angles`` and ``lengths`` are the anchors'. The run's angles to each reference lie from ``low`` to ``high``,
    and its lengths from ``shortest`` to ``longest``. Both bounds are widened by more than rounding can move them.
    """
    nearest = np.maximum(np.maximum(angles - high, low - angles), 0).max(axis=1, initial=0) - ANGLE_ERROR
    farthest = np.minimum(angles + high, 2 * math.pi - angles - low).min(axis=1, initial=math.pi) + ANGLE_ERROR
    most, least = np.cos(np.maximum(nearest, 0)), np.cos(np.minimum(farthest, math.pi))
    slack = 1 + 1e-9 * lengths * longest
    return (
        lengths * np.where(least < 0, longest, shortest) * least - slack,
        lengths * np.where(most < 0, shortest, longest) * most + slack,
    )


class Search:
    """Anchors with windows of scores, and the best rows met so far for each window."""

    def __init__(self, anchors: dict[str, np.ndarray], windows: list[list[tuple[int, int]]], same_label: bool, keep: int) -> None:
        self.anchors, self.same_label, self.keep = anchors, same_label, keep
        self.owner = np.repeat(np.arange(len(windows)), [*map(len, windows)])
        limits = np.array([w for of in windows for w in of], dtype=np.int64).reshape(-1, 2)
        self.least, self.most = limits[:, 0].copy(), limits[:, 1]
        # Window, score and id of the rows found.
        self.best = np.zeros((3, 0), dtype=np.int64)
        #: Scores computed so far; the others were ruled out by their bounds.
        self.scored = 0

    def offer(self, rows: dict[str, np.ndarray]) -> None:
        """Let a run of rows compete in all windows that its bounds overlap."""
        of, labels = self.anchors, rows["label"]
        low, high = score_bounds(
            of["angles"], of["length"], rows["angles"].min(axis=0), rows["angles"].max(axis=0), rows["length"].min(), rows["length"].max()
        )
        if labels.min() == labels.max():
            low = np.where((of["label"] == labels[0]) == self.same_label, low, np.inf)
        open_windows = np.flatnonzero((low[self.owner] <= self.most) & (high[self.owner] >= self.least))
        if not len(open_windows):
            return
        anchors, at = np.unique(self.owner[open_windows], return_inverse=True)
        # Whole numbers throughout: exact in double precision, see LONGEST.
        scores = (of["vector"][anchors] @ rows["vector"].T).astype(np.int64)
        self.scored += scores.size
        fits = (of["label"][anchors, None] == labels) == self.same_label
        fits &= of["id"][anchors, None] != rows["id"]
        scores, fits = scores[at], fits[at]
        window, row = np.nonzero(fits & (scores >= self.least[open_windows, None]) & (scores <= self.most[open_windows, None]))
        if not len(window):
            return
        found = np.stack((open_windows[window], scores[window, row], rows["id"][row]))
        changed = np.zeros(len(self.owner), dtype=bool)
        changed[found[0]] = True
        rival = changed[self.best[0]]
        found = np.concatenate((self.best[:, rival], found), axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        place = np.arange(found.shape[1])
        starts = np.maximum.accumulate(np.where(np.diff(found[0], prepend=-1) > 0, place, 0))
        kept = found[:, place - starts < self.keep]
        # A full window asks for no less than its last row's score; equal scores may still win by their id.
        full = found[:, place - starts == self.keep - 1]
        self.least[full[0]] = full[1]
        self.best = np.concatenate((self.best[:, ~rival], kept), axis=1)


def _columns(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Numpy arrays of rows whose vectors have one length."""
    flat = lambda c: rows[c].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows.num_rows, -1)
    plain = {c: rows[c].to_numpy(zero_copy_only=False) for c in ("id", "label", "length")}
    return plain | {"vector": flat("vector"), "angles": flat("angles")}


def _best_rows(rows: DataFrame, anchors: DataFrame, same_label: bool, keep: int) -> DataFrame:
    """The best ``keep`` rows for each window of each anchor: ``anchor_id``, ``window``, ``score`` and ``id``.

    ``anchors`` are rows with ``windows``, an array of least and highest scores.
    """
    size = F.size("vector")
    count = anchors.groupBy(size.alias("size")).agg(F.ceil(F.count(F.lit(1)) * F.col("size") / BLOCK_NUMBERS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    slices = F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))
    own = anchors.join(count, size == F.col("size")).select(
        "size", block.alias("block"), slices.alias("slice"), F.lit(0).alias("turn"), "id", "label", "vector", "length", "angles", "windows"
    )
    passing = rows.join(count, size == F.col("size")).select(
        "size", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("id"), F.lit(SLICES)).cast("int").alias("slice"), F.lit(1).alias("turn"),
        "id", "label", "vector", "length", "angles", F.lit(None).cast("array<struct<least:long,most:long>>").alias("windows"),
    )
    keys = ["size", "block", "slice"]
    # In a slice, the anchors come first; then rows in runs of one label and near angles.
    near = F.array_position("angles", F.array_min("angles"))
    dealt = own.unionByName(passing).repartition(*keys).sortWithinPartitions(*keys, "turn", "label", near, F.array_min("angles"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, found = None, [], None

        def result() -> pa.RecordBatch:
            window, score, row = found.best
            first = np.searchsorted(found.owner, found.owner[window])
            columns = found.anchors["id"][found.owner[window]], window - first, score, row
            return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["anchor_id", "window", "score", "id"])

        for batch in batches:
            names = np.stack([batch[k].to_numpy(zero_copy_only=False) for k in (*keys, "turn")])
            cuts = [0, *(np.flatnonzero((np.diff(names) != 0).any(axis=0)) + 1).tolist(), batch.num_rows]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                part, (*key, turn) = batch.slice(start, stop - start), names[:, start].tolist()
                if key != current:
                    if found:
                        yield result()
                    current, waiting, found = key, [], None
                if not turn:
                    waiting.append(part)
                    continue
                if waiting:
                    together = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                    windows = [[(w["least"], w["most"]) for w in of] for of in together["windows"].to_pylist()]
                    found, waiting = Search(_columns(together), windows, same_label, keep), []
                if found:
                    for at in range(0, part.num_rows, RUN_ROWS):
                        found.offer(_columns(part.slice(at, RUN_ROWS)))
        if found:
            yield result()

    best = dealt.mapInArrow(search, "anchor_id long, window long, score long, id long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", place).where(F.col("rank") <= keep)


def _prepare(spark: SparkSession, vectors: DataFrame, scale: int) -> DataFrame:
    """Whole-number vectors with length and angles, one row per id."""
    number = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(number) > 0) & F.forall(number, finite)
    whole = F.transform(number, lambda x: F.floor(F.greatest(F.lit(-2.0 * LONGEST), F.least(F.lit(2.0 * LONGEST), x * scale))))
    rows = vectors.where(usable).select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")
    rows = stored(spark, rows.withColumn("length", length).where(F.col("length") <= LONGEST), "whole-vectors")

    # Near-equal rows are spread over all hashes, so a sample of the least ones holds other vectors too.
    sample = rows.orderBy(F.xxhash64("vector", "id")).limit(REFERENCE_CANDIDATES).select("vector").toArrow()["vector"].to_pylist()
    references = {n: choose_references(np.array([v for v in sample if len(v) == n], dtype=np.float64)) for n in {*map(len, sample)}}

    def add_angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = [None] * batch.num_rows
            sizes = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                flat = batch["vector"].take(pa.array(at)).flatten().to_numpy().astype(np.float64).reshape(len(at), -1)
                # Vectors of a length that the sample lacks have no angles, so no run of them is left out.
                for i, found in zip(at.tolist(), angles_to(flat, references.get(size, np.zeros((0, size)))).tolist()):
                    angles[i] = found
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(angles, pa.list_(pa.float64()))], [*batch.schema.names, "angles"])

    return stored(spark, rows.mapInArrow(add_angles, "id long, label long, vector array<long>, length double, angles array<double>"), "angled-vectors")


def mine_hard_negatives(
    spark: SparkSession, vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
    least_percent: int = 50, most_percent: int = 95, scale: int = 256,
) -> DataFrame:
    """The best rows of other labels whose score is within a window below that of each of an anchor's positives.

    ``vectors`` has an integer ``vec_id`` and ``label``, and ``embedding`` (array of numbers); other columns are
    ignored. ``is_anchor`` is a condition on ``vec_id``. Each component becomes floor(scale * x), and scores are
    inner products of these whole numbers. An anchor's positives are the ``positives`` other rows of its label with
    the highest scores; a positive's negatives are the ``negatives`` rows of other labels with the highest scores
    from ``least_percent`` to ``most_percent`` of the positive's. Smaller ids win ties.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; anchors without positives, and positives without negatives, have no rows.

    Rows without id or label, and vectors that are null, empty, hold a null or non-finite number or, in whole
    numbers, are longer than 2^26, take no part. Vectors of different lengths never meet. Of rows that share an
    id, the one with the least label and vector counts.
    """
    ship_package(spark)
    rows = _prepare(spark, vectors, scale)
    anchors = rows.withColumn("vec_id", F.col("id")).where(is_anchor).drop("vec_id")
    limit = 1 << 62
    everything = F.array(F.struct(F.lit(-limit).alias("least"), F.lit(limit).alias("most")))
    found = _best_rows(rows, anchors.withColumn("windows", everything), True, positives)
    found = stored(spark, found.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), "rank"), "positives")

    # Whole-number arithmetic: the least score is rounded up, the highest down.
    score = F.col("positive_score")
    least = -F.floor(-score * least_percent / F.lit(100).cast("decimal(3,0)"))
    most = F.floor(score * most_percent / F.lit(100).cast("decimal(3,0)"))
    window = F.struct("rank", least.cast("long").alias("least"), most.cast("long").alias("most"))
    windows = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(window)).alias("windows"))
    windows = windows.select("anchor_id", F.transform("windows", lambda w: F.struct(w["least"].alias("least"), w["most"].alias("most"))).alias("windows"))
    asking = anchors.join(windows, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    mined = _best_rows(rows, asking, False, negatives).select(
        "anchor_id", (F.col("window") + 1).alias("positive"), F.col("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    named = found.select("anchor_id", F.col("rank").alias("positive"), "positive_id", "positive_score")
    return mined.join(named, ["anchor_id", "positive"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
