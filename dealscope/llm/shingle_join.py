"""Join of documents on the Jaccard similarity of their word shingles, with signature trees.

1. Each text becomes its set of shingles, as 64-bit hashes. Texts with one set are one class from here on.
2. Bands of minhashes split the classes into groups: classes that may be similar share a band, and so a
   group. With 42 bands of 5, a pair at the least similarity of 0.75 shares none with a chance of 1 in
   85,000. Pairs from small bands whose minhashes agree too rarely for that similarity don't join groups.
3. Within a group, a signature tree finds the links. Its leaves are token bitmaps of the sets, its nodes
   hold the OR of those below and the range of their sizes. Two nodes are compared further only if sets
   below them can overlap enough. Pairs that remain are compared exactly, unless they are linked already.

A large group is cut into blocks. One of its sets goes into every block, which links most copies of one
text at once. Only sets that are not linked to it are then compared with the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.llm.components import connected_components
from dealscope.llm.tables import stored
from dealscope.llm.words import mixed, texts_of, word_hashes
from dealscope.session import ship_package

SHINGLE_WORDS = 5
#: Two sets are linked if 100 times their intersection is at least 75 times their union.
LEAST_PERCENT = 75
BANDS, BAND_ROWS = 42, 5
SKETCH_BYTES = 128
#: Of 128 minhashes, a similar pair agrees in fewer than this with a chance of about 1 in 10 million.
LEAST_AGREEING = 70
#: Classes in a band up to which all its pairs are looked at.
SMALL_BAND = 6
#: Sets and shingles that one block of a group holds.
BLOCK_SETS, BLOCK_SHINGLES = 400, 1_000_000
FAN_OUT = 8

_random = np.random.default_rng(75)
_FACTORS = _random.integers(0, 1 << 31, (BANDS * BAND_ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, (BANDS * BAND_ROWS, 1), dtype=np.uint32)


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; the whole word sequence if it is shorter than a shingle."""
    words, counts = word_hashes(texts)
    at = 0
    with np.errstate(over="ignore"):
        for n in counts.tolist():
            own, at = words[at : at + n], at + n
            width = min(n, SHINGLE_WORDS)
            found = np.zeros(n - width + 1 if n else 0, dtype=np.uint64)
            for i in range(width):
                found = mixed(found * np.uint64(31) + own[i : i + len(found)] + np.uint64(width))
            yield np.unique(found)


def _in_groups(texts: Iterator[bytes], size: int = 1 << 21) -> Iterator[list[bytes]]:
    """Texts in lists of about ``size`` bytes."""
    held, total = [], 0
    for text in texts:
        held.append(text)
        total += len(text)
        if total >= size:
            yield held
            held, total = [], 0
    yield held


def set_id(shingles: np.ndarray) -> int:
    """One 63-bit number for a set of shingles."""
    with np.errstate(over="ignore"):
        both = np.array([mixed(shingles).sum(dtype=np.uint64), np.bitwise_xor.reduce(shingles)], dtype=np.uint64)
        return int(mixed(both[:1] + mixed(both[1:] + np.uint64(len(shingles))))[0] >> np.uint64(1))


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the hash functions."""
    found = np.full(len(_FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for lo in range(0, len(short), 1024):
        found = np.minimum(found, (short[lo : lo + 1024] * _FACTORS + _SHIFTS).min(axis=1))
    return found


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: number of shingles, set id, band values and a sketch of minhash bytes."""
    names = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        sizes, ids, bands, sketches = [], [], [], []
        for texts in _in_groups(texts_of(batch["text"])):
            for shingles in shingle_sets(texts):
                sizes.append(len(shingles))
                ids.append(set_id(shingles) if len(shingles) else None)
                least, value = minhashes(shingles), names
                for row in least.reshape(BAND_ROWS, BANDS):
                    value = mixed(value + row)
                bands.append(value.view(np.int64))
                sketches.append((least[:SKETCH_BYTES] >> np.uint32(13)).astype(np.uint8).tobytes())
        flat = pa.array(np.concatenate(bands) if bands else np.empty(0, np.int64))
        columns = [
            batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
            pa.ListArray.from_arrays(pa.array(range(0, len(flat) + 1, BANDS), pa.int32()), flat), pa.array(sketches, pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set", "bands", "sketch"])


def _agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose sketches agree often enough for the least similarity."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, SKETCH_BYTES) for c in ("sketch_a", "sketch_b"))
        keep = pa.array((a == b).sum(axis=1) >= LEAST_AGREEING)
        yield batch.select(["a", "b"]).filter(keep)


def _possible_links(spark: SparkSession, classes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that hold all similar classes together; more may be linked than are similar."""
    bands = classes.select("set", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("set").alias("first")).where("n > 1")
    members = stored(spark, bands.join(shared, "band"), "shared-bands")
    small, large = members.where(F.col("n") <= SMALL_BAND), members.where(F.col("n") > SMALL_BAND)
    pairs = (
        small.select("band", F.col("set").alias("a")).join(small.select("band", F.col("set").alias("b")), "band")
        .where("a < b").select("a", "b").distinct()
    )
    sketch = lambda name: classes.select(F.col("set").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    likely = pairs.join(sketch("a"), "a").join(sketch("b"), "b").select("a", "b", "sketch_a", "sketch_b")
    return likely.mapInArrow(_agree, "a long, b long").union(large.select("set", "first").where("set <> first").distinct())


class SignatureTree:
    """Token bitmaps of sets, combined level by level, with the range of sizes below each node."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        sizes = np.array([len(s) for s in sets])
        bits = 1 << int(np.clip(4 * sizes.max(), 1 << 10, 1 << 16) - 1).bit_length()
        maps = np.zeros((len(sets), bits // 64), dtype=np.uint64)
        for row, shingles in zip(maps, sets):
            dense = np.zeros(bits, dtype=bool)
            dense[(shingles & np.uint64(bits - 1)).astype(np.int64)] = True
            row[:] = np.packbits(dense).view(np.uint64)
        # Tokens that share a bit with another of their set, which the bitmap can't tell apart.
        hidden = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
        self.levels = [(maps, sizes, sizes, hidden)]
        while len(maps) > FAN_OUT:
            starts = np.arange(0, len(maps), FAN_OUT)
            maps, low, high, hidden = self.levels[-1]
            maps = np.bitwise_or.reduceat(maps, starts, axis=0)
            self.levels.append((maps, np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), np.maximum.reduceat(hidden, starts)))

    def pairs(self, labels: np.ndarray) -> np.ndarray:
        """Pairs of sets with different labels that can be similar, found by walking down the tree twice at once."""
        n = len(self.levels[-1][0])
        found = np.array([(i, j) for i in range(n) for j in range(i, n)], dtype=np.int64).reshape(-1, 2)
        for depth in range(len(self.levels) - 1, -1, -1):
            maps, low, high, hidden = self.levels[depth]
            starts = np.arange(0, len(labels), FAN_OUT**depth)
            first, last = np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts)
            i, j = found.T
            found = found[(first[i] != first[j]) | (first[i] != last[i]) | (first[j] != last[j])]
            keep = np.empty(len(found), dtype=bool)
            step = max(1, (1 << 22) // maps.shape[1])
            for lo in range(0, len(found), step):
                i, j = found[lo : lo + step].T
                common = np.bitwise_count(maps[i] & maps[j]).sum(axis=1, dtype=np.int64)
                most = np.minimum(common + np.minimum(hidden[i], hidden[j]), np.minimum(high[i], high[j]))
                keep[lo : lo + step] = (100 + LEAST_PERCENT) * most >= LEAST_PERCENT * (low[i] + low[j])
            found = found[keep]
            if depth:
                below = len(self.levels[depth - 1][0])
                step = np.arange(FAN_OUT)
                left = np.repeat(found[:, 0] * FAN_OUT, FAN_OUT**2) + np.tile(np.repeat(step, FAN_OUT), len(found))
                right = np.repeat(found[:, 1] * FAN_OUT, FAN_OUT**2) + np.tile(step, FAN_OUT * len(found))
                found = np.stack((left, right), axis=1)[(left <= right) & (right < below) & (left < below)]
        return found[found[:, 0] != found[:, 1]]


def _overlaps(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of one set with each of the others."""
    tokens = np.concatenate(others)
    hits = one[np.minimum(np.searchsorted(one, tokens), len(one) - 1)] == tokens
    return np.add.reduceat(hits, np.cumsum([0, *map(len, others[:-1])]), dtype=np.int64)


def label_similar(sets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Give sets that similar pairs connect one label, the least; sets with one label count as connected already."""
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort(([s[0] for s in sets], sizes))
    sets, sizes, labels = [sets[i] for i in order], sizes[order], labels[order]

    def compare(i: int, others: np.ndarray) -> None:
        nonlocal labels
        others = others[labels[others] != labels[i]]
        if len(others):
            shared = _overlaps(sets[i], [sets[j] for j in others])
            near = others[(100 + LEAST_PERCENT) * shared >= LEAST_PERCENT * (sizes[i] + sizes[others])]
            joined = np.unique(np.append(labels[near], labels[i]))
            labels = np.where(np.isin(labels, joined), joined[0], labels)

    # Most sets of a group resemble a few of them, which saves the tree most pairs.
    everyone = np.arange(len(sets))
    for i in {0, len(sets) // 2, len(sets) - 1}:
        compare(i, everyone)
    if labels.min() != labels.max():
        pairs = SignatureTree(sets).pairs(labels)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        for rows in np.split(pairs, np.flatnonzero(np.diff(pairs[:, 0])) + 1):
            if len(rows):
                compare(int(rows[0, 0]), rows[:, 1])
    out = np.empty_like(labels)
    out[order] = labels
    return out


def _link_block(table: pa.Table) -> pa.Table:
    """Links between the sets of a block, as few as connect those that belong together."""
    ids, first = np.unique(table["set"].to_numpy(), return_index=True)
    shingles = table["shingles"].take(pa.array(first))
    labels = table["label"].to_numpy()[first]
    found = label_similar([np.frombuffer(s.as_py(), np.uint64) for s in shingles], labels)
    holder = {label: i for label, i in zip(found[::-1].tolist(), ids[::-1].tolist())}
    # Earlier labels are nodes too: whoever had one is connected with it.
    links = {(i, holder[label]) for i, label in zip(ids.tolist(), found.tolist())} | set(zip(ids.tolist(), labels.tolist()))
    links = [(a, b) for a, b in links if a != b]
    return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})


def _candidate_sets(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Shingles of one text of each class that is in a group."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s for texts in _in_groups(texts_of(batch["text"])) for s in shingle_sets(texts)]
            # An id may repeat with another text.
            right = pa.array([len(s) > 0 and set_id(s) == want for s, want in zip(found, batch["set"].to_pylist())], pa.bool_())
            sets = pa.array([s.tobytes() for s in found], pa.binary())
            columns = [batch[c] for c in ("set", "group", "blocks", "anchor")]
            yield pa.RecordBatch.from_arrays([*columns, sets], ["set", "group", "blocks", "anchor", "shingles"]).filter(right)

    texts = documents.select("doc_id", "text").join(members, F.col("doc_id") == F.col("holder"))
    return texts.select("text", "set", "group", "blocks", "anchor").mapInArrow(
        build, "set long, group long, blocks int, anchor boolean, shingles binary"
    )


def _similar_links(spark: SparkSession, documents: DataFrame, classes: DataFrame) -> DataFrame:
    """Components of similar classes: ``id`` (a set) and ``component``."""
    groups = connected_components(spark, _possible_links(spark, classes)).withColumnRenamed("component", "group")
    members = classes.join(groups, F.col("set") == F.col("id")).select("set", "holder", "n_shingles", "group")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = stored(spark, members.groupBy("group").agg(blocks.alias("blocks")), "group-blocks")
    members = members.join(sizes, "group").withColumn("anchor", F.col("set") == F.col("group"))
    sets = stored(spark, _candidate_sets(documents, members), "shingle-sets")

    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = sets.select(
        "group", "set", "shingles", F.col("set").alias("label"), F.explode(F.when(F.col("anchor"), everywhere).otherwise(F.array(own))).alias("block")
    )
    links = stored(spark, placed.groupBy("group", "block").applyInArrow(_link_block, "a long, b long"), "similar-links")
    found = connected_components(spark, links)

    # Sets of large groups that are not linked to the anchor yet are compared with all blocks.
    labelled = sets.where("blocks > 1").join(found, F.col("set") == F.col("id"), "left").withColumn("label", F.coalesce("component", "set"))
    anchors = labelled.where("anchor").select("group", F.col("label").alias("anchor_label"))
    apart = stored(
        spark, labelled.join(anchors, "group").where("label <> anchor_label").select("group", "set", "shingles", "label", "blocks"), "sets-apart"
    )
    if apart.isEmpty():
        return found
    rounds = apart.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("rounds"))
    again = apart.join(rounds, "group").select(
        "group", "set", "shingles", "label", F.pmod(F.xxhash64("set", F.lit(1)), F.col("rounds")).cast("int").alias("round"),
        F.explode(everywhere).alias("block"),
    )
    others = labelled.join(rounds, "group").select(
        "group", "set", "shingles", "label", F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)).alias("round"), own.alias("block")
    )
    more = again.unionByName(others).groupBy("group", "round", "block").applyInArrow(_link_block, "a long, b long")
    return connected_components(spark, links.union(more))


def join_similar(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Group documents by the similarity of their word shingles.

    ``documents`` has an integer ``doc_id`` and ``text``; other columns are ignored. Returns, a row per input row,
    ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``: the smallest id among the documents that
    links reach from it, itself included. Words are runs other than ASCII white space, A-Z in lower case. A set
    holds the distinct runs of five words, or the whole text if it has fewer words.

    Texts without words, and null ones, have an empty set and are linked with nothing. Rows that repeat an id are
    linked by their own text. Rows without an id are linked with nothing and have no component.
    """
    ship_package(spark)
    profiles = stored(
        spark,
        documents.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(_profiles, "doc_id long, n_shingles long, set long, bands array<long>, sketch binary"),
        "shingle-profiles",
    )
    whole = profiles.where("n_shingles > 0 and doc_id is not null")
    holders = stored(spark, whole.groupBy("set").agg(F.min("doc_id").alias("holder")), "shingle-classes")
    classes = whole.join(holders.withColumnRenamed("set", "same"), (F.col("set") == F.col("same")) & (F.col("doc_id") == F.col("holder")))
    classes = stored(spark, classes.select("set", "holder", "n_shingles", "bands", "sketch").dropDuplicates(["set"]), "shingle-classes")
    found = _similar_links(spark, documents, classes)
    reached = holders.join(found, F.col("set") == F.col("id"), "left").select("set", "holder", F.coalesce("component", "set").alias("component"))
    least = reached.groupBy("component").agg(F.min("holder").alias("component_id"))
    named = stored(spark, reached.join(least, "component").select(F.col("set").alias("same"), "component_id"), "shingle-components")
    ids = profiles.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("set")).alias("set"))
    return ids.join(named, F.col("set") == F.col("same"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_similar(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One document of each group of similar ones, that with the smallest id; all columns stay.

    Ids may be missing, or repeat with different texts: rows are told apart by id and text together. A row without an
    id stays only if its group has none with an id. Of rows that repeat each other's id and text, one stays. Texts
    without words are similar to none.
    """
    key = F.xxhash64("doc_id", "text")
    found = join_similar(spark, documents.select(key.alias("doc_id"), "text")).select("doc_id", "component_id").distinct()
    ids = documents.select(key.alias("key"), F.col("doc_id").alias("id")).distinct()
    order = F.struct(F.col("id").isNull(), F.col("id"), F.col("key"))
    kept = found.join(ids, F.col("doc_id") == F.col("key")).groupBy("component_id").agg(F.min(order).alias("first"))
    kept = kept.select(F.col("first.key").alias("kept"))
    # The columns of the documents are kept apart, as they may have any name. A second hash tells texts with one key apart.
    rows = documents.select(F.struct("*").alias("row"), key.alias("key"), F.xxhash64(F.lit(1), "doc_id", "text").alias("content"))
    copy = F.row_number().over(Window.partitionBy("key", "content").orderBy(F.lit(1)))
    first = rows.join(kept, F.col("key") == F.col("kept"), "left_semi").withColumn("copy", copy).where("copy = 1")
    return first.select("row.*")
