"""Document fingerprints by consistent weighted sampling, in DataFrame functions only.

The words of a text are terms, weighed by how often they occur. A term draws, from hashes of itself, two
gamma variables (r, c) and a uniform one (b). Its weight w falls on the step t = floor(ln w / r + b), and
the term bids ln c - r (t - b + 1). The lowest bid of a slot, with its step, goes into the fingerprint. Two
texts agree in a slot with the probability of their generalised Jaccard similarity: the sum of the lower
weights by the sum of the higher ones.

A term bids in one slot only, chosen by its hash. One pass over the words thus fills all slots, and the share
of equal slots, among those that either text fills, estimates the similarity. So that no slot weighs much
more than others, a frequent word is several terms: one for its first four occurrences, one for the next
four, and so on. This changes neither the sum of the lower weights nor that of the higher ones.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.llm.tables import ranked, stored

#: Occurrences of a word up to which it is one term.
LAYER = 4
SLOT_BITS = 6
VALUE_BITS = 26


def _uniform(term: Column, draw: int) -> Column:
    """A number between 0 and 1, excluding both, that depends on the term and the number of the draw only."""
    return (F.shiftrightunsigned(F.xxhash64(term, F.lit(draw)), 12) + 0.5) / float(1 << 52)


def _bid(term: Column, weight: Column) -> Column:
    """A term's bid and what it puts into its slot, as one number that orders by the bid; null for weight 0."""
    gamma = lambda draw: -F.log(_uniform(term, draw) * _uniform(term, draw + 1))
    r, b = gamma(0), _uniform(term, 4)
    step = F.floor(F.log(weight) / r + b)
    bid = F.log(gamma(2)) - r * (step - b + 1)
    # Bids lie between -128 and 128 for any weight that a text can have.
    level = F.floor((F.greatest(F.least(bid, F.lit(127.9)), F.lit(-127.9)) + 128) * (1 << 22)).cast("long")
    value = F.shiftrightunsigned(F.xxhash64(term, step, F.lit(5)), 64 - VALUE_BITS)
    return F.when(weight > 0, F.shiftleft(level, VALUE_BITS).bitwiseOR(value))


def weighted_samples(parts: DataFrame, keys: list[str], weights: list[str]) -> DataFrame:
    """Fingerprints of texts that are given in parts, one array column for each of ``weights``.

    ``parts`` has ``keys``, ``words`` (text that ends at word borders) and ``weights``: how often the part counts
    in each text. An array holds, in order, slot and value of every filled slot. No rows are moved if
    ``parts`` is partitioned by some of its keys.
    """
    words = parts.select(*keys, *weights, F.explode(F.split("words", r"[\x20\x09-\x0D]+")).alias("word")).where("word <> ''")
    terms = words.groupBy(*keys, F.xxhash64("word").alias("term")).agg(*[F.sum(w).alias(w) for w in weights])
    layers = F.sequence(F.lit(0), F.floor((F.greatest(*weights, F.lit(1)) - 1) / LAYER).cast("int"))
    layer = lambda w: F.greatest(F.least(F.col(w) - LAYER * F.col("layer"), F.lit(LAYER)), F.lit(0))
    terms = terms.select("*", F.explode(layers).alias("layer"))
    terms = terms.select(*keys, F.xxhash64("term", "layer").alias("term"), *[layer(w).alias(w) for w in weights])
    slot = F.shiftrightunsigned(F.xxhash64("term", F.lit(6)), 64 - SLOT_BITS)
    bids = terms.select(*keys, slot.alias("slot"), *[_bid(F.col("term"), F.col(w)).alias(w) for w in weights])
    slots = bids.groupBy(*keys, "slot").agg(*[F.min(w).alias(w) for w in weights])
    value = lambda w: F.shiftleft("slot", VALUE_BITS).bitwiseOR(F.col(w).bitwiseAND((1 << VALUE_BITS) - 1))
    return slots.groupBy(*keys).agg(*[F.sort_array(F.collect_list(F.when(F.col(w).isNotNull(), value(w)))).alias(w) for w in weights])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal slots among those that either fingerprint fills; 1 if both are empty."""
    slots = lambda x: F.transform(x, lambda value: F.shiftright(value, VALUE_BITS))
    filled = F.size(a) + F.size(b) - F.size(F.array_intersect(slots(a), slots(b)))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / filled)


def as_text(fingerprint: Column) -> Column:
    """Eight hexadecimal digits for each filled slot."""
    return F.array_join(F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 8, "0")), "")


def fingerprint_edits(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Fingerprint each document and an edit of it, whose last quarter comes from the next document.

    ``documents`` has an integer ``doc_id`` and ``text``; other columns are ignored. The edit replaces the last
    ``n_chars // 4`` code points by the first ones, as many as there are, of the document with the next higher
    id; the first document follows the last. Returns, a row per input row, ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint`` (arrays), ``near_edited`` and ``near_next``.

    A null text is an empty one. Rows with the same id are followed by the same document; if its id repeats as
    well, by the text that comes first in order. After a row without an id comes an empty text.
    """
    text = F.coalesce("text", F.lit(""))
    # Rows without an id get keys of their own, spread by their text.
    no_id = -(1 << 62) - F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), no_id).alias("key"), text.alias("text"))
    # Every key is set. Said here, it makes the plans of both joins with the texts equal, so that they share a shuffle.
    rows = rows.where("key is not null")
    quarter = F.floor(F.char_length("text") / 4).cast("int")
    needs = stored(spark, rows.where(F.col("key") > -(1 << 62)).groupBy("key").agg(F.max(quarter).alias("need")), "edit-lengths")
    follows = ranked(spark, needs, "key")
    first = F.lit(needs.agg(F.min("key")).first()[0]).cast("long")
    order = stored(
        spark,
        needs.join(follows, "key").select(F.col("key").alias("taker"), "need", F.coalesce("following", first).alias("giver")),
        "edit-order",
    )
    given = (
        rows.join(order, F.col("key") == F.col("giver"))
        .select("taker", F.substring("text", F.lit(1), F.col("need")).alias("given"))
        .groupBy("taker").agg(F.min("given").alias("given"))
    )
    twin = Window.partitionBy("key").orderBy(F.xxhash64("text"))
    kept = F.substring("text", F.lit(1), F.char_length("text") - quarter)
    edits = (
        rows.join(given, F.col("key") == F.col("taker"), "left")
        .select(
            "key", "text", F.row_number().over(twin).alias("twin"), F.char_length("text").cast("long").alias("n_chars"),
            kept.alias("kept"), F.substring(F.coalesce("given", F.lit("")), F.lit(1), quarter).alias("given"),
        )
    )
    described = edits.select("key", "twin", "n_chars", F.sha2(F.concat("kept", "given"), 256).alias("edited_sha256"))
    # Text and edit share the words in front of the last space that both keep.
    cut_word = F.substring_index("kept", " ", -1)
    shared = F.char_length("kept") - F.char_length(cut_word)
    part = lambda words, own, edited: F.struct(words.alias("words"), F.lit(own).alias("own"), F.lit(edited).alias("edited"))
    parts = edits.select(
        "key", "twin",
        F.inline(F.array(
            part(F.substring("kept", F.lit(1), shared), 1, 1),
            part(F.substring(F.col("text"), shared + 1, F.char_length("text")), 1, 0),
            part(F.concat(cut_word, F.col("given")), 0, 1),
        )),
    )
    samples = weighted_samples(parts, ["key", "twin"], ["own", "edited"])
    none = F.array().cast("array<bigint>")
    found = stored(
        spark,
        described.join(samples, ["key", "twin"], "left").select(
            "key", "twin", "n_chars", "edited_sha256",
            F.coalesce("own", none).alias("fingerprint"), F.coalesce("edited", none).alias("edited_fingerprint"),
        ),
        "fingerprints",
    )
    following = found.where("twin = 1").join(order, F.col("key") == F.col("giver")).select("taker", F.col("fingerprint").alias("next"))
    return found.join(following, F.col("key") == F.col("taker"), "left").select(
        F.when(F.col("key") > -(1 << 62), F.col("key")).alias("doc_id"),
        "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.coalesce("next", none)).alias("near_next"),
    )
