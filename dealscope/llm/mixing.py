"""Mixing of sources to target weights: how many words of each document a training mix takes.

Each source gets a target number of words. Whole copies of the source are taken as long as they fit.
The rest is met by a hash threshold: documents whose ticket, a hash, lies below it are taken once more.
The threshold comes from histograms of words by source and ticket bucket. Only the bucket in which a
source's budget runs out is looked at again, in finer buckets, until one document is left in it. No
step sorts documents, and a source with a third of all rows is summed on the map side like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.llm.tables import ranked, stored, word_count

TICKET_BITS = 60
STEP_BITS = 10
SALT_BITS = 24


def source_targets(
    spark: SparkSession, sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int
) -> DataFrame:
    """Per source: ``source_size`` and ``target`` words.

    Sources in code point order, null last, take the weights in turn and divide ``share`` times all
    words. A target stops at ``max_repeats`` times its source's size; what is over goes to the other
    sources by weight, until none is above its limit.
    """
    totals = stored(spark, sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    place = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    order = ranked(spark, totals, "source").select(F.col("source").alias("named"), place.alias("weight"))
    sources = stored(
        spark,
        totals.join(order, F.col("source").eqNullSafe(F.col("named"))).drop("named"),
        "source-weights",
    )
    limit = F.col("source_size") * float(max_repeats)
    words, all_weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    budget = share * (words or 0)
    rate, full = budget / all_weights if all_weights else 0.0, -1
    while True:
        is_full = F.col("weight") * rate >= limit
        n, held, open_weight = sources.agg(
            F.count_if(is_full),
            F.coalesce(F.sum(F.when(is_full, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0.0)),
        ).first()
        if n == full or not open_weight:
            break
        full, rate = n, (budget - held) / open_weight
    return sources.select("source", "source_size", F.least(limit, F.col("weight") * rate).alias("target"))


def _thresholds(spark: SparkSession, sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source: whole copies to take, and the ticket below which one more copy is taken."""
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = sources.select(
        F.col("source").alias("of"), "source_size", "target",
        copies.alias("copies"),
        (F.col("target") - copies * F.col("source_size")).alias("budget"),
        F.lit(0).cast("long").alias("below"),
        (F.col("target") > copies * F.col("source_size")).alias("open"),
    )
    state = stored(spark, state, "mix-budgets")
    for width in range(TICKET_BITS - STEP_BITS, -1, -STEP_BITS):
        if state.where("open").isEmpty():
            break
        step = 1 << width
        ahead = F.col("ticket") - F.col("below")
        bucket = F.shiftright(ahead, width)
        edge = state.where("open").select("of", "below")
        sums = (
            sizes.join(edge, F.col("source").eqNullSafe(F.col("of")))
            .where((ahead >= 0) & (ahead < (step << STEP_BITS)))
            .groupBy("of", bucket.alias("bucket"))
            .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
        )
        upto = Window.partitionBy("of").orderBy("bucket")
        sums = sums.withColumn("reached", F.sum("words").over(upto)).withColumnRenamed("of", "in")
        budget = state.where("open").select("of", "budget")
        # The first bucket that reaches the budget is where it runs out.
        found = (
            sums.join(budget, F.col("in").eqNullSafe(F.col("of")))
            .where((F.col("reached") >= F.col("budget")) & (F.col("reached") - F.col("words") < F.col("budget")))
            .select(F.col("in"), "bucket", "rows", "words", (F.col("reached") - F.col("words")).alias("taken"))
        )
        left = F.col("budget") - F.col("taken")
        # One document is left: it is taken if that comes nearer to the budget.
        last = (F.col("rows") == 1) | F.lit(width == 0)
        whole = last & (left * 2 >= F.col("words"))
        state = stored(
            spark,
            state.join(found, F.col("of").eqNullSafe(F.col("in")) & F.col("open"), "left").select(
                "of", "source_size", "target", "copies",
                F.coalesce(left, F.col("budget")).alias("budget"),
                F.when(F.col("bucket").isNull(), F.col("below"))
                .otherwise(F.col("below") + (F.col("bucket") + whole.cast("long")) * step)
                .alias("below"),
                F.coalesce(F.col("open") & ~last, F.lit(False)).alias("open"),
            ),
            "mix-budgets",
        )
    return state


def _ticket() -> Column:
    """A row's ticket, a number below 2^60 that hardly depends on anything but the row."""
    text_hash = F.xxhash64("doc_id", "source", "text").bitwiseAND((1 << (TICKET_BITS - SALT_BITS)) - 1)
    # Equal rows get different tickets by their low bits, so that a budget can end between them.
    salt = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND((1 << SALT_BITS) - 1)
    return F.shiftleft(text_hash, SALT_BITS).bitwiseOR(salt)


def _plan(
    spark: SparkSession, documents: DataFrame, weights: Sequence[float], share: float, max_repeats: int
) -> tuple[DataFrame, DataFrame]:
    """Sizes and tickets of all documents, and what decides per source how often each is taken."""
    columns = ["doc_id", "source", word_count(F.col("text")).alias("size"), _ticket().alias("ticket")]
    sizes = stored(spark, documents.select(*columns), "mix-sizes")
    sources = source_targets(spark, sizes, weights, share, max_repeats)
    return sizes, _thresholds(spark, sizes.where("size > 0"), sources)


def mix_sources(
    spark: SparkSession,
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: int = 2,
) -> DataFrame:
    """How often a training mix takes each document so that its sources reach their target sizes.

    ``documents`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (of its source, in words),
    ``repeats`` (copies taken, 0 to ``max_repeats``) and ``taken`` (words taken, repeats counted).

    Null sources are one source. A null text or one without words has size 0 and adds nothing to the mix.
    Rows that repeat each other are separate rows, of which some may be taken more often than others. An
    empty table gives an empty result. The words taken from a source miss its target by less than one
    document. Runs over the same rows take the same documents.
    """
    sizes, limits = _plan(spark, documents, weights, share, max_repeats)
    repeats = F.col("copies") + (F.col("ticket") < F.col("below")).cast("long")
    return (
        sizes.join(limits, F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "source", "size", "source_size", "target", repeats.alias("repeats"))
        .withColumn("taken", F.col("repeats") * F.col("size"))
    )


def take_mix(
    spark: SparkSession, documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2
) -> DataFrame:
    """The mix itself: each row of ``documents`` as often as ``mix_sources`` takes it, with all its columns.

    Texts meet only the few rows of their sources' limits, so they are not shuffled.
    """
    _, limits = _plan(spark, documents, weights, share, max_repeats)
    names = {name: f"its_{name}" for name in ("copies", "below", "of")}
    limits = limits.select(*[F.col(old).alias(new) for old, new in names.items()])
    repeats = F.col("its_copies") + (F.col("its_ticket") < F.col("its_below")).cast("long")
    rows = documents.withColumn("its_ticket", _ticket()).join(limits, F.col("source").eqNullSafe(F.col("its_of")))
    taken = rows.where(repeats > 0).withColumn("its_copy", F.explode(F.sequence(F.lit(1), repeats)))
    return taken.select(*documents.columns)
