"""Deal valuation over the lock-up against six benchmarks, and the stored results.

A deal's result needs only two prices: on its issue date and on its end date
(the unlock date, or ``as_of`` while still locked). So each deal looks up two
days in the consolidated prices, which needs neither a daily path per deal nor
the filled price history. Benchmark levels come from the daily panel, whose size
is fixed by the calendar.

Released results are stored append-only: a result, once stored, wins over a
recomputed one. Locked results are rebuilt on every run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope import config
from dealscope.functions import columns as C
from dealscope.operators.fill import date_spine
from dealscope.operators.numbering import number_rows
from dealscope.plans import deals as D
from dealscope.plans import market as M
from dealscope.plans import prices as P
from dealscope.plans.shared import reuse
from dealscope.session import new_store_dir
from dealscope.sources import store
from dealscope.sources.tables import NAV_COLUMNS, Tables

BENCH = config.BENCHMARK_NAMES
INDEX_NAVS = [f"{b}_nav" for b in BENCH]
RESULT_COLUMNS = ["code", "amount", "issue_date", "seq", *NAV_COLUMNS]

# A panel row is a date and six doubles; broadcast it only below this many bytes.
PANEL_BROADCAST_LIMIT = 64 << 20
PANEL_ROW_BYTES = 8 * 8


def panel_side(panel: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """The panel as a join side: broadcast when its calendar-bounded size is small."""
    if M.calendar_days(start, as_of) * PANEL_ROW_BYTES <= PANEL_BROADCAST_LIMIT:
        return F.broadcast(panel)
    return panel


def with_status(deals: DataFrame, as_of: dt.date) -> DataFrame:
    """Status at as_of (released when unlock_date <= as_of) and the end of the valued window."""
    return deals.withColumn(
        "status", F.when(F.col("unlock_date") <= F.lit(as_of), F.lit(config.RELEASED)).otherwise(F.lit(config.LOCKED))
    ).withColumn("end_date", F.least(F.col("unlock_date"), F.lit(as_of)))


def value_deals(
    deals: DataFrame,
    daily: DataFrame,
    panel: DataFrame,
    start: dt.date = config.CALENDAR_START,
    as_of: dt.date = config.AS_OF,
) -> DataFrame:
    """Deals with status, end_date, issue-day levels, both NAVs and six benchmark NAVs.

    nav = price(end) / price(issue) / price_ratio on backward-adjusted closes,
    nav_fwd the same on forward-adjusted closes; each price is the last known
    on or before the date. NULL whenever a part is missing.
    """
    d = with_status(deals, as_of)
    probes = d.select("code", F.col("issue_date").alias("d")).unionByName(d.select("code", F.col("end_date").alias("d")))
    px = P.prices_asof(daily, probes, "code", "d").select("code", "probe_date", "close_fwd", "close_bwd")
    p0 = px.select("code", F.col("probe_date").alias("issue_date"), F.col("close_bwd").alias("__b0"), F.col("close_fwd").alias("__f0"))
    p1 = px.select("code", F.col("probe_date").alias("end_date"), F.col("close_bwd").alias("__b1"), F.col("close_fwd").alias("__f1"))
    v = d.join(p0, ["code", "issue_date"], "left").join(p1, ["code", "end_date"], "left")

    side = panel_side(panel, start, as_of)
    lv0 = side.select(F.col("date").alias("issue_date"), *[F.col(b).alias(b) for b in BENCH])
    lv1 = side.select(F.col("date").alias("end_date"), *[F.col(b).alias(f"__{b}_end") for b in BENCH])
    v = v.join(lv0, "issue_date", "left").join(lv1, "end_date", "left")
    navs = [
        C.safe_ratio(C.safe_ratio("__b1", "__b0"), "price_ratio").alias("nav"),
        C.safe_ratio(C.safe_ratio("__f1", "__f0"), "price_ratio").alias("nav_fwd"),
        *[C.safe_ratio(f"__{b}_end", b).alias(f"{b}_nav") for b in BENCH],
    ]
    return v.select(*deals.columns, "status", "end_date", *BENCH, *navs)


def valuation(tables: Tables, start: dt.date = config.CALENDAR_START, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Every valued deal with status, issue-day levels and returns, materialized once per session."""
    return reuse(
        tables.spark, ("valuation", tables.base_dir, tables.known_by, start, as_of),
        lambda: value_deals(
            D.valued_deals(tables), P.daily_prices(tables), M.panel_of(tables, start, as_of), start, as_of,
        ),
    )


def deal_returns(spark: SparkSession, base_dir: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Each one- and three-year deal valued over its lock-up, or up to as_of while locked."""
    v = valuation(Tables(spark, base_dir), as_of=as_of)
    return v.select("code", "amount", "issue_date", "status", "end_date", *NAV_COLUMNS)


def asof_issue_levels(spark: SparkSession, base_dir: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Every one- and three-year deal with its board and the six benchmark levels on its issue date."""
    tables = Tables(spark, base_dir)
    side = panel_side(M.panel_of(tables, config.CALENDAR_START, as_of), config.CALENDAR_START, as_of)
    side = side.withColumnRenamed("date", "issue_date")
    d = D.valued_deals(tables)
    return d.join(side, "issue_date", "left").select("code", "amount", "issue_date", C.board("code").alias("board"), *BENCH)


# ---------------------------------------------------------------- stored results


def best_stored_results(released: DataFrame) -> DataFrame:
    """One stored result per deal key (NULLs matching): the smallest seq among those with a nav."""
    r = released.where(F.col("nav").isNotNull())
    vals = F.struct(*[F.col(c) for c in ["seq", *NAV_COLUMNS]])
    g = r.groupBy(*D.DEAL_KEY).agg(F.min_by(vals, F.col("seq")).alias("__r"))
    return g.select(*D.DEAL_KEY, *[F.col(f"__r.{c}").alias(c) for c in ["seq", *NAV_COLUMNS]])


def prefer_stored(valued: DataFrame, released: DataFrame) -> DataFrame:
    """Valued deals whose results come from the stored row of equal key when there is one."""
    best = best_stored_results(released).withColumn("__found", F.lit(True)).alias("s")
    v = valued.alias("v")
    j = v.join(best, store.null_safe_key(v, best, D.DEAL_KEY), "left")
    found = F.col("s.__found").isNotNull()
    return j.select(
        *[F.col(f"v.{c}").alias(c) for c in valued.columns if c not in NAV_COLUMNS],
        *[F.when(found, F.col(f"s.{c}")).otherwise(F.col(f"v.{c}")).alias(c) for c in NAV_COLUMNS],
    )


def pending_from(valued: DataFrame, released: DataFrame) -> DataFrame:
    """Released valued deals with no stored result holding a nav."""
    done = released.where(F.col("nav").isNotNull()).select(*D.DEAL_KEY).distinct()
    r = valued.where(F.col("status") == config.RELEASED)
    return r.join(done, store.null_safe_key(r, done, D.DEAL_KEY), "left_anti")


def pending_deals(spark: SparkSession, base_dir: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Released deals that still need valuing: no stored result, or one without nav."""
    tables = Tables(spark, base_dir)
    v = with_status(D.valued_deals(tables), as_of)
    return pending_from(v, tables.released_returns).select("code", "amount", "issue_date", "unlock_date")


def locked_results(valued: DataFrame) -> DataFrame:
    """Locked deals numbered from 0 by issue_date, code, amount, NULLs last."""
    lk = valued.where(F.col("status") == config.LOCKED)
    return number_rows(lk, ["issue_date", "code", "amount"], name="seq")


def locked_returns(spark: SparkSession, base_dir: str, as_of: dt.date = config.AS_OF, store_dir: str | None = None) -> DataFrame:
    """Rebuild the stored table of deals still locked at as_of, valued up to as_of; return it."""
    v = valuation(Tables(spark, base_dir), as_of=as_of)
    out = locked_results(v).select(*RESULT_COLUMNS, "status")
    store_dir = store_dir or new_store_dir(spark, "locked")
    stored = store.overwrite_table(out, store.join_path(store_dir, "returns_locked"))
    return stored.select(*RESULT_COLUMNS)


def all_results(released: DataFrame, locked: DataFrame) -> DataFrame:
    """Stored released results and locked results in one table, each with its status."""
    cols = ["code", "amount", "issue_date", "status", "seq", *NAV_COLUMNS]
    r = released.withColumn("status", F.lit(config.RELEASED)).select(*cols)
    return r.unionByName(locked.withColumn("status", F.lit(config.LOCKED)).select(*cols))


def all_returns(spark: SparkSession, base_dir: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """All deal results: every stored released row and every freshly valued locked deal."""
    tables = Tables(spark, base_dir)
    lk = locked_results(valuation(tables, as_of=as_of))
    return all_results(tables.released_returns, lk)


# ---------------------------------------------------------------- refresh


def refresh_store(
    spark: SparkSession,
    tables: Tables,
    store_dir: str,
    as_of: dt.date = config.AS_OF,
    start: dt.date = config.CALENDAR_START,
) -> DataFrame:
    """One incremental refresh of the stored results in ``store_dir``; returns the appended rows.

    1. Newly released deals with a nav are appended to the released table,
       numbered after its largest seq. Stored rows never change.
    2. The locked table is overwritten: locked deals, plus released deals whose
       nav is still unknown, with their true status.
    3. The mart is rebuilt from the stored results.

    The released table is created from the input table on first use. Appending
    first makes a re-run after a crash repair every output.
    """
    from dealscope.plans.mart import build_mart

    released_path = store.join_path(store_dir, "released_returns")
    released = store.seed_table(spark, tables.released_returns.select(*RESULT_COLUMNS), released_path)
    valued = valuation(tables, start, as_of).checkpoint(eager=True)

    pending = pending_from(valued, released)
    ready = pending.where(F.col("nav").isNotNull())
    last_seq = released.agg(F.max("seq")).first()[0]
    next_seq = 0 if last_seq is None else last_seq + 1
    numbered = number_rows(ready, ["issue_date", "code", "amount"], start=next_seq, name="seq")
    new_rows = numbered.select(*RESULT_COLUMNS).checkpoint(eager=True)
    new_rows.write.mode("append").parquet(released_path)

    unvalued = pending.where(F.col("nav").isNull())
    lk = locked_results(valued)
    n_locked = valued.where(F.col("status") == config.LOCKED).count()
    extra = number_rows(unvalued, ["issue_date", "code", "amount"], start=n_locked, name="seq")
    locked_table = lk.select(*RESULT_COLUMNS, "status").unionByName(extra.select(*RESULT_COLUMNS, "status"))
    store.overwrite_table(locked_table, store.join_path(store_dir, "returns_locked"))

    stored_released = spark.read.parquet(released_path)
    store.overwrite_table(build_mart(tables, valued, stored_released), store.join_path(store_dir, "deal_mart"))
    return new_rows


def refresh_returns(spark: SparkSession, base_dir: str, as_of: dt.date = config.AS_OF, store_dir: str | None = None) -> DataFrame:
    """Incremental refresh of stored results; returns the rows appended to the released table."""
    store_dir = store_dir or new_store_dir(spark, "refresh")
    return refresh_store(spark, Tables(spark, base_dir), store_dir, as_of)


def refresh_in_turn(spark: SparkSession, base_dir: str, store_dir: str, runs: Sequence[tuple[dt.date, dt.datetime | None]]) -> DataFrame:
    """Refresh the stored results once per run, and return the released table with the run that appended each row.

    A run has a valuation date and the time by which its vendor prices had been fetched (None: all).
    Rows that were there before the first run have ``run`` 0.
    """
    released_path = store.join_path(store_dir, "released_returns")
    released = store.seed_table(spark, Tables(spark, base_dir).released_returns.select(*RESULT_COLUMNS), released_path)
    last_seqs = [released.agg(F.max("seq")).first()[0]]
    for as_of, known_by in runs:
        refresh_store(spark, Tables(spark, base_dir, known_by), store_dir, as_of)
        last_seqs.append(spark.read.parquet(released_path).agg(F.max("seq")).first()[0])
    # Each run numbers its rows after all that were stored before it.
    earlier = [F.when(F.col("seq") > last, 1).otherwise(0) if last is not None else F.lit(1) for last in last_seqs[:-1]]
    return spark.read.parquet(released_path).select(sum(earlier, F.lit(0)).cast("int").alias("run"), *RESULT_COLUMNS)


def refresh_returns_twice(
    spark: SparkSession, base_dir: str, earlier: dt.date = dt.date(2016, 6, 30), as_of: dt.date = config.AS_OF, store_dir: str | None = None
) -> DataFrame:
    """Refresh the stored results as on an earlier date, then again with a later date and the prices that came since.

    Shows that the second run keeps what the first one stored, and adds deals that unlocked in between
    or that only the new prices can value.
    """
    known_by = dt.datetime.combine(earlier + dt.timedelta(days=1), dt.time())
    return refresh_in_turn(spark, base_dir, store_dir or new_store_dir(spark, "refresh"), [(earlier, known_by), (as_of, None)])


# ---------------------------------------------------------------- audits


def stored_result_drift(spark: SparkSession, base_dir: str, as_of: dt.date = config.AS_OF, rel_tol: float = 1e-6) -> DataFrame:
    """Stored released results whose nav differs from a fresh valuation, or that match no deal."""
    tables = Tables(spark, base_dir)
    fresh = valuation(tables, as_of=as_of).select(*D.DEAL_KEY, F.col("nav").alias("recomputed_nav"))
    fresh = fresh.groupBy(*D.DEAL_KEY).agg(F.first("recomputed_nav", ignorenulls=True).alias("recomputed_nav"), F.lit(True).alias("matched"))
    s = tables.released_returns.alias("s")
    f = fresh.alias("f")
    j = s.join(f, store.null_safe_key(s, f, D.DEAL_KEY), "left").select(
        F.col("s.code").alias("code"), F.col("s.amount").alias("amount"), F.col("s.issue_date").alias("issue_date"),
        F.col("s.seq").alias("seq"), F.col("s.nav").alias("stored_nav"), F.col("f.recomputed_nav").alias("recomputed_nav"),
        F.coalesce(F.col("f.matched"), F.lit(False)).alias("matched"),
    )
    a, b = F.col("stored_nav"), F.col("recomputed_nav")
    differs = (F.abs(a - b) > F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b)))
    one_null = a.isNull() != b.isNull()
    return j.where(~F.col("matched") | one_null | F.coalesce(differs, F.lit(False)))


def unvalued_deals(spark: SparkSession, base_dir: str, as_of: dt.date = config.AS_OF, store_dir: str | None = None) -> DataFrame:
    """Valued deals without nav and the first reason that applies; written for review."""
    tables = Tables(spark, base_dir)
    v = valuation(tables, as_of=as_of).where(F.col("nav").isNull())
    first_obs = P.daily_prices(tables).where("observed").groupBy("code").agg(F.min("trade_date").alias("__first"))
    j = v.join(first_obs, "code", "left")
    reason = (
        F.when(F.col("price_ratio").isNull(), F.lit("no_ratio"))
        .when(F.col("__first").isNull(), F.lit("no_prices"))
        .when(F.col("__first") > F.col("issue_date"), F.lit("no_start_price"))
        .otherwise(F.lit("no_end_price"))
    )
    out = j.select("code", "amount", "issue_date", "status", reason.alias("reason"))
    store_dir = store_dir or new_store_dir(spark, "unvalued")
    return store.overwrite_table(out, store.join_path(store_dir, "unvalued_deals"))


def price_coverage_check(spark: SparkSession, base_dir: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Per valued deal: calendar days in its window and how many have any vendor row for the code."""
    tables = Tables(spark, base_dir)
    d = with_status(D.valued_deals(tables), as_of).withColumn("__deal", F.monotonically_increasing_id())
    days = d.select(
        "__deal", "code", "amount", "issue_date",
        date_spine(F.col("issue_date"), F.col("end_date"), "trade_date", outer=True),
    )
    present = P.daily_prices(tables).select("code", "trade_date").withColumn("__hit", F.lit(1))
    g = days.join(present, ["code", "trade_date"], "left").groupBy("__deal", "code", "amount", "issue_date").agg(
        F.count("trade_date").cast("int").alias("window_days"),
        F.count("__hit").cast("int").alias("covered_days"),
    )
    return g.select(
        "code", "amount", "issue_date", "window_days", "covered_days",
        (F.col("window_days") == F.col("covered_days")).alias("complete"),
    )


# ---------------------------------------------------------------- daily paths


def with_deal_ids(deals: DataFrame) -> DataFrame:
    """Number deals straight from their stored table, before any join, so that a retried task gives them the same ids."""
    return deals if "__deal" in deals.columns else deals.withColumn("__deal", F.monotonically_increasing_id())


def expand_paths(deals: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per deal and calendar day from issue_date to end_date inclusive."""
    d = with_status(with_deal_ids(deals), as_of)
    return d.select("*", date_spine(F.col("issue_date"), F.col("end_date"), "date"))


def holding_window(spark: SparkSession, base_dir: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Each valued deal matched with its ticker's last known backward-adjusted close on every day held."""
    tables = Tables(spark, base_dir)
    days = expand_paths(D.valued_deals(tables).join(P.last_trade_days(tables), "code", "left"), as_of)
    # After a ticker's last trade day, its last prices hold.
    days = days.withColumn("trade_date", F.least("date", "last_day"))
    px = P.price_history(tables).select("code", "trade_date", "close_bwd")
    return days.join(px, ["code", "trade_date"], "left").select("code", "amount", "issue_date", "date", "close_bwd")


def paths_of(
    tables: Tables, deals: DataFrame, as_of: dt.date = config.AS_OF, start: dt.date = config.CALENDAR_START,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Daily value paths of the given deals with consolidated closes and benchmark levels.

    The issue-day base prices are looked up once per deal, before the daily
    expansion, so the expanded rows (deals x days held) are shuffled only once,
    for the join with the daily prices. ``keep`` names deal columns carried
    onto every day.
    """
    hist = P.price_history(tables).select("code", F.col("trade_date").alias("date"), *P.PRICE_COLUMNS)
    deals = with_deal_ids(deals)
    base = P.prices_on(P.price_history(tables), deals.select("code", F.col("issue_date").alias("trade_date")))
    base = base.select("code", F.col("trade_date").alias("issue_date"), F.col("close_bwd").alias("__b0"), F.col("close_fwd").alias("__f0"))
    days = expand_paths(deals.join(base, ["code", "issue_date"], "left"), as_of)
    j = days.join(hist, ["code", "date"], "left")
    j = j.join(panel_side(M.panel_of(tables, start, as_of), start, as_of), "date", "left")
    return j.select(
        "__deal", "code", "amount", "issue_date", "date", "status", *P.PRICE_COLUMNS, "issue_price",
        C.safe_ratio(C.safe_ratio("close_bwd", "__b0"), "price_ratio").alias("nav"),
        C.safe_ratio(C.safe_ratio("close_fwd", "__f0"), "price_ratio").alias("nav_fwd"),
        *BENCH, *keep,
    )


#: Columns of a deal's own path file.
FILE_COLUMNS = ["date", *P.PRICE_COLUMNS, "issue_price", "nav", "nav_fwd", *BENCH]
PATH_COLUMNS = ["code", "amount", "issue_date", "date", "status", *P.PRICE_COLUMNS, "issue_price", "nav", "nav_fwd", *BENCH]


def numbered_deals(deals: DataFrame, as_of: dt.date) -> DataFrame:
    """Deals issued by ``as_of`` with a number of their own within their status, in column ``file`` with the code."""
    issued = with_status(deals, as_of).where(F.col("issue_date") <= F.lit(as_of))
    order = ["issue_date", "code", "amount", "unlock_date", "price_ratio"]
    numbered = number_rows(issued.select(*deals.columns, "status"), order, partition=["status"], name="seq")
    code = F.regexp_replace("code", "[^A-Za-z0-9._-]", "_")
    return numbered.select(*deals.columns, F.concat_ws("-", "seq", code).alias("file"))


def deal_paths(spark: SparkSession, base_dir: str, as_of: dt.date = config.AS_OF, out_dir: str | None = None) -> DataFrame:
    """Daily value path of every valued deal, also written as one CSV file per deal by status."""
    tables = Tables(spark, base_dir)
    root = new_store_dir(spark, "paths")
    deals = store.overwrite_table(numbered_deals(D.valued_deals(tables), as_of), store.join_path(root, "deals"))
    # Stored once: the per-deal files and the returned rows come from the same paths.
    paths = paths_of(tables, deals, as_of, keep=("file",)).select(*PATH_COLUMNS, "file")
    paths = store.overwrite_table(paths, store.join_path(root, "days"))
    store.write_csv_files(paths.select("status", "file", *FILE_COLUMNS), out_dir or store.join_path(root, "deal_paths"), "status", "file", "date")
    return paths.drop("file")


def deal_paths_csv_layout(spark: SparkSession, base_dir: str, as_of: dt.date = config.AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write the daily path files of all valued deals, and list them as they are found in the output folder.

    Files are named ``<status>/<number>-<code>.csv``. Each row has a file's path, header line, number of days,
    first and last day and last nav, read from the file.
    """
    out_dir = out_dir or store.join_path(new_store_dir(spark, "paths"), "deal_paths")
    deal_paths(spark, base_dir, as_of, out_dir)
    files = spark.read.schema("value string").text(out_dir, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv")
    lines = F.split(F.rtrim("value", F.lit("\n")), "\n")
    first, last = (F.split(F.element_at("lines", i), ",") for i in (2, -1))
    return files.select(F.substring_index("_metadata.file_path", "/", -2).alias("path"), lines.alias("lines")).select(
        "path",
        F.col("lines")[0].alias("header"),
        (F.size("lines") - 1).cast("long").alias("n_days"),
        first[0].cast("date").alias("first_date"),
        last[0].cast("date").alias("last_date"),
        F.nullif(last[FILE_COLUMNS.index("nav")], F.lit("")).cast("double").alias("last_nav"),
    )


def excess_paths_of(tables: Tables, deals: DataFrame, as_of: dt.date = config.AS_OF, start: dt.date = config.CALENDAR_START) -> DataFrame:
    """Per deal and day held: nav, the growth of the deal's own board index since issue, and their difference.

    The board's index (Shanghai main: sse, SME: sme, ChiNext: chinext,
    Shenzhen main: szse; none for other prefixes) is read on every day from the
    panel and divided by its level on the issue date, which is looked up once
    per deal before the daily expansion.
    """
    side = panel_side(M.panel_of(tables, start, as_of), start, as_of)
    issue_levels = side.select(F.col("date").alias("issue_date"), *[F.col(b).alias(f"__{b}0") for b in BENCH])
    d = with_deal_ids(deals).withColumn("board", C.board("code")).join(issue_levels, "issue_date", "left")
    paths = paths_of(tables, d, as_of, start, keep=("board", *[f"__{b}0" for b in BENCH]))
    level = None
    base = None
    for board_name, b in C.BOARD_BENCHMARK.items():
        hit = F.col("board") == F.lit(board_name)
        level = (F.when(hit, F.col(b)) if level is None else level.when(hit, F.col(b)))
        base = (F.when(hit, F.col(f"__{b}0")) if base is None else base.when(hit, F.col(f"__{b}0")))
    growth = C.safe_ratio(level, base)
    return paths.select(
        "code", "amount", "issue_date", "date", "status", "board", "nav",
        growth.alias("bench_growth"), (F.col("nav") - growth).alias("excess"),
    )


def deal_excess_paths(spark: SparkSession, base_dir: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Each valued deal's daily excess over its own board's benchmark from issue to end date."""
    tables = Tables(spark, base_dir)
    return excess_paths_of(tables, D.valued_deals(tables), as_of)


def drawdown_of(paths: DataFrame) -> DataFrame:
    """Per deal: largest fall of nav from its running peak, and the path's lowest and highest nav.

    Paths are at most a lock-up long (about 1,100 days), so a window per deal is bounded.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("__deal").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max("nav").over(w)
    dd = paths.withColumn("__dd", F.when(F.col("nav").isNotNull(), F.lit(1.0) - F.col("nav") / peak))
    g = dd.groupBy("__deal", "code", "amount", "issue_date").agg(
        F.max("__dd").alias("max_drawdown"), F.min("nav").alias("min_nav"), F.max("nav").alias("max_nav")
    )
    # A path that never falls has drawdown 0; a path without any nav has none.
    dd = F.when(F.col("max_drawdown").isNotNull(), F.greatest(F.col("max_drawdown"), F.lit(0.0)))
    return g.select("code", "amount", "issue_date", dd.alias("max_drawdown"), "min_nav", "max_nav")


def deal_drawdown(spark: SparkSession, base_dir: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Worst peak-to-trough fall of each valued deal's daily value path."""
    tables = Tables(spark, base_dir)
    return drawdown_of(paths_of(tables, D.valued_deals(tables), as_of))


def cohort_nav_by_day(paths: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Per calendar day: deals held, deals with a nav, and their equal-weighted mean nav.

    A plain grouped aggregate: partial counts and sums are combined map-side,
    so a busy day costs one small row per task in the shuffle.
    """
    days = paths.where(F.col("date").between(F.lit(start), F.lit(as_of)))
    return days.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_held"),
        F.count("nav").alias("n_valued"),
        F.avg("nav").alias("avg_nav"),
    )


def cohort_daily_nav(
    spark: SparkSession, base_dir: str, term: int = config.DEFAULT_TERM,
    pay_method: str = config.DEFAULT_PAY_METHOD, as_of: dt.date = config.AS_OF,
    start: dt.date = config.CALENDAR_START,
) -> DataFrame:
    """Equal-weighted daily value of one cohort's deals held on each calendar day."""
    tables = Tables(spark, base_dir)
    deals = D.valued_deals(tables).where((F.col("term") == term) & (F.col("pay_method") == pay_method))
    return cohort_nav_by_day(paths_of(tables, deals, as_of, start), start, as_of)


# ---------------------------------------------------------------- the results as SQL
#
# A DuckDB statement over the input tables, registered as views under their
# names, that states what ``deal_returns`` returns; tests compare the job with it.

VALUED_CTE = f"""
{D.DEALS_CTE}, {P.DAILY_PRICES_CTE}, {M.PANEL_CTE},
valued AS (
    SELECT *, CASE WHEN unlock_date <= DATE '2016-10-31' THEN 'released' ELSE 'locked' END AS status,
           least(unlock_date, DATE '2016-10-31') AS end_date
    FROM deals WHERE term IN (1, 3)
),
bwd AS (SELECT code, trade_date, close_bwd FROM daily_prices WHERE close_bwd IS NOT NULL),
fwd AS (SELECT code, trade_date, close_fwd FROM daily_prices WHERE close_fwd IS NOT NULL),
v0 AS (
    SELECT v.*, b.close_bwd AS b0 FROM valued v ASOF LEFT JOIN bwd b ON v.code = b.code AND v.issue_date >= b.trade_date
),
v1 AS (
    SELECT v.*, b.close_bwd AS b1 FROM v0 v ASOF LEFT JOIN bwd b ON v.code = b.code AND v.end_date >= b.trade_date
),
v2 AS (
    SELECT v.*, f.close_fwd AS f0 FROM v1 v ASOF LEFT JOIN fwd f ON v.code = f.code AND v.issue_date >= f.trade_date
),
v3 AS (
    SELECT v.*, f.close_fwd AS f1 FROM v2 v ASOF LEFT JOIN fwd f ON v.code = f.code AND v.end_date >= f.trade_date
),
deal_values AS (
    SELECT v.*, p0.sse, p0.szse, p0.chinext, p0.sme, p0.csi300, p0.csi500,
           v.b1 / nullif(v.b0, 0) / nullif(v.price_ratio, 0) AS nav,
           v.f1 / nullif(v.f0, 0) / nullif(v.price_ratio, 0) AS nav_fwd,
           p1.sse / nullif(p0.sse, 0) AS sse_nav, p1.szse / nullif(p0.szse, 0) AS szse_nav,
           p1.chinext / nullif(p0.chinext, 0) AS chinext_nav, p1.sme / nullif(p0.sme, 0) AS sme_nav,
           p1.csi300 / nullif(p0.csi300, 0) AS csi300_nav, p1.csi500 / nullif(p0.csi500, 0) AS csi500_nav
    FROM v3 v LEFT JOIN panel p0 ON p0.date = v.issue_date LEFT JOIN panel p1 ON p1.date = v.end_date
)
"""

DEAL_RETURNS_SQL = f"""
WITH {VALUED_CTE}
SELECT code, amount, issue_date, status, end_date, nav, nav_fwd,
       sse_nav, szse_nav, chinext_nav, sme_nav, csi300_nav, csi500_nav
FROM deal_values
"""

PENDING_DEALS_SQL = f"""
WITH {D.DEALS_CTE},
released AS (
    SELECT * FROM deals WHERE term IN (1, 3) AND unlock_date <= DATE '2016-10-31'
)
SELECT r.code, r.amount, r.issue_date, r.unlock_date FROM released r
WHERE NOT EXISTS (
    SELECT 1 FROM released_returns s
    WHERE s.nav IS NOT NULL AND s.code IS NOT DISTINCT FROM r.code
      AND s.amount IS NOT DISTINCT FROM r.amount AND s.issue_date IS NOT DISTINCT FROM r.issue_date
)
"""

LOCKED_CTE = f"""
{VALUED_CTE},
locked AS (
    SELECT code, amount, issue_date,
           row_number() OVER (ORDER BY issue_date NULLS LAST, code NULLS LAST, amount NULLS LAST) - 1 AS seq,
           nav, nav_fwd, sse_nav, szse_nav, chinext_nav, sme_nav, csi300_nav, csi500_nav
    FROM deal_values WHERE status = 'locked'
)
"""

LOCKED_RETURNS_SQL = f"WITH {LOCKED_CTE} SELECT * FROM locked"

ALL_RETURNS_SQL = f"""
WITH {LOCKED_CTE}
SELECT code, amount, issue_date, 'released' AS status, seq,
       nav, nav_fwd, sse_nav, szse_nav, chinext_nav, sme_nav, csi300_nav, csi500_nav
FROM released_returns
UNION ALL
SELECT code, amount, issue_date, 'locked' AS status, seq,
       nav, nav_fwd, sse_nav, szse_nav, chinext_nav, sme_nav, csi300_nav, csi500_nav
FROM locked
"""

ASOF_ISSUE_LEVELS_SQL = f"""
WITH {VALUED_CTE}
SELECT code, amount, issue_date, {D.BOARD_SQL} AS board, sse, szse, chinext, sme, csi300, csi500
FROM deal_values
"""

PATHS_CTE = f"""
{VALUED_CTE}, {P.HISTORY_EXT_CTE},
deal_rows AS (SELECT row_number() OVER () AS deal_id, * FROM deal_values),
path_days AS (
    SELECT deal_id, code, amount, issue_date, status, issue_price, price_ratio, term, pay_method,
           CAST(unnest(generate_series(issue_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date
    FROM deal_rows
),
paths AS (
    SELECT d.deal_id, d.term, d.pay_method, d.code, d.amount, d.issue_date, d.date, d.status,
           h.close, h.close_fwd, h.close_bwd, d.issue_price,
           h.close_bwd / nullif(h0.close_bwd, 0) / nullif(d.price_ratio, 0) AS nav,
           h.close_fwd / nullif(h0.close_fwd, 0) / nullif(d.price_ratio, 0) AS nav_fwd,
           p.sse, p.szse, p.chinext, p.sme, p.csi300, p.csi500
    FROM path_days d
    LEFT JOIN history h ON h.code = d.code AND h.trade_date = d.date
    LEFT JOIN history h0 ON h0.code = d.code AND h0.trade_date = d.issue_date
    LEFT JOIN panel p ON p.date = d.date
)
"""

DEAL_PATHS_SQL = f"""
WITH {PATHS_CTE}
SELECT code, amount, issue_date, date, status, close, close_fwd, close_bwd, issue_price, nav, nav_fwd,
       sse, szse, chinext, sme, csi300, csi500
FROM paths
"""

DEAL_DRAWDOWN_SQL = f"""
WITH {PATHS_CTE},
falls AS (
    SELECT deal_id, code, amount, issue_date, nav,
           CASE WHEN nav IS NOT NULL THEN 1 - nav / max(nav) OVER (
               PARTITION BY deal_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS fall
    FROM paths
)
SELECT code, amount, issue_date, CASE WHEN max(fall) IS NOT NULL THEN greatest(max(fall), 0.0) END AS max_drawdown,
       min(nav) AS min_nav, max(nav) AS max_nav
FROM falls GROUP BY deal_id, code, amount, issue_date
"""

COHORT_DAILY_NAV_SQL = f"""
WITH {PATHS_CTE}
SELECT date, count(*) AS n_held, count(nav) AS n_valued, avg(nav) AS avg_nav
FROM paths
WHERE term = 1 AND pay_method = '现金' AND date BETWEEN DATE '2006-01-01' AND DATE '2016-10-31'
GROUP BY date
"""

HOLDING_WINDOW_SQL = f"""
WITH {VALUED_CTE},
days AS (
    SELECT code, amount, issue_date, CAST(unnest(generate_series(issue_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date
    FROM deal_values
)
SELECT d.code, d.amount, d.issue_date, d.date, b.close_bwd
FROM days d ASOF LEFT JOIN bwd b ON d.code = b.code AND d.date >= b.trade_date
"""

PRICE_COVERAGE_CHECK_SQL = f"""
WITH {VALUED_CTE}
SELECT code, amount, issue_date,
       CAST(greatest(end_date - issue_date + 1, 0) AS INTEGER) AS window_days,
       CAST((SELECT count(DISTINCT f.trade_date) FROM price_fetches f
             WHERE f.code = v.code AND f.trade_date BETWEEN v.issue_date AND v.end_date) AS INTEGER) AS covered_days,
       greatest(end_date - issue_date + 1, 0) = (
           SELECT count(DISTINCT f.trade_date) FROM price_fetches f
           WHERE f.code = v.code AND f.trade_date BETWEEN v.issue_date AND v.end_date) AS complete
FROM deal_values v
"""

UNVALUED_DEALS_SQL = f"""
WITH {VALUED_CTE},
first_price AS (SELECT code, min(trade_date) AS first_day FROM bwd GROUP BY code)
SELECT v.code, v.amount, v.issue_date, v.status,
       CASE WHEN v.price_ratio IS NULL THEN 'no_ratio' WHEN f.first_day IS NULL THEN 'no_prices'
            WHEN f.first_day > v.issue_date THEN 'no_start_price' ELSE 'no_end_price' END AS reason
FROM deal_values v LEFT JOIN first_price f ON f.code = v.code
WHERE v.nav IS NULL
"""

STORED_RESULT_DRIFT_SQL = f"""
WITH {VALUED_CTE},
fresh AS (
    SELECT code, amount, issue_date, max(nav) AS recomputed_nav FROM deal_values GROUP BY code, amount, issue_date
),
compared AS (
    SELECT s.code, s.amount, s.issue_date, s.seq, s.nav AS stored_nav, f.recomputed_nav,
           (SELECT count(*) FROM fresh g WHERE g.code IS NOT DISTINCT FROM s.code
              AND g.amount IS NOT DISTINCT FROM s.amount AND g.issue_date IS NOT DISTINCT FROM s.issue_date) > 0 AS matched
    FROM released_returns s LEFT JOIN fresh f
      ON f.code IS NOT DISTINCT FROM s.code AND f.amount IS NOT DISTINCT FROM s.amount
     AND f.issue_date IS NOT DISTINCT FROM s.issue_date
)
SELECT * FROM compared
WHERE NOT matched OR ((stored_nav IS NULL) <> (recomputed_nav IS NULL))
   OR abs(stored_nav - recomputed_nav) > 1e-6 * greatest(abs(stored_nav), abs(recomputed_nav))
"""

REFRESH_RETURNS_SQL = f"""
WITH {VALUED_CTE},
ready AS (
    SELECT * FROM deal_values v
    WHERE status = 'released' AND nav IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM released_returns s
        WHERE s.nav IS NOT NULL AND s.code IS NOT DISTINCT FROM v.code
          AND s.amount IS NOT DISTINCT FROM v.amount AND s.issue_date IS NOT DISTINCT FROM v.issue_date)
),
first_seq AS (SELECT coalesce(max(seq) + 1, 0) AS s0 FROM released_returns)
SELECT code, amount, issue_date,
       s0 + row_number() OVER (ORDER BY issue_date NULLS LAST, code NULLS LAST, amount NULLS LAST) - 1 AS seq,
       nav, nav_fwd, sse_nav, szse_nav, chinext_nav, sme_nav, csi300_nav, csi500_nav
FROM ready, first_seq
"""

DEAL_EXCESS_PATHS_SQL = f"""
WITH {PATHS_CTE},
boards AS (SELECT deal_id, {D.BOARD_SQL} AS board FROM deal_rows),
with_levels AS (
    SELECT p.*, b.board, p0.sse AS sse0, p0.sme AS sme0, p0.chinext AS chinext0, p0.szse AS szse0
    FROM paths p JOIN boards b USING (deal_id) LEFT JOIN panel p0 ON p0.date = p.issue_date
),
growth AS (
    SELECT *, CASE board WHEN '上证主板' THEN sse / nullif(sse0, 0) WHEN '中小板' THEN sme / nullif(sme0, 0)
                         WHEN '创业板' THEN chinext / nullif(chinext0, 0) WHEN '深证主板' THEN szse / nullif(szse0, 0)
              END AS bench_growth
    FROM with_levels
)
SELECT code, amount, issue_date, date, status, board, nav, bench_growth, nav - bench_growth AS excess FROM growth
"""

_REFRESH_BODY = REFRESH_RETURNS_SQL.strip().removeprefix("WITH")
_RESULTS = ", ".join(RESULT_COLUMNS)

REFRESH_RETURNS_TWICE_SQL = f"""
WITH first_run AS MATERIALIZED (
    WITH price_fetches AS (SELECT * FROM main.price_fetches WHERE fetched_at < TIMESTAMP '2016-07-01'),
    {_REFRESH_BODY.replace("2016-10-31", "2016-06-30")}
),
second_run AS MATERIALIZED (
    WITH released_returns AS (
        SELECT {_RESULTS} FROM main.released_returns UNION ALL SELECT {_RESULTS} FROM first_run
    ),
    {_REFRESH_BODY}
)
SELECT 0 AS run, {_RESULTS} FROM main.released_returns
UNION ALL SELECT 1, {_RESULTS} FROM first_run
UNION ALL SELECT 2, {_RESULTS} FROM second_run
"""

DEAL_PATHS_CSV_LAYOUT_SQL = f"""
WITH {PATHS_CTE},
numbered AS (
    SELECT deal_id, status || '/' || (row_number() OVER (
               PARTITION BY status ORDER BY issue_date, code, amount NULLS LAST, unlock_date NULLS LAST, price_ratio NULLS LAST) - 1)
           || '-' || regexp_replace(code, '[^A-Za-z0-9._-]', '_', 'g') || '.csv' AS path
    FROM deal_rows WHERE issue_date <= DATE '2016-10-31'
)
SELECT n.path, '{",".join(FILE_COLUMNS)}' AS header, count(*) AS n_days, min(p.date) AS first_date, max(p.date) AS last_date,
       max(CASE WHEN p.date = p.end_date THEN p.nav END) AS last_nav
FROM numbered n JOIN (
    SELECT *, max(date) OVER (PARTITION BY deal_id) AS end_date FROM paths
) p USING (deal_id) GROUP BY n.path
"""
