"""Jobs that keep stored tables: re-running them on the same store changes nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from dealscope.plans import deals, market, valuation
from dealscope.plans.shared import forget
from dealscope.sources import store
from dealscope.sources.tables import SCHEMAS, read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quote_and_rate_ingest_are_idempotent(spark, data_root, folder, tmp_path):
    base = os.path.join(data_root, folder)
    for job, stored in ((market.ingest_index_quotes, "index_quotes"), (market.ingest_interbank_rates, "interbank_rates")):
        store_dir = str(tmp_path / stored)
        first = _rows(job(spark, base, store_dir=store_dir))
        second = _rows(job(spark, base, store_dir=store_dir))
        assert first == second
        # every stored input row survives unchanged
        kept = set(first)
        assert all(r in kept for r in _rows(read_table(spark, base, stored).dropDuplicates()))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_refresh_appends_once_and_keeps_stored_rows(spark, data_root, folder, tmp_path):
    base = os.path.join(data_root, folder)
    forget()
    store_dir = str(tmp_path / "results")
    appended = valuation.refresh_returns(spark, base, store_dir=store_dir).collect()
    again = valuation.refresh_returns(spark, base, store_dir=store_dir).collect()
    assert again == []
    released = spark.read.parquet(os.path.join(store_dir, "released_returns"))
    original = read_table(spark, base, "released_returns")
    assert released.count() == original.count() + len(appended)
    assert _rows(released.where(f"seq < {min([r.seq for r in appended] or [2**62])}").select(*original.columns)) == _rows(original)
    if appended:
        last = original.agg({"seq": "max"}).first()[0]
        start = 0 if last is None else last + 1
        assert sorted(r.seq for r in appended) == list(range(start, start + len(appended)))
        assert all(r.nav is not None for r in appended)
    # pending deals left without a nav stay in the locked table with status released
    locked = spark.read.parquet(os.path.join(store_dir, "returns_locked"))
    pending = valuation.pending_deals(spark, base).count()
    assert locked.where("status = 'released'").count() == pending - len(appended)


def test_deal_master_overwrites(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    store_dir = str(tmp_path / "deals")
    first = _rows(deals.deal_master(spark, base, store_dir=store_dir))
    assert _rows(deals.deal_master(spark, base, store_dir=store_dir)) == first


def test_every_deal_has_a_path_file_of_its_own(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    out = tmp_path / "paths"
    issued = valuation.numbered_deals(valuation.D.valued_deals(valuation.Tables(spark, base)), valuation.config.AS_OF)
    for _ in range(2):  # a second run replaces the files of the first
        returned = valuation.deal_paths(spark, base, out_dir=str(out)).count()
        files = sorted(out.glob("**/*.csv"))
        assert {f.parent.name for f in files} == {"released", "locked"} == {d.name for d in out.iterdir() if d.is_dir()}
        for status in ("released", "locked"):
            numbers = sorted(int(f.name.split("-")[0]) for f in files if f.parent.name == status)
            assert numbers == list(range(len(numbers)))
        assert len(files) == issued.count()
        (out / "locked" / "999-stale.csv").write_text("left by an earlier run")
    days = [f.read_text().splitlines()[1:] for f in files]
    assert sum(map(len, days)) == returned
    for lines in days:
        dates = [line.split(",")[0] for line in lines]
        assert dates == sorted(set(dates))


def test_csv_folders_hold_the_named_files_and_nothing_else(spark, tmp_path):
    rows = spark.range(300).selectExpr("if(id % 2 = 0, 'even', 'odd') kind", "concat('n-', id % 100) name", "id day", "if(id < 100, null, id / 2) half")
    for _ in range(2):
        store.write_csv_files(rows, str(tmp_path / "out"), "kind", "name", "day")
        assert sorted(os.listdir(tmp_path / "out" / "even")) == sorted(f"n-{i}.csv" for i in range(0, 100, 2))
        assert (tmp_path / "out" / "odd" / "n-7.csv").read_text() == "day,half\n7,\n107,53.5\n207,103.5\n"
        assert {p.name for p in (tmp_path / "out").iterdir() if p.is_dir()} == {"even", "odd"}


def test_later_refresh_keeps_what_an_earlier_one_stored(spark, data_root, tmp_path):
    base, store_dir = os.path.join(data_root, "sf0.01"), str(tmp_path / "results")
    runs = [(dt.date(2016, 6, 30), dt.datetime(2016, 7, 1)), (dt.date(2016, 10, 31), None)]
    first = _rows(valuation.refresh_in_turn(spark, base, store_dir, runs[:1]).drop("run"))
    both = valuation.refresh_in_turn(spark, base, str(tmp_path / "both"), runs)
    assert {r.run for r in both.collect()} == {0, 1, 2}
    assert _rows(both.where("run < 2").drop("run")) == first
    again = valuation.refresh_in_turn(spark, base, str(tmp_path / "both"), runs[1:])
    assert _rows(again.drop("run")) == _rows(both.drop("run"))


def test_refresh_values_deals_whose_prices_arrive_later(spark, data_root, tmp_path):
    source, base = os.path.join(data_root, "sf0.01"), str(tmp_path / "tables")
    for name in SCHEMAS:
        table = read_table(spark, source, name)
        if name == "price_fetches":
            table = table.where("fetch_id % 2 = 0")
        table.write.parquet(os.path.join(base, f"{name}.parquet"))
    store_dir = str(tmp_path / "results")
    valuation.refresh_returns(spark, base, store_dir=store_dir)
    rest = read_table(spark, source, "price_fetches").where("fetch_id % 2 = 1")
    rest.write.mode("append").parquet(os.path.join(base, "price_fetches.parquet"))
    added = valuation.refresh_returns(spark, base, store_dir=store_dir).count()
    assert added > 0
    assert valuation.refresh_returns(spark, base, store_dir=store_dir).count() == 0


def test_reports_read_only_their_columns_of_stored_tables(spark, data_root):
    from dealscope.plans import reports

    plan = reports.return_summary(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().toString()
    assert "ExistingRDD" not in plan and "FileScan parquet" in plan
