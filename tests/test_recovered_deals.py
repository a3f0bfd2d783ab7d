"""Deals recovered on an incomplete key, on sheet rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from dealscope.plans import deals
from dealscope.sources.tables import SCHEMAS


def _sheet(spark, name, rows):
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(row.get(f) for f in fields) for row in rows], SCHEMAS[name])


def _recover(spark, terms, executions):
    term = lambda code, amount, date: {"code": code, "amount": amount, "issue_date": date, "unlock_date": "2015-03-02", "issue_price": 8.0}
    execution = lambda code, amount, date, close=10.0, method="定向": {"code": code, "amount": amount, "issue_date": date, "issue_close": close, "offer_method": method}
    found = deals.recover_pairs(
        _sheet(spark, "offering_terms", [term(*t) for t in terms]), _sheet(spark, "offering_executions", [execution(*e) for e in executions])
    )
    return sorted((r.code, r.issue_date and r.issue_date.isoformat(), r.price_ratio, r.missing_in, r.sure) for r in found.collect())


def test_one_missing_date_on_either_side(spark):
    terms = [("A", 1.0, "--"), ("B", 1.0, "2014-03-01 00:00:00"), ("B", 1.0, "2014-03-01 00:00:00")]
    executions = [("A", 1.0, "2014-03-01"), ("B", 1.0, None)]
    assert _recover(spark, terms, executions) == [
        ("A", "2014-03-01", 0.8, "terms", True),
        ("B", "2014-03-01", 0.8, "executions", True),  # the repeated row counts once
    ]
    found = deals.recover_pairs(
        _sheet(spark, "offering_terms", [{"code": "A", "amount": 1.0, "unlock_date": "2017-03-02"}]),
        _sheet(spark, "offering_executions", [{"code": "A", "amount": 1.0, "issue_date": "2014-03-01"}]),
    ).first()
    assert (found.term, found.unlock_date, found.pay_method) == (3, dt.date(2017, 3, 2), "未知")


def test_rivals_make_a_pair_unsure(spark):
    terms = [("A", 1.0, None), ("B", 1.0, "2014-01-01"), ("B", 1.0, "2014-02-01"), ("C", 1.0, None), ("C", 1.0, "2014-05-01")]
    executions = [("A", 1.0, "2014-03-01"), ("A", 1.0, "2014-04-01"), ("B", 1.0, None), ("C", 1.0, "2014-03-01")]
    assert _recover(spark, terms, executions) == [
        ("A", "2014-03-01", 0.8, "terms", False),
        ("A", "2014-04-01", 0.8, "terms", False),
        ("B", "2014-01-01", 0.8, "executions", False),
        ("B", "2014-02-01", 0.8, "executions", False),
        ("C", "2014-03-01", 0.8, "terms", True),  # two dates that differ make no pair
    ]


def test_rows_that_already_join_or_cannot_are_left_out(spark):
    terms = [("A", 1.0, "2014-03-01"), ("B", None, None), ("C", 1.0, None), ("D", 1.0, None), ("E", 1.0, None)]
    executions = [
        ("A", 1.0, "2014-03-01"), ("A", 1.0, None), ("B", None, "2014-03-01"), ("C", 2.0, "2014-03-01"),
        ("D", 1.0, "2014-03-01", 10.0, "公开发行"), ("E", 1.0, None), ("E", 1.0, "2014-03-01"),
    ]
    assert _recover(spark, terms, executions) == []
