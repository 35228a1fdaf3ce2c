"""The wide download path against a brute-force pandas computation."""

import math
import os

import pyarrow.parquet as pq
import pytest

from tickvault import catalog

FIELDS = {"Open": "open", "High": "high", "Low": "low", "Close": "close", "Adj Close": "adj_close",
          "Volume": "volume"}


def unpivot_by_hand(folder):
    wide = pq.read_table(os.path.join(folder, "wide_history.parquet")).to_pylist()
    rows = {}
    for t in catalog.HOT_SYMBOLS:
        if wide and t not in wide[0]:
            continue
        for rec in wide:
            fields = rec[t] or {}
            rows[(t, rec["Date"])] = {FIELDS[k]: fields.get(k) for k in FIELDS}
    return rows


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=0, abs_tol=1e-12)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_wide_ingest_matches_hand_merge(spark, request, which):
    folder = request.getfixturevalue(which)
    incoming = {k: v for k, v in unpivot_by_hand(folder).items() if v["close"] is not None}
    stored = {(r["ticker"], r["trade_date"]): r
              for r in pq.read_table(os.path.join(folder, "stock_prices.parquet")).to_pylist()}
    expected = {k: {c: v[c] for c in FIELDS.values()} for k, v in stored.items()}
    expected.update(incoming)
    got = {(r.ticker, r.trade_date): r.asDict() for r in catalog.wide_ingest_job(spark, folder).collect()}
    assert set(got) == set(expected)
    assert all(same(got[k][c], expected[k][c]) for k in expected for c in FIELDS.values())
    new_stamp = {got[k]["ingested_at"] for k in incoming}
    assert len(new_stamp) == 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_union_keeps_every_row_and_value(spark, request, which):
    folder = request.getfixturevalue(which)
    raw_n = pq.read_metadata(os.path.join(folder, "raw_history.parquet")).num_rows
    wide = unpivot_by_hand(folder)
    union = catalog.history_union(spark, folder)
    assert union.count() == raw_n + len(wide)
    added = {(r.ticker, r.date_text): r for r in union.filter("seq IS NULL").collect()}
    assert len(added) == len(wide)
    for (t, d), v in wide.items():
        r = added[(t, d.isoformat())]
        for src, col in (("close", "close_text"), ("adj_close", "adj_close_text"), ("volume", "volume_text")):
            text = getattr(r, col)
            assert (text is None) == (v[src] is None)
            if text is not None:
                assert float(text) == float(v[src])
