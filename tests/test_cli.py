"""The command-line runner."""

from tickvault.__main__ import available, main


def test_cli_lists_every_query_and_writes_output(spark, sf001, tmp_path):
    names = available()
    assert {"daily_batch_job", "ohlc_1min", "ticker_list", "quote_stream_job"} <= set(names)
    out = str(tmp_path / "tickers")
    assert main(["ticker_list", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == catalog_count(spark, sf001)


def catalog_count(spark, folder):
    from tickvault import catalog

    return catalog.ticker_list(spark, folder).count()
