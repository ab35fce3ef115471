"""Worked examples and laws for bars, ingest, commands and instrument search."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tickframe.operators import bars as B
from tickframe.operators import ingest as I
from tickframe.operators.instruments import search_instruments
from tickframe.plans import ingest_jobs as G
from tickframe.sources.tables import read_table

BAR = "stock_symbol string, date date, open_price decimal(10,2), high_price decimal(10,2), " \
      "low_price decimal(10,2), close_price decimal(10,2), volumes bigint"


def bar(sym, d, close, vol=100):
    c = Decimal(str(close))
    return (sym, d, c, c, c, c, vol)


def test_monthly_average_divides_by_calendar_or_observed_days(spark):
    df = spark.createDataFrame([bar("AAA", dt.date(2025, 2, 3), 14), bar("AAA", dt.date(2025, 2, 4), 14)], BAR)
    assert B.monthly_average(df, "calendar").first()["close"] == 1.0
    assert B.monthly_average(df, "observed").first()["close"] == 14.0


def test_half_even_rounding_on_exact_quotient(spark):
    # 0.05 / 2 days = 0.025 -> 0.02 (half to even); 0.07 / 2 = 0.035 -> 0.04
    df = spark.createDataFrame([bar("AAA", dt.date(2025, 3, 3), 0.05), bar("BBB", dt.date(2025, 3, 3), 0.07)]
                               + [bar("AAA", dt.date(2025, 3, 4), 0.00), bar("BBB", dt.date(2025, 3, 4), 0.00)], BAR)
    got = {r["stock_symbol"]: r["close"] for r in B.monthly_average(df, "observed").collect()}
    assert got == {"AAA": 0.02, "BBB": 0.04}


def test_weeks_split_at_new_year(spark):
    days = [dt.date(2024, 12, 30), dt.date(2024, 12, 31), dt.date(2025, 1, 2), dt.date(2025, 1, 3)]
    df = spark.createDataFrame([bar("AAA", d, 10 + i) for i, d in enumerate(days)], BAR)
    got = sorted((r["date"], float(r["open"]), float(r["close"])) for r in B.resample(df, "week").collect())
    assert got == [(dt.date(2024, 12, 31), 10.0, 11.0), (dt.date(2025, 1, 3), 12.0, 13.0)]


def test_trading_hours_boundaries(spark):
    # Market time is UTC+7: Monday 2025-06-23 08:59, 09:00, 14:59, 15:00 and Saturday 10:00.
    local = [dt.datetime(2025, 6, 23, 8, 59), dt.datetime(2025, 6, 23, 9, 0), dt.datetime(2025, 6, 23, 14, 59),
             dt.datetime(2025, 6, 23, 15, 0), dt.datetime(2025, 6, 28, 10, 0)]
    rows = [("f", "AAA", (t - dt.timedelta(hours=7)).replace(tzinfo=dt.timezone.utc), 1.0, 1.0, 1.0, 1.0, 1.0, None)
            for t in local] + [("f", "AAA", None, 1.0, 1.0, 1.0, 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "source_file string, ticker string, bar_time timestamp, open double, high double, "
                                     "low double, close double, volume double, fetched_at timestamp")
    kept = sorted(r["bar_time"].astimezone(dt.timezone.utc).hour for r in B.trading_hours(df).collect())
    assert kept == [2, 7]  # 09:00 and 14:59 market time


def test_rejects_and_merged_rows_cover_all_vendor_rows(spark, data_root):
    for size in ("sf0.01", "odd"):
        root = f"{data_root}/{size}"
        staged = G.staged_vendor_rows(spark, root)
        total = read_table(spark, root, "vendor_bars").count()
        assert staged.count() == total
        merged = staged.where(F.col("reason").isNull())
        assert merged.count() == merged.select("symbol", "date").distinct().count()


def test_merging_twice_changes_nothing(spark, data_root):
    root = f"{data_root}/odd"
    stored = read_table(spark, root, "stored_bars")
    incoming = G.staged_vendor_rows(spark, root).where(F.col("reason").isNull())
    once = I.merge_daily_bars(stored, incoming)
    twice = I.merge_daily_bars(once, incoming)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert I.merge_daily_bars(stored, incoming.limit(0)).exceptAll(stored).count() == 0


def test_search_ignores_case_of_query(spark, data_root):
    inst = read_table(spark, f"{data_root}/sf0.01", "instruments")
    a = [r["stock_symbol"] for r in search_instruments(inst, "CÁT").orderBy("rank").collect()]
    b = [r["stock_symbol"] for r in search_instruments(inst, "cát").orderBy("rank").collect()]
    assert a == b and len(a) > 0
    assert search_instruments(inst, "").count() == inst.count()


def test_minute_load_rerun_changes_nothing(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    table = str(tmp_path / "minutes")
    first = G.minute_bar_load_job(spark, root, table)
    second = G.minute_bar_load_job(spark, root, table)
    assert first.count() == second.count() == first.select("stock_symbol", "bar_time").distinct().count()
    assert first.exceptAll(second).count() == 0


def test_daily_ingest_rerun_changes_nothing(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    table = str(tmp_path / "daily")
    first = G.daily_bar_ingest_job(spark, root, table=table, out=str(tmp_path / "run1"))
    snapshot = spark.createDataFrame(first.collect(), first.schema)
    second = G.daily_bar_ingest_job(spark, root, table=table, out=str(tmp_path / "run2"))
    assert snapshot.exceptAll(second).count() == 0 and second.exceptAll(snapshot).count() == 0
    assert spark.read.json(str(tmp_path / "run2" / "published")).count() == 0


def test_bar_history_and_order_lookup(spark, data_root):
    from tickframe.operators.orders import order_details

    root = f"{data_root}/sf0.01"
    bars = read_table(spark, root, "stored_bars")
    some = bars.select("stock_symbol").distinct().limit(2)
    hist = B.bar_history(bars, some).collect()
    wanted = {r["stock_symbol"] for r in some.collect()}
    assert {r["stock_symbol"] for r in hist} == wanted
    assert len(hist) == bars.where(F.col("stock_symbol").isin(*wanted)).count()
    for sym in wanted:
        dates = [r["date"] for r in sorted((r for r in hist if r["stock_symbol"] == sym), key=lambda r: r["position"])]
        assert dates == sorted(dates)
    orders = read_table(spark, root, "placed_orders")
    ids = orders.select("order_id").limit(5)
    assert order_details(orders, ids.union(ids)).count() == 5


def test_bar_files_round_trip(spark, data_root, tmp_path):
    from tickframe.plans import bar_jobs as BJ
    from tickframe.sources.files import read_bars_csv, write_bars_csv

    rolled = BJ.monthly_rollup(spark, f"{data_root}/sf0.01")
    out = str(tmp_path / "monthly")
    write_bars_csv(rolled, out)
    schema = "ticker string, date date, open double, high double, low double, close double, volume double"
    back = read_bars_csv(spark, out, schema)
    cols = ["stock_symbol", "sector", "date", "open", "high", "low", "close", "volume"]
    assert back.select(*cols).exceptAll(rolled.select(*cols)).count() == 0
    assert rolled.select(*cols).exceptAll(back.select(*cols)).count() == 0
    # one file per symbol, each in one folder
    files = back.select("stock_symbol", F.col("_metadata.file_path").alias("f")).distinct().groupBy("stock_symbol").count()
    assert files.where("count > 1").count() == 0


def test_vendor_layout_symbol_and_sector_from_path(spark, tmp_path):
    from tickframe.sources.files import read_bars_csv

    folder = tmp_path / "Banks"
    folder.mkdir()
    # Made-up vendor file for the test; its ticker cell disagrees with its name.
    (folder / "ABC_intraday_180min.csv").write_text("ticker,time,close\nXYZ,2025-06-02,10.5\n")
    df = read_bars_csv(spark, str(tmp_path), "ticker string, time string, close double")
    row = df.first()
    assert (row["stock_symbol"], row["sector"], row["ticker"]) == ("ABC", "Banks", "XYZ")
