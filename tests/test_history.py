import datetime as dt
import random
import statistics

from fixtures import LINES_SCHEMA, edge_lines, write_tables
from pyspark.sql import functions as F

from tillroll.operators import demand, prices, sketches
from tillroll.plans import history

DAY = dt.date(2011, 1, 1)


def _lines(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_every_sale_line_is_written_with_the_price_of_its_period(spark, scratch):
    rng = random.Random(4)
    rows = [(str(i), rng.choice("ab"), "x", 1.0, dt.datetime(2011, 1, rng.randint(1, 28), rng.randrange(24)), rng.choice([1.0, 1.0, 2.5]), None, "UK", "f", i, dt.datetime(2011, 2, 1)) for i in range(150)]
    folder = write_tables(spark, f"{scratch}/t", invoice_lines=_lines(spark, rows, LINES_SCHEMA))
    periods = history.price_periods(spark, folder, f"{scratch}/out").collect()
    priced = spark.read.parquet(f"{scratch}/out/priced_lines").collect()
    assert len(priced) == sum(p["Lines"] for p in periods) == 150
    for line in priced:
        day = line["InvoiceDate"].date()
        fits = [p for p in periods if p["StockCode"] == line["StockCode"] and p["ValidFrom"] <= day and (p["ValidTo"] is None or day <= p["ValidTo"])]
        assert [(p["UnitPrice"], p["ValidFrom"]) for p in fits] == [(line["PeriodPrice"], line["ValidFrom"])]
    for a, b in zip(*[sorted(periods, key=lambda p: (p["StockCode"], p["ValidFrom"]))[i:] for i in (0, 1)]):
        if a["StockCode"] == b["StockCode"]:
            assert a["ValidTo"] + dt.timedelta(1) == b["ValidFrom"] and a["UnitPrice"] != b["UnitPrice"]


def test_prices_come_from_the_most_lines_and_the_lowest_if_tied(spark):
    days = [(0, 3.0), (0, 2.0), (1, 5.0), (4, 2.0), (4, 2.0), (4, 1.0), (9, 5.0)]
    sales = _lines(spark, [("a", dt.datetime(2011, 1, 1 + d), p, p) for d, p in days], "StockCode string, InvoiceDate timestamp_ntz, UnitPrice double, Revenue double")
    found = prices.price_periods(prices.daily_prices(sales)).orderBy("ValidFrom").collect()
    assert [(r["ValidFrom"].day, r["ValidTo"] and r["ValidTo"].day, r["UnitPrice"], r["Lines"], r["OtherPriceLines"]) for r in found] == [
        (1, 1, 2.0, 2, 1), (2, 4, 5.0, 1, 0), (5, 9, 2.0, 3, 1), (10, None, 5.0, 1, 0)]


def test_sketches_answer_any_period_without_the_lines(spark):
    # Customers of the day d are the 3,000 numbers from 500 d on, so neighbouring days share most of them.
    lines = spark.range(120 * 3000).selectExpr(
        "if(id % 3 = 0, 'FR', 'UK') as Country", "cast(500 * (id div 3000) + id % 3000 as string) as CustomerID",
        "cast(date_add(date'2011-01-01', cast(id div 3000 as int)) as timestamp_ntz) as InvoiceDate")
    stored = sketches.daily_sketches(lines.union(lines))
    exact = lines.withColumn("Day", F.to_date("InvoiceDate"))
    for first, last, countries in [(0, 119, None), (10, 11, ["UK"]), (30, 90, ["FR", "UK"]), (119, 119, ["FR"]), (200, 300, None)]:
        a, b = DAY + dt.timedelta(first), DAY + dt.timedelta(last)
        wanted = exact.where(F.col("Day").between(a, b) & F.col("Country").isin(countries or ["FR", "UK"])).select("CustomerID").distinct().count()
        found = sketches.customers_between(stored, a, b, countries).first()["Customers"]
        assert abs(found - wanted) <= max(1, 0.03 * wanted)
    counts = {(r["Country"], r["Day"]): r for r in sketches.customer_counts(stored).collect()}
    assert len(counts) == 240
    wanted = exact.where("Country = 'UK' and Day between '2011-01-31' and '2011-04-30'").select("CustomerID").distinct().count()
    assert abs(counts["UK", dt.date(2011, 4, 30)]["Customers90"] - wanted) <= 0.03 * wanted


def test_sketches_of_two_deliveries_merge(spark):
    lines = spark.range(4000).selectExpr("'UK' as Country", "cast(id % 1500 as string) as CustomerID", "timestamp_ntz'2011-01-01' as InvoiceDate", "id")
    parts = [sketches.daily_sketches(lines.where(f"id {op} 1000")) for op in ("<", ">=")]
    found = sketches.customer_counts(sketches.merge_sketches(*parts)).collect()
    assert len(found) == 1 and abs(found[0]["Customers"] - 1500) <= 45


def _units(rng):
    return [(s, DAY + dt.timedelta(rng.randrange(start, 200)), float(rng.randint(1, 9))) for s, start in (("old", 0), ("mid", 130), ("new", 185)) for _ in range(60)] + [("gone", DAY, 5.0), ("old", DAY + dt.timedelta(199), 1.0)]


def test_forecasts_are_medians_of_the_weeks_before(spark):
    rows, last = _units(random.Random(5)), DAY + dt.timedelta(199)
    daily = _lines(spark, rows, "StockCode string, Day date, Units double")
    found = demand.weekly_history(daily, last)
    tested = {(r["StockCode"], r["WeekStart"]): r for r in demand.tested_weeks(found, last).union(demand.coming_weeks(demand.learned(found, last))).collect()}
    assert len(tested) == 4 * 12
    for stock in ("old", "mid", "new", "gone"):
        own = [(d, q) for s, d, q in rows if s == stock]
        week = lambda i: sum(q for d, q in own if (last - d).days // 7 == i)
        oldest = max((last - d).days // 7 for d, _ in own)
        for age in range(-4, 8):
            row = tested[stock, last - dt.timedelta(7 * age + 6)]
            before = [week(i) for i in range(max(age, -1) + 1, max(age, -1) + 9) if i <= oldest]
            assert row["ForecastUnits"] == (statistics.median(before) if before else 0)
            assert row["ActualUnits"] == (week(age) if age >= 0 else None)


def test_what_was_learned_takes_in_a_new_week(spark):
    rows, last = _units(random.Random(6)), DAY + dt.timedelta(199)
    daily = _lines(spark, rows, "StockCode string, Day date, Units double")
    before = last - dt.timedelta(7)
    old = demand.learned(demand.weekly_history(daily.where(F.col("Day") <= before), before), before)
    state = lambda df: {r["StockCode"]: (r["LastDay"], r["Recent"]) for r in df.collect()}
    assert state(demand.take_in(old, daily)) == state(demand.learned(demand.weekly_history(daily, last), last))


def test_forecasts_beat_last_week_and_nothing(spark, data_root, scratch):
    found = history.demand_forecast(spark, f"{data_root}/sf0.01", scratch)
    past = found.where("ActualUnits is not null").toPandas().sort_values(["StockCode", "WeekStart"])
    error = (past.ForecastUnits - past.ActualUnits).abs().sum()
    later = past[past.WeekStart > past.WeekStart.min()]
    last_week = past.groupby("StockCode").ActualUnits.shift()[later.index]
    assert error < past.ActualUnits.sum()
    assert (later.ForecastUnits - later.ActualUnits).abs().sum() < (last_week - later.ActualUnits).abs().sum()


def test_tables_without_sales_give_empty_results(spark, scratch):
    lines = edge_lines(spark)
    for name, rows in (("none", lines.limit(0)), ("cancelled", lines.where("InvoiceNo = 'C1004'"))):
        folder = write_tables(spark, f"{scratch}/{name}", invoice_lines=rows)
        for job in (history.price_periods, history.revenue_bridge, history.sales_restatements, history.customer_sketches, history.demand_forecast):
            assert job(spark, folder).collect() == []
