import datetime as dt
import random
from fractions import Fraction

from tillroll.operators import baskets, cancellations


def _sales(spark, rows):
    return spark.createDataFrame(rows, "InvoiceNo string, StockCode string, CustomerID string")


def test_offers_equal_brute_force_with_exact_ties(spark):
    rng = random.Random(8)
    rows = [(f"o{o}", f"p{min(int(rng.expovariate(0.3)), 12)}", f"c{o % 60}") for o in range(90) for _ in range(rng.randint(1, 5))]
    rows += [("o1", None, "c1"), ("", "p1", "c1"), ("None", "p1", "c1"), ("o2", "None", "c2"), ("only", "p0", None)]
    sets = {}
    for order, stock, _ in rows:
        if order not in ("", "None") and stock not in (None, "None"):
            sets.setdefault(order, set()).add(stock)
    count = lambda *stocks: sum(set(stocks) <= b for b in sets.values())
    stocks = sorted(set().union(*sets.values()))
    pairs = {(a, b): (count(a, b), Fraction(count(a, b) * len(sets), count(a) * count(b))) for a in stocks for b in stocks if a != b and 100 * count(a, b) >= 5 * len(sets)}
    sales = _sales(spark, rows * 2)
    frequent = baskets.frequent_pairs(sales, percent=5)
    assert {(r["StockCode"], r["OtherStockCode"]): (r["Orders"], r["Lift"]) for r in baskets.product_affinity(frequent).collect()} == {
        p: (orders, float(lift)) for p, (orders, lift) in pairs.items()}
    wanted = {}
    for customer in {c for _, _, c in rows if c}:
        bought = {s for _, s, c in rows if c == customer}
        best = {}
        for (own, other), (_, lift) in pairs.items():
            if own in bought and other not in bought:
                best[other] = min(best.get(other, (0, "")), (-lift, own))
        for place, (offer, (lift, own)) in enumerate(sorted(best.items(), key=lambda b: (b[1][0], b[0]))[:5], 1):
            wanted[customer, place] = (offer, own, float(-lift))
    found = baskets.cross_sell_offers(sales.where("CustomerID is not null"), frequent).collect()
    assert {(r["CustomerID"], r["OfferRank"]): tuple(r)[2:] for r in found} == wanted and len(wanted) > 20


def test_a_huge_basket_makes_no_pairs_of_rare_products(spark):
    rows = [("huge", f"rare{i}", "c") for i in range(30_000)] + [(f"o{i}", s, "c") for i in range(300) for s in "ab"]
    assert sorted((r["StockCode"], r["Orders"]) for r in baskets.frequent_pairs(_sales(spark, rows)).collect()) == [("a", 300), ("b", 300)]
    assert baskets.frequent_pairs(_sales(spark, [])).collect() == []
    assert baskets.cross_sell_offers(_sales(spark, []), baskets.frequent_pairs(_sales(spark, []))).collect() == []


def test_cancellations_match_the_latest_purchase_with_enough_units(spark):
    rng = random.Random(9)
    day = lambda: dt.datetime(2011, 1, 1) + dt.timedelta(hours=rng.randrange(200))
    lines = [(f"{rng.randrange(40)}", rng.choice(["a", "b", "None"]), float(rng.randrange(3)), day(), float(rng.randint(1, 6)), float(rng.randint(1, 3))) for _ in range(600)]
    cancelled = [(f"C{i}", rng.choice(["a", "b", "None"]), float(rng.randrange(3)), day(), -float(rng.randint(1, 7)), 1.0) for i in range(200)]
    schema = "InvoiceNo string, StockCode string, CustomerID double, InvoiceDate timestamp_ntz, Quantity double, UnitPrice double, IsCancelled boolean"
    clean = spark.createDataFrame([(*r, False) for r in lines] + [(*r, True) for r in cancelled], schema)
    sales = clean.where("not IsCancelled").withColumn("CustomerID", clean["CustomerID"].cast("long").cast("string"))
    found = {r["InvoiceNo"]: tuple(r)[5:] for r in cancellations.cancellation_matches(clean, sales).collect()}
    assert len(found) == 200
    for number, stock, customer, date, quantity, _ in cancelled:
        fits = [(s[3], s[0], s[4], s[5]) for s in lines if stock != "None" and s[1:3] == (stock, customer) and s[3] <= date and s[4] >= -quantity]
        sale = max(fits, default=None)
        assert found[number] == ((sale[1], sale[0], sale[2], sale[3], (date - sale[0]).days) if sale else (None,) * 5)


def test_very_many_lines_of_one_customer_and_product_take_one_sweep(spark):
    lines = spark.range(400_000).selectExpr(
        "concat(if(id % 2 = 0, 'C', ''), id) as InvoiceNo", "'a' as StockCode", "1d as CustomerID", "timestamp_ntz'2011-01-01' + make_dt_interval(0, 0, 0, id) as InvoiceDate",
        "if(id % 2 = 0, -1d, cast(1 + id % 7 as double)) as Quantity", "1d as UnitPrice", "id % 2 = 0 as IsCancelled")
    sales = lines.where("not IsCancelled").withColumn("CustomerID", lines["CustomerID"].cast("long").cast("string"))
    found = cancellations.cancellation_matches(lines, sales)
    assert found.where("SaleInvoiceNo = cast(substring(InvoiceNo, 2) as long) - 1").count() == 199_999
