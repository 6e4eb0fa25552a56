import re

from fixtures import edge_lines
from tillroll.operators.cleaning import clean_lines, raw_lines, sale_lines
from tillroll.operators.sales import approx_country_sales


def test_customers_are_estimated_per_country_and_not_per_order(spark):
    found = approx_country_sales(sale_lines(clean_lines(raw_lines(edge_lines(spark)))))
    plan = found._jdf.queryExecution().executedPlan().toString()
    keys = [re.search(r"keys=\[([^\]]*)\]", line)[1] for line in plan.splitlines() if "approx_count_distinct" in line]
    assert keys and all("InvoiceNo" not in k for k in keys)
    assert {r["Country"]: (r["Orders"], r["CustomersEstimate"]) for r in found.collect()}["FR"] == (1, 1)
