"""The staged CSV scan and the warehouse load on hand-written staged files, with rows the
load must skip."""

from __future__ import annotations

from decimal import Decimal

from orderlake.operators import warehouse

GOOD = "final_batch_aa/ecommerce_clean_20260101-000000.csv"
HEADER = '"order_id","customer_id","order_date","product","quantity","order_amount","payment_status"'


def _lines(spark, files: dict[str, list[str]]):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no bigint, line string")


def test_load_accepts_good_rows_and_rejects_bad_ones(spark):
    lines = _lines(spark, {
        GOOD: [
            HEADER,
            '"O1","CUST-000001","2026-03-05","Echo Dot","2","19.99","success"',
            '"O2","CUST-000002","","Echo Dot","1","","unknown"',  # empty fields load as null
            '"O3","CUST-000003","2026-13-01","Echo Dot","1","1.00","success"',
            '"O4","CUST-000004","2026-03-05","Echo Dot","two","1.00","success"',
            '"O5","CUST-000005","2026-03-05","Echo Dot","1","NaN","success"',
            '"O6","CUST-000006","2026-03-05","Echo Dot","1"',
            '"O7","a ""quoted"", name","2026-03-05","Echo Dot","1","2.345","failed"',
        ],
        "elsewhere/ecommerce_clean_x.csv": [HEADER, '"X","C","2026-03-05","P","1","1.00","s"'],
    })
    accepted = {r["order_id"]: r for r in warehouse.accepted_rows(lines).collect()}
    assert set(accepted) == {"O1", "O2", "O7"}
    assert accepted["O1"]["order_amount"] == Decimal("19.99")
    assert accepted["O2"]["order_date"] is None and accepted["O2"]["order_amount"] is None
    assert accepted["O7"]["customer_id"] == 'a "quoted", name'
    assert accepted["O7"]["order_amount"] == Decimal("2.35")  # half-up to cents
    rejected = {r["line_no"]: r["reason"] for r in warehouse.rejected_rows(lines).collect()}
    assert rejected == {4: "bad_date", 5: "bad_quantity", 6: "bad_amount", 7: "field_count"}

    report = warehouse.load_report(lines).collect()
    assert len(report) == 1  # only paths matching the load pattern count
    assert (report[0]["status"], report[0]["rows_parsed"], report[0]["rows_loaded"],
            report[0]["first_error"]) == ("PARTIALLY_LOADED", 7, 3, "bad_date")


def test_latest_orders_sort_nulls_first_and_rank(spark):
    rows = [("A", None, None, None, None, None, None), ("B", None, "2026-03-05", None, None, None, None),
            ("C", None, "2026-03-05", None, None, None, None), (None, None, "2026-03-04", None, None, None, None)]
    table = spark.createDataFrame(rows, "order_id string, customer_id string, order_date string, product string, "
                                  "quantity bigint, order_amount decimal(12,2), payment_status string")
    table = table.withColumn("order_date", table["order_date"].cast("date"))
    got = [(r["rank"], r["order_id"]) for r in warehouse.latest_orders(table, 3).orderBy("rank").collect()]
    assert got == [(1, "A"), (2, "C"), (3, "B")]
