"""Report helpers on small made-up rows."""

import json

from pyspark.sql import functions as F

from wardbook.operators import reporting
from wardbook.sources.model import Model, read_table


def test_whole_month_gate(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert reporting.only_for_whole_month(df, "2024-02-01", "2024-02-29").count() == 1
    assert reporting.only_for_whole_month(df, "2024-02-01", "2024-02-28").count() == 0
    assert reporting.only_for_whole_month(df, "2024-02-02", "2024-03-01").count() == 0


def test_field_filter(spark):
    df = spark.createDataFrame([("sale", 1), ("done", 2), ("cancel", 3)], "state string, n int")
    got = reporting.field_filter(df, [("state", "in", ["sale", "done"]), ("n", ">", 1)])
    assert [r.state for r in got.collect()] == ["done"]


def test_concat_distinct_keeps_first_order(spark):
    df = spark.createDataFrame([(1, 5, "b"), (1, 3, "a"), (1, 7, "b"), (1, 9, None), (2, 1, None)], "k int, o int, v string")
    got = {r.k: r.s for r in df.groupBy("k").agg(reporting.concat_distinct(F.col("v"), F.col("o")).alias("s")).collect()}
    assert got == {1: "a,b", 2: None}


def test_running_sum(spark):
    rows = [("x", i * 7 % 50, i % 4) for i in range(50)] + [("y", 3, 5), ("y", 1, 2)]
    df = spark.createDataFrame(rows, "k string, d int, n int")
    got = reporting.running_sum(df, F.col("n"), ["d"], F.floor(F.col("d") / 8), "so_far", within=["k"])
    assert {(r.k, r.d): r.so_far for r in got.collect()} == {(k, d): sum(n for a, b, n in rows if a == k and b <= d) for k, d, _ in rows}


def test_erp_exports_read_from_json(spark, tmp_path):
    # A made-up ERP export line for the test.
    row = {"erp_order_id": 1, "name": "SO1", "date_order": "2024-01-01T10:00:00", "partner_uuid": "p", "state": "sale",
           "external_order_id": "x", "extra_field": "ignored",
           "order_lines": [{"line_id": 7, "display_name": "item", "qty_invoiced": 1.0, "qty_to_invoice": 0.0}]}
    (tmp_path / "erp_order.json").write_text(json.dumps(row) + "\n")
    df = read_table(spark, str(tmp_path), "erp_order", fmt="json")
    (r,) = df.collect()
    assert r.name == "SO1" and r.order_lines[0].line_id == 7 and r.order_lines[0].external_order_id is None
    m = Model(spark, str(tmp_path), formats={"erp_order": "json"})
    assert m.erp_order.count() == 1


def test_side_by_side_joins_one_row_parts_without_a_cross_join(spark):
    from wardbook.operators.combine import side_by_side, stack

    a = spark.createDataFrame([(3, 4)], "admissions long, discharges long")
    b = spark.createDataFrame([(None,)], "deaths long")
    c = spark.createDataFrame([(7, 4)], "census long, discharges long")
    row = side_by_side(a, b, c)
    assert row.columns == ["admissions", "discharges", "deaths", "census"]
    assert row.collect()[0].asDict() == {"admissions": 3, "discharges": 4, "deaths": None, "census": 7}
    assert "CartesianProduct" not in row._jdf.queryExecution().executedPlan().toString()
    parts = stack(a, c)
    assert parts.columns == ["admissions", "discharges", "census"]
    assert {tuple(r) for r in parts.collect()} == {(None, 4, 7), (3, 4, None)}
