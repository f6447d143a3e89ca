"""Values that used to stop a job or change a result."""

import pytest
from pyspark.sql import functions as F

from servicebay.context import Tables
from servicebay.operators.line_items import _quantity_text
from servicebay.plans import analytics, console


def test_correlation_of_a_constant_is_null(spark, small_dir, monkeypatch):
    one_year = Tables(spark, small_dir).base.where(F.year("invoice_date") == 2024)
    monkeypatch.setattr(Tables, "base", property(lambda self: one_year))
    rows = {(r.var_x, r.var_y): r.correlation for r in analytics.metric_correlations(spark, small_dir).collect()}
    assert rows["total", "year"] is None and rows["year", "year"] is None
    assert rows["total", "total"] == 1.0 and rows["total", "discount"] is not None


def test_quantities_keep_plain_text(spark):
    q = spark.createDataFrame([(0.0005,), (12345678.5,), (3.0,), (100.0,), (0.0,)], "q double")
    assert [r[0] for r in q.select(_quantity_text(F.col("q"))).collect()] == ["0.0005", "12345678.5", "3", "100", "0"]


def test_console_refuses_writes(spark, small_dir):
    spark.sql("create table if not exists console_target (a int) using parquet")
    with pytest.raises(Exception, match="(?i)syntax|parse"):
        console.run_sql(Tables(spark, small_dir), "WITH q AS (SELECT 1 a) INSERT INTO console_target SELECT a FROM q")
    assert spark.table("console_target").count() == 0
