import pytest


def test_repack_round_trip(spark, odd_dir):
    """Exploding the repacked strings gives back every fact to the cent."""
    from pyspark.sql import functions as F

    from servicebay.context import Tables
    from servicebay.operators.line_items import line_item_facts, repack_line_items
    t = Tables(spark, odd_dir)
    facts = t.facts
    packed = repack_line_items(facts)
    again = line_item_facts(
        packed.select("invoice_id", F.col("packed").alias("line_items"),
                      F.lit(None).cast("date").alias("invoice_date"),
                      F.lit(None).cast("int").alias("branch_id"),
                      F.lit(None).cast("bigint").alias("customer_id"),
                      F.lit(None).cast("bigint").alias("vehicle_id")), t.catalog)
    key = ["invoice_id", "pos"]
    a = facts.select(*key, "service_id", "quantity", F.round("subtotal", 2).alias("s"))
    b = again.select(*key, "service_id", "quantity", F.round("subtotal", 2).alias("s"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = {r["invoice_id"]: r["line_count"] for r in packed.collect()}
    assert sum(counts.values()) == facts.count()


def test_explosion_on_made_up_tokens(spark):
    """Hand-written packed strings (made up for the test) cover every default rule."""
    import datetime as dt

    from servicebay.operators.line_items import line_item_facts, line_items_view
    cur = spark.createDataFrame(
        [(1, 1, 10, 100, dt.date(2024, 1, 5), " 7 : 2 :10.50 ;;8:x:3;9:1;7;", "paid"),
         (2, 1, 10, 100, dt.date(2024, 1, 6), None, "paid"),
         (3, 1, 10, 100, dt.date(2024, 1, 7), " ; ", "paid"),
         (4, 1, 10, 100, None, "7:1.5:1:2", "paid")],
        "invoice_id long, branch_id int, customer_id long, vehicle_id long, invoice_date date, "
        "line_items string, status string")
    cat = spark.createDataFrame([(7, "Oil", 4.0), (9, "Tyre", None)],
                                "service_id long, service_name string, base_price double")
    facts = {(r["invoice_id"], r["pos"]): r for r in line_item_facts(cur, cat).collect()}
    assert set(facts) == {(1, 1), (1, 2), (1, 3), (1, 4), (4, 1)}
    assert (facts[(1, 1)]["quantity"], facts[(1, 1)]["subtotal"]) == (2.0, 10.5)
    assert (facts[(1, 2)]["service"], facts[(1, 2)]["quantity"], facts[(1, 2)]["subtotal"]) == ("8", 1.0, 3.0)
    assert (facts[(1, 3)]["quantity"], facts[(1, 3)]["subtotal"]) == (1.0, 0.0)
    assert (facts[(1, 4)]["quantity"], facts[(1, 4)]["subtotal"]) == (1.0, 0.0)
    assert facts[(4, 1)]["subtotal"] == 6.0  # "1:2" is no number: 4.0 x 1.5
    view = line_items_view(cur, cat).collect()
    empty = [r for r in view if r["invoice_id"] in (2, 3)]
    assert len(empty) == 2 and all(r["pos"] is None and r["service"] is None for r in empty)
