import datetime as dt
import tempfile

from servicebay.streaming.activity import alerts, closed_days, daily_activity, watch_activity

SCHEMA = "event_id long, ts timestamp, event_type string, value double"


def event(i, day, hour, kind, value):
    return i, dt.datetime(2024, 1, day, hour), kind, value


def test_late_and_repeated_events_across_restarts(spark):
    folder = tempfile.mkdtemp(prefix="activity-")
    source, target = f"{folder}/events", f"{folder}/out"
    schema = spark.createDataFrame([], SCHEMA).schema
    # Made-up events: a copy that comes again, one id for two events, a late row, missing values and times.
    deliveries = [
        [event(1, 1, 9, "a", 10.0), event(2, 1, 10, "a", 5.0), event(3, 1, 11, None, None), (4, None, "a", 99.0)],
        [event(1, 1, 9, "a", 10.0), event(1, 2, 9, "a", 6.0), event(5, 1, 23, "a", 5.0)],
        [event(6, 9, 1, "a", 6.0)],
        [event(7, 1, 12, "a", 1000.0), event(8, 10, 1, "a", 1.0), event(8, 10, 1, "a", 1.0)],
    ]
    for rows in deliveries:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        watch_activity(spark, source, schema, target)
        watch_activity(spark, source, schema, target)  # nothing new: nothing changes
    got = {(r.day.day, r.event_type): tuple(r)[2:] for r in daily_activity(spark, source, schema, target).collect()}
    assert got == {(1, "a"): (3, 20.0, False), (1, None): (1, 0.0, False), (2, "a"): (1, 6.0, True),
                   (9, "a"): (1, 6.0, False), (10, "a"): (1, 1.0, True)}
    assert sorted(r.day.day for r in closed_days(spark, target).collect()) == [1, 1, 2]
    assert [(r.day.day, r.event_type) for r in alerts(spark, target).collect()] == [(2, "a")]
