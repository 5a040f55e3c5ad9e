import datetime as dt
import os
import tempfile


from orrery.sources.tables import SCHEMAS
from orrery.streaming import aggregates as A
from orrery.streaming.sinks import VersionedSink
from orrery.streaming.upsert import CurrentRatings, merge_in_batches


def _ts(day, hour=0):
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=day, hours=hour)


# Made-up rating events for the test: a repeat, a late event, a re-rating, invalid values.
EVENTS = [
    (1, 10, 4.0, _ts(0), _ts(0, 1)),
    (1, 10, 4.0, _ts(0), _ts(0, 1)),      # exact repeat
    (2, 10, 5.0, _ts(1), _ts(1, 2)),
    (1, 10, 2.0, _ts(3), _ts(3, 1)),      # re-rating, later
    (3, 11, 3.0, None, _ts(3, 5)),        # no rated_at
    (4, 11, 4.5, _ts(3), _ts(3, 6)),      # invalid rating
    (5, 12, None, _ts(4), _ts(4, 1)),     # null rating
    (2, 11, 1.0, _ts(0), _ts(90)),        # arrives months late
    (1, 10, 3.0, _ts(1), _ts(95)),        # late and older than the current event
]


def _stage(spark, rows, root, start):
    df = spark.createDataFrame(rows, SCHEMAS["ratings"])
    for i, chunk in enumerate([rows[j:j + 3] for j in range(0, len(rows), 3)]):
        spark.createDataFrame(chunk, SCHEMAS["ratings"]).coalesce(1).write.parquet(
            os.path.join(root, f"chunk={start + i:04d}"))
    return df


def test_daily_counts_stream_restarts_without_loss(spark):
    root = tempfile.mkdtemp(prefix="orrery-stream-")
    src, ckpt, sink = (os.path.join(root, p) for p in ("src", "ckpt", "sink"))
    _stage(spark, EVENTS[:6], src, 0)
    A.run_daily_item_counts(spark, src, ckpt, sink)
    _stage(spark, EVENTS[6:], src, 10)
    got = A.run_daily_item_counts(spark, src, ckpt, sink)
    again = A.run_daily_item_counts(spark, src, ckpt, sink)
    batch = A.daily_item_counts(spark.createDataFrame(EVENTS, SCHEMAS["ratings"]))
    want = sorted(tuple(r) for r in batch.select("item_id", "day", "n_ratings", "sum_rating").collect())
    assert sorted(tuple(r) for r in got.select("item_id", "day", "n_ratings", "sum_rating").collect()) == want
    assert sorted(tuple(r) for r in again.select("item_id", "day", "n_ratings", "sum_rating").collect()) == want
    assert (10, dt.date(2020, 1, 1), 1, 4.0) in want


def test_upsert_is_idempotent_and_order_free(spark):
    df = spark.createDataFrame(EVENTS, SCHEMAS["ratings"])
    state = tempfile.mkdtemp(prefix="orrery-upsert-")
    by_day = merge_in_batches(spark, df, os.path.join(state, "a"), "yyyy-MM-dd")
    by_year = merge_in_batches(spark, df, os.path.join(state, "b"), "yyyy")
    rerun = merge_in_batches(spark, df, os.path.join(state, "a"), "yyyy-MM-dd")
    rows = sorted(tuple(r) for r in by_day.collect())
    assert rows == sorted(tuple(r) for r in by_year.collect()) == sorted(tuple(r) for r in rerun.collect())
    cur = {(r[0], r[1]): r for r in rows}
    assert cur[(1, 10)][2] == 2.0 and cur[(1, 10)][4] == 3   # late older event does not replace
    assert cur[(3, 11)][3] is None and (4, 11) not in cur and (5, 12) not in cur
    target = CurrentRatings(spark, os.path.join(state, "a"))
    first = target.commits()[0]["batch_id"]
    assert target.merge(first, df) is False


def test_station_totals_batch_equals_definition(spark, sf001):
    from orrery.plans import bikes_sql
    from orrery.sources.tables import read_table
    from tests.oracle import assert_same_rows
    out = A.station_daily_totals(read_table(spark, sf001, "bike_hours"))
    assert_same_rows(out, sf001, bikes_sql.STATION_DAILY)


def test_events_in_any_order_are_counted_once(spark):
    root = tempfile.mkdtemp(prefix="orrery-stream-")
    src, ckpt, sink = (os.path.join(root, p) for p in ("src", "ckpt", "sink"))
    # Made-up events: the second file was loaded months before the first, the third repeats an event.
    for n, rows in enumerate([[(1, 7, 5.0, _ts(1), _ts(200))], [(2, 7, 3.0, _ts(1), _ts(1))],
                              [(2, 7, 3.0, _ts(1), _ts(1)), (3, 7, 1.0, _ts(1), _ts(90))]]):
        _stage(spark, rows, src, n)
        got = A.run_daily_item_counts(spark, src, ckpt, sink)
    assert [tuple(r)[2:4] for r in got.collect()] == [(3, 9.0)]


def test_upsert_takes_new_events_of_a_merged_period_and_other_batch_bounds(spark):
    df = spark.createDataFrame(EVENTS, SCHEMAS["ratings"])
    state = os.path.join(tempfile.mkdtemp(prefix="orrery-upsert-"), "a")
    merge_in_batches(spark, df.where("user_id <> 2"), state, "yyyy")
    grown = merge_in_batches(spark, df, state, "yyyy-MM")
    whole = merge_in_batches(spark, df, state + "-whole", "yyyy-MM-dd")
    assert sorted(map(tuple, grown.collect())) == sorted(map(tuple, whole.collect()))


def test_upsert_reads_its_events_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    events = spark.createDataFrame(EVENTS, SCHEMAS["ratings"]).mapInArrow(counted, SCHEMAS["ratings"])
    state = os.path.join(tempfile.mkdtemp(prefix="orrery-upsert-"), "a")
    merged = merge_in_batches(spark, events, state, "yyyy-MM-dd HH:mm")
    assert len(CurrentRatings(spark, state).commits()) == 6
    assert merged.count() == 4 and read.value == len(EVENTS)


def test_upsert_keeps_null_ids_and_skips_events_without_arrival(spark):
    # Made-up events: repeats, missing ids, and one that has no time of arrival.
    rows = [(None, 1, 4.0, None, _ts(1)), (None, 1, 4.0, None, _ts(1)), (None, 1, 2.0, _ts(0), _ts(400)),
            (2, None, 5.0, _ts(0), _ts(1)), (3, 1, 5.0, _ts(0), None)]
    state = os.path.join(tempfile.mkdtemp(prefix="orrery-upsert-"), "a")
    df = spark.createDataFrame(rows, SCHEMAS["ratings"])
    for _ in range(2):
        got = merge_in_batches(spark, df, state)
        assert sorted(map(tuple, got.collect()), key=str) == [
            (2, None, 5.0, _ts(0), 1, _ts(1)), (None, 1, 2.0, _ts(0), 2, _ts(400))]


def test_sink_looks_up_its_commits_in_one_job(spark):
    sink = VersionedSink(os.path.join(tempfile.mkdtemp(prefix="orrery-sink-"), "a"))
    os.makedirs(sink.commits)  # as a crash within the first commit leaves it
    assert sink.current(spark, ["k"]) is None
    rows = spark.createDataFrame([(1, 10), (None, 20)], "k long, v long")
    sink.write_batch(rows, 0)
    context, jobs = spark.sparkContext, {}
    for step, batch in [("new", 1), ("replayed", 1)]:
        context.setJobGroup(step, step)
        sink.write_batch(rows.selectExpr("k", "v + 1 AS v"), batch)
        jobs[step] = len(context.statusTracker().getJobIdsForGroup(step))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs == {"new": 3, "replayed": 1}  # look up, write the rows, write the commit
    assert sorted(map(tuple, sink.current(spark, ["k"]).collect()), key=str) == [(1, 11), (None, 21)]
