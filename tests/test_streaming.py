"""Streaming totals equal the batch totals, survive restarts and take late files."""

from __future__ import annotations

import datetime as dt
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from millwright.plans import machines
from millwright.streaming import (
    anomaly_episodes_stream,
    daily_anomaly_counts,
    machine_output_stream,
    run_update_stream,
    sensor_anomaly_rate_stream,
    stream_table,
)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_and_restart_does_not_double_count(spark, small_dir, tmp_path):
    state = str(tmp_path / "state")
    first = _rows(sensor_anomaly_rate_stream(spark, small_dir, state_dir=state))
    again = _rows(sensor_anomaly_rate_stream(spark, small_dir, state_dir=state))
    batch = _rows(machines.daily_anomaly_rate(spark.read.parquet(f"{small_dir}/sensor_readings.parquet")))
    assert first == batch == again


def test_files_arriving_later_including_late_rows(spark, small_dir, tmp_path):
    table = pq.read_table(f"{small_dir}/sensor_readings.parquet").sort_by("reading_id")
    feed = tmp_path / "feed"
    (feed / "sensor_readings.parquet").mkdir(parents=True)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), str(feed / "sensor_readings.parquet" / "part-0.parquet"))
    state = str(tmp_path / "state")
    sensor_anomaly_rate_stream(spark, str(feed), state_dir=state)
    # the second file, in arrival order, also carries one reading nine days behind the newest one
    newest = table.slice(0, half).column("reading_ts").to_pylist()
    late = table.slice(0, 1).to_pylist()[0]
    late.update(reading_id=10**9, reading_ts=max(newest) - dt.timedelta(days=9), is_anomaly=1)
    rest = pa.concat_tables([table.slice(half), pa.Table.from_pylist([late], schema=table.schema)])
    pq.write_table(rest, str(feed / "sensor_readings.parquet" / "part-1.parquet"))
    after = _rows(sensor_anomaly_rate_stream(spark, str(feed), state_dir=state))
    everything = spark.read.parquet(str(feed / "sensor_readings.parquet"))
    assert after == _rows(machines.daily_anomaly_rate(everything))


def test_many_batches_that_each_cover_the_whole_period(spark, small_dir, tmp_path):
    table = pq.read_table(f"{small_dir}/sensor_readings.parquet")
    newest = max(table.column("reading_ts").to_pylist())
    late = table.slice(0, 1).to_pylist()[0] | {"reading_id": 10**9, "reading_ts": newest - dt.timedelta(days=10)}
    feed = tmp_path / "feed" / "sensor_readings.parquet"
    feed.mkdir(parents=True)
    for i in range(5):
        pq.write_table(table.take(list(range(i, table.num_rows, 5))), str(feed / f"part-{i}.parquet"))
    pq.write_table(pa.Table.from_pylist([late], schema=table.schema), str(feed / "part-9.parquet"))
    counts = daily_anomaly_counts(stream_table(spark, str(feed.parent), "sensor_readings", max_files_per_trigger=1))
    state = str(tmp_path / "state")
    run_update_stream(counts, f"{state}/updates", f"{state}/checkpoint")
    streamed = sensor_anomaly_rate_stream(spark, str(feed.parent), state_dir=state)
    assert _rows(streamed) == _rows(machines.daily_anomaly_rate(spark.read.parquet(str(feed))))


def test_machine_output_stream_restart(spark, small_dir, tmp_path):
    state = str(tmp_path / "out")
    first = _rows(machine_output_stream(spark, small_dir, state_dir=state))
    shutil.copytree(state, str(tmp_path / "copy"))
    again = _rows(machine_output_stream(spark, small_dir, state_dir=str(tmp_path / "copy")))
    logs = spark.read.parquet(f"{small_dir}/production_logs.parquet")
    assert first == again
    assert sum(r[-1] for r in first) == logs.count()


def test_rewritten_input_file_is_a_new_stream(spark, small_dir, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    table = pq.read_table(f"{small_dir}/sensor_readings.parquet")
    pq.write_table(table.slice(0, 100), str(feed / "sensor_readings.parquet"))
    first = sensor_anomaly_rate_stream(spark, str(feed))
    assert sum(r.total_readings for r in first.collect()) == 100
    pq.write_table(table.slice(0, 300), str(feed / "sensor_readings.parquet"))
    second = sensor_anomaly_rate_stream(spark, str(feed))
    assert sum(r.total_readings for r in second.collect()) == 300


def test_late_anomalies_join_and_lengthen_episodes(spark, small_dir, tmp_path):
    schema = pq.read_schema(f"{small_dir}/sensor_readings.parquet")
    feed = tmp_path / "sensor_readings.parquet"
    feed.mkdir()
    noon, hour, late = dt.datetime(2024, 3, 31, 12), dt.timedelta(hours=1), dt.timedelta(microseconds=1)

    def arrive(name, *rows):
        readings = [{"machine_id": m, "reading_ts": at, "is_anomaly": a} for m, at, a in rows]
        pq.write_table(pa.Table.from_pylist(readings, schema=schema), str(feed / name))
        return _rows(anomaly_episodes_stream(spark, str(tmp_path), str(tmp_path / "state")))

    arrive("part-0.parquet", (1, noon, 0), (1, noon, None))
    first = arrive(
        "part-1.parquet",
        (1, noon, 1),
        (1, noon + 8 * hour, 1),  # eight hours later: still the same episode
        (1, noon + 4 * hour, 0),
        (1, noon + 16 * hour + late, 1),  # just over eight hours: another one
        (2, noon, 1),
        (2, noon, 1),
    )
    other = (2, noon, noon, 0, 2)
    assert first == [(1, noon, noon + 8 * hour, 28_800, 2), (1, noon + 16 * hour + late, noon + 16 * hour + late, 0, 1), other]
    joined = arrive("part-2.parquet", (1, noon + 240 * hour, 1), (1, noon + 12 * hour, 1))
    assert joined == [(1, noon, noon + 16 * hour + late, 57_600, 4), (1, noon + 240 * hour, noon + 240 * hour, 0, 1), other]
    again = anomaly_episodes_stream(spark, str(tmp_path), str(tmp_path / "state"))
    assert _rows(again) == joined
