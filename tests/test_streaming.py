import os
import tempfile

import pyarrow.parquet as pq
from dropledger.plans import standard
from dropledger.sources import tables
from dropledger.streaming import rollups as sr
from dropledger.streaming.sources import table_stream
from tests.compare import assert_same


def test_orders_stream_matches_batch(spark, sf_dir, duck):
    assert assert_same(standard.orders_stream_rollup(spark, sf_dir), duck, sr.ORDERS_STREAM_ROLLUP_SQL) > 0


def test_stops_stream_matches_batch(spark, sf_dir, duck):
    assert assert_same(standard.stops_stream_outcomes(spark, sf_dir), duck, sr.STOPS_STREAM_OUTCOMES_SQL) > 0


def test_streams_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same(standard.orders_stream_rollup(spark, odd_dir), duck_odd, sr.ORDERS_STREAM_ROLLUP_SQL)
    assert_same(standard.stops_stream_outcomes(spark, odd_dir), duck_odd, sr.STOPS_STREAM_OUTCOMES_SQL)


def _split_into_files(src: str, dest_dir: str, name: str, parts: int) -> list[str]:
    """Write the table's rows, in stored order, as `parts` files of a folder table."""
    table = pq.read_table(src)
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder)
    size = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(table.slice(i * size, size), path)
    return paths


def test_restart_resumes_without_loss_or_double_counting(spark, sf_dir, duck):
    staging = tempfile.mkdtemp(prefix="stream-src-")
    held = tempfile.mkdtemp(prefix="stream-held-")
    # later files hold the rows updated last, including late rows for old months
    paths = _split_into_files(f"{sf_dir}/wms_orders.parquet", held, "wms_orders", 4)
    folder = os.path.join(staging, "wms_orders.parquet")
    os.makedirs(folder)
    out = tempfile.mkdtemp(prefix="stream-out-")
    for i, path in enumerate(paths):
        os.link(path, os.path.join(folder, os.path.basename(path)))
        stream = table_stream(spark, staging, "wms_orders", tables.ORDERS_SCHEMA)
        sr.await_all(sr.start_orders_rollup(stream, out))
        if i == 1:
            # a restart with nothing new must change nothing
            sr.await_all(sr.start_orders_rollup(table_stream(spark, staging, "wms_orders", tables.ORDERS_SCHEMA), out))
    assert assert_same(sr.read_orders_rollup(spark, out), duck, sr.ORDERS_STREAM_ROLLUP_SQL) > 0
    batches = os.listdir(os.path.join(out, "sums"))
    assert len([b for b in batches if b.startswith("batch_id=")]) == 4


def test_compaction_keeps_the_result(spark, sf_dir, duck):
    staging = tempfile.mkdtemp(prefix="stream-src-")
    held = tempfile.mkdtemp(prefix="stream-held-")
    paths = _split_into_files(f"{sf_dir}/wms_stops.parquet", held, "wms_stops", 3)
    folder = os.path.join(staging, "wms_stops.parquet")
    os.makedirs(folder)
    out = tempfile.mkdtemp(prefix="stream-out-")
    order_paths = _split_into_files(f"{sf_dir}/wms_orders.parquet", held, "wms_orders", 3)
    order_folder = os.path.join(staging, "wms_orders.parquet")
    os.makedirs(order_folder)
    order_out = tempfile.mkdtemp(prefix="stream-out-")
    for i in range(3):
        os.link(paths[i], os.path.join(folder, os.path.basename(paths[i])))
        os.link(order_paths[i], os.path.join(order_folder, os.path.basename(order_paths[i])))
        sr.await_all([sr.start_stop_outcomes(table_stream(spark, staging, "wms_stops", tables.STOPS_SCHEMA), out)])
        sr.await_all(sr.start_orders_rollup(table_stream(spark, staging, "wms_orders", tables.ORDERS_SCHEMA),
                                            order_out))
        if i == 1:
            assert sr.compact_stop_outcomes(spark, out) == 1
            assert sr.compact_orders_rollup(spark, order_out) == 1
    assert assert_same(sr.read_stop_outcomes(spark, out), duck, sr.STOPS_STREAM_OUTCOMES_SQL) > 0
    assert assert_same(sr.read_orders_rollup(spark, order_out), duck, sr.ORDERS_STREAM_ROLLUP_SQL) > 0
    sr.compact_stop_outcomes(spark, out)
    sr.compact_orders_rollup(spark, order_out)
    assert assert_same(sr.read_stop_outcomes(spark, out), duck, sr.STOPS_STREAM_OUTCOMES_SQL) > 0
    assert assert_same(sr.read_orders_rollup(spark, order_out), duck, sr.ORDERS_STREAM_ROLLUP_SQL) > 0


def test_running_queries_compact_their_batches(spark, sf_dir, duck, monkeypatch):
    monkeypatch.setattr(sr, "COMPACT_EVERY", 2)
    source, out = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-out-")
    _split_into_files(f"{sf_dir}/wms_stops.parquet", source, "wms_stops", 4)
    # less than a file, so each file is a batch
    stream = table_stream(spark, source, "wms_stops", tables.STOPS_SCHEMA, batch_bytes=1)
    sr.await_all([sr.start_stop_outcomes(stream, out)])
    assert {f for f in os.listdir(f"{out}/compacted") if f.startswith("upto=")} == {"upto=0", "upto=2"}
    assert assert_same(sr.read_stop_outcomes(spark, out), duck, sr.STOPS_STREAM_OUTCOMES_SQL) > 0
