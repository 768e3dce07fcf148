"""Streaming jobs equal their batch counterparts, across restarts and out-of-order files."""

import os
import shutil
import time

import pyarrow.parquet as pq

from devicetrends import jobs
from devicetrends.plans.cleaning import clean_checkins
from devicetrends.plans.deliveries import current_totals
from devicetrends.plans.matrix import weekly_matrix
from devicetrends.sources.checkins import read_totals
from devicetrends.sources.extracts import load_checkin_files, loaded_with_files
from devicetrends.streaming.extract_stream import read_current, read_loaded, read_quarantine, run_extract_stream
from devicetrends.streaming.matrix_stream import read_stream_matrix, run_weekly_matrix_stream


def _split(table_path, out_dir, parts, sort_by=None, descending=False):
    """Write a table as ``parts`` Parquet files, optionally ordered to make rows arrive late."""
    table = pq.read_table(table_path)
    if sort_by:
        table = table.sort_by([(sort_by, "descending" if descending else "ascending")])
    os.makedirs(out_dir, exist_ok=True)
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), name)
        names.append(name)
    return names


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _deliver(paths, source):
    """Copy prepared files into a stream's source folder, as if they arrived now."""
    os.makedirs(source, exist_ok=True)
    for p in paths:
        shutil.copy(p, os.path.join(source, os.path.basename(p)))


def test_matrix_stream_with_late_rows_and_restart(spark, sf001, scratch):
    source = os.path.join(scratch, "checkins")
    # Newest weeks first, so older weeks arrive in later batches.
    parts = _split(f"{sf001}/weekly_checkins.parquet", os.path.join(scratch, "prepared"), 5, "week_end", True)
    _deliver(parts[:2], source)
    state = os.path.join(scratch, "state")
    run_weekly_matrix_stream(spark, source, state, max_files_per_trigger=1)
    _deliver(parts[2:], source)
    path = run_weekly_matrix_stream(spark, source, state, max_files_per_trigger=1)
    expected = weekly_matrix(clean_checkins(read_totals(spark, f"{sf001}/weekly_checkins.parquet")))
    assert _same(read_stream_matrix(spark, path), expected)


def test_extract_stream_out_of_order_with_restart(spark, odd_dir, scratch):
    files_src = os.path.join(scratch, "files")
    lines_src = os.path.join(scratch, "lines")
    prepared = os.path.join(scratch, "prepared")
    file_parts = _split(f"{odd_dir}/checkin_files.parquet", f"{prepared}/files", 3, "delivered_at", True)
    line_parts = _split(f"{odd_dir}/checkin_lines.parquet", f"{prepared}/lines", 4, "file_id", True)
    _deliver(file_parts[:1], files_src)
    _deliver(line_parts[:2], lines_src)
    state = os.path.join(scratch, "state")
    run_extract_stream(spark, files_src, lines_src, state, with_current_totals=True, max_files_per_trigger=1)
    _deliver(file_parts[1:], files_src)
    _deliver(line_parts[2:], lines_src)
    store = run_extract_stream(
        spark, files_src, lines_src, state, with_current_totals=True, max_files_per_trigger=1
    )
    files = spark.read.parquet(f"{odd_dir}/checkin_files.parquet")
    lines = spark.read.parquet(f"{odd_dir}/checkin_lines.parquet")
    loaded, rejected = load_checkin_files(files, lines)
    assert _same(read_loaded(spark, store), loaded)
    assert _same(read_quarantine(spark, store), rejected)
    assert _same(read_current(spark, store), current_totals(loaded_with_files(loaded, files)))


def test_stream_jobs_rerun_without_double_counting(spark, sf0001):
    first = jobs.weekly_matrix_stream(spark, sf0001).collect()
    again = jobs.weekly_matrix_stream(spark, sf0001).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert sorted(map(tuple, again)) == sorted(map(tuple, jobs.weekly_matrix(spark, sf0001).collect()))


def test_files_dated_a_month_back_are_read(spark, sf0001, odd_dir, scratch):
    month_ago = time.time() - 30 * 86_400
    source, state = os.path.join(scratch, "checkins"), os.path.join(scratch, "state")
    parts = _split(f"{sf0001}/weekly_checkins.parquet", os.path.join(scratch, "prepared"), 2)
    tables = ("checkin_files", "checkin_lines")
    extracts = {t: _split(f"{odd_dir}/{t}.parquet", os.path.join(scratch, "prepared", t), 2, "file_id") for t in tables}
    for i in range(2):
        for files, folder in [(parts, source), *((extracts[t], os.path.join(scratch, t)) for t in tables)]:
            _deliver(files[i : i + 1], folder)
            if i:
                os.utime(os.path.join(folder, os.path.basename(files[i])), (month_ago, month_ago))
        path = run_weekly_matrix_stream(spark, source, os.path.join(state, "matrix"))
        store = run_extract_stream(spark, *(os.path.join(scratch, t) for t in tables), os.path.join(state, "extracts"))
    expected = weekly_matrix(clean_checkins(read_totals(spark, f"{sf0001}/weekly_checkins.parquet")))
    assert _same(read_stream_matrix(spark, path), expected)
    loaded, _ = load_checkin_files(*(spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in tables))
    assert _same(read_loaded(spark, store), loaded)


def test_streams_start_before_any_file_arrives(spark, sf0001, scratch):
    source = os.path.join(scratch, "checkins")
    os.makedirs(source)
    state = os.path.join(scratch, "state")
    path = run_weekly_matrix_stream(spark, source, state)
    assert read_stream_matrix(spark, path).count() == 0
    _deliver([f"{sf0001}/weekly_checkins.parquet"], source)
    path = run_weekly_matrix_stream(spark, source, state)
    expected = weekly_matrix(clean_checkins(read_totals(spark, f"{sf0001}/weekly_checkins.parquet")))
    assert _same(read_stream_matrix(spark, path), expected)


def test_replayed_batch_gives_the_same_tables(spark, odd_dir, scratch):
    # Run each batch twice, as a restart after a failure inside foreachBatch would.
    from devicetrends.streaming import extract_stream

    calls = []
    original = extract_stream.process_batch

    def twice(spark_, store, batch, epoch_id, with_current_totals):
        calls.append(epoch_id)
        batch = batch.persist()
        original(spark_, store, batch, epoch_id, with_current_totals)
        original(spark_, store, batch, epoch_id, with_current_totals)
        batch.unpersist()

    extract_stream.process_batch = twice
    try:
        prepared = os.path.join(scratch, "prepared")
        files_src, lines_src = os.path.join(scratch, "files"), os.path.join(scratch, "lines")
        _deliver(_split(f"{odd_dir}/checkin_files.parquet", f"{prepared}/files", 2, "delivered_at", True), files_src)
        _deliver(_split(f"{odd_dir}/checkin_lines.parquet", f"{prepared}/lines", 2, "file_id", False), lines_src)
        store = run_extract_stream(
            spark, files_src, lines_src, os.path.join(scratch, "state"), with_current_totals=True, max_files_per_trigger=1
        )
    finally:
        extract_stream.process_batch = original
    assert len(calls) >= 2
    files = spark.read.parquet(f"{odd_dir}/checkin_files.parquet")
    loaded, _ = load_checkin_files(files, spark.read.parquet(f"{odd_dir}/checkin_lines.parquet"))
    assert _same(read_loaded(spark, store), loaded)
    assert _same(read_current(spark, store), current_totals(loaded_with_files(loaded, files)))
