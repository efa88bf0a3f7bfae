"""Streams equal their batch counterparts, including across a restart from the checkpoint."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from oracle import data_dir
from syncframe.plans.expense import EMPLOYMENT_COLS, desired_users, plan_users
from syncframe.sources.tables import read_table
from syncframe.streaming.change_feed import change_stream_sync, latest_change_per_key
from syncframe.streaming.run_summary import counts_per_run_day, run_summary_stream, with_rate


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split(src: Path, name: str, dest: Path, parts: int) -> list[Path]:
    """Write the table as `parts` files, newest rows first, so older changes arrive late."""
    table = pq.read_table(src / f"{name}.parquet")
    table = table.sort_by([("row_no", "descending")])
    size = -(-table.num_rows // parts)
    out = []
    for i in range(parts):
        p = dest / f"{name}_{i}.parquet"
        pq.write_table(table.slice(i * size, size), p)
        out.append(p)
    return out


@pytest.fixture
def feed(tmp_path):
    src = Path(data_dir("odd"))
    staged = tmp_path / "staged"
    staged.mkdir()
    landing = tmp_path / "landing"
    landing.mkdir()
    for name in ("person", "expense_target", "employment"):
        shutil.copy(src / f"{name}.parquet", landing / f"{name}.parquet")
    files = _split(src, "employment", staged, 3) + _split(src, "outcomes", staged, 3)
    return src, landing, files, tmp_path


def _batch_plan(spark, base):
    emp = read_table(spark, base, "employment").select(*EMPLOYMENT_COLS)
    cur = latest_change_per_key(emp).select(*EMPLOYMENT_COLS)
    plan = plan_users(desired_users(cur, read_table(spark, base, "person")), read_table(spark, base, "expense_target"))
    return plan.select("employee_number", "company_id", "email", "action", "target_id")


def test_change_stream_restart_equals_batch(spark, feed):
    src, landing, files, tmp = feed
    # the full table lands first as employment.parquet; split copies arrive later as resends
    state = tmp / "state"
    first = _rows(change_stream_sync(spark, str(landing), str(state)))
    assert first == _rows(_batch_plan(spark, str(src)))
    for f in files[:3]:
        shutil.copy(f, landing / f.name)
    resumed = _rows(change_stream_sync(spark, str(landing), str(state)))
    assert resumed == first
    # both runs left a user snapshot in which every created user can be found by employee number
    snapshots = sorted((state / "snapshots").glob("batch=*"))
    assert len(snapshots) == 2
    created = {r[0] for r in first if r[3] == "create"}
    for path in snapshots:
        users = spark.read.parquet(*map(str, path.glob("attempt=*")))
        assert created <= {r.external_id for r in users.select("external_id").collect()}


def test_change_stream_in_pieces_equals_batch(spark, feed):
    src, landing, files, tmp = feed
    (landing / "employment.parquet").unlink()
    state = tmp / "state"
    shutil.copy(files[0], landing / files[0].name)
    change_stream_sync(spark, str(landing), str(state))
    for f in files[1:3]:
        shutil.copy(f, landing / f.name)
    resumed = _rows(change_stream_sync(spark, str(landing), str(state)))
    assert resumed == _rows(_batch_plan(spark, str(src)))


def test_a_run_reads_merged_changes_and_not_past_batches(spark, feed):
    src, landing, files, tmp = feed
    (landing / "employment.parquet").unlink()
    state = tmp / "state"
    shutil.copy(files[0], landing / files[0].name)
    change_stream_sync(spark, str(landing), str(state))
    shutil.rmtree(state / "changes" / "batch=0")  # the next run does without it
    for f in files[1:3]:
        shutil.copy(f, landing / f.name)
    assert _rows(change_stream_sync(spark, str(landing), str(state))) == _rows(_batch_plan(spark, str(src)))


def test_run_summary_stream_equals_batch(spark, feed):
    src, landing, files, tmp = feed
    state = tmp / "summary"
    shutil.copy(files[3], landing / files[3].name)
    run_summary_stream(spark, str(landing), str(state))
    for f in files[4:]:
        shutil.copy(f, landing / f.name)
    got = _rows(run_summary_stream(spark, str(landing), str(state)))
    assert got == _rows(with_rate(counts_per_run_day(read_table(spark, str(src), "outcomes"))))


def test_small_files_share_a_batch(spark, feed):
    src, landing, files, tmp = feed
    for f in files[3:]:
        shutil.copy(f, landing / f.name)
    got = _rows(run_summary_stream(spark, str(landing), str(tmp / "summary")))
    assert got == _rows(with_rate(counts_per_run_day(read_table(spark, str(src), "outcomes"))))
    assert len(list((tmp / "summary" / "updates").glob("batch=*"))) == 1


def test_batch_versions_are_written_once(spark, tmp_path):
    from syncframe.streaming.versions import committed_versions, write_batch_version

    root = str(tmp_path / "versions")
    write_batch_version(spark.createDataFrame([(1,)], "v int"), root, 0)
    write_batch_version(spark.createDataFrame([(2,)], "v int"), root, 0)  # a replay of batch 0 writes nothing
    # an attempt that died before committing leaves a folder without its _SUCCESS marker
    broken = tmp_path / "versions" / "batch=1" / "attempt=0"
    broken.mkdir(parents=True)
    (broken / "part-0.parquet").write_bytes(b"")
    write_batch_version(spark.createDataFrame([(3,)], "v int"), root, 1)
    versions = committed_versions(spark, root)
    assert sorted(versions) == [0, 1]
    assert [r.v for r in spark.read.parquet(versions[0]).collect()] == [1]
    assert [r.v for r in spark.read.parquet(versions[1]).collect()] == [3]


def test_streams_read_tables_of_several_files(spark, tmp_path):
    base = data_dir("sf0.001")
    for name in ("employment", "person", "expense_target", "outcomes"):
        read_table(spark, base, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (change_stream_sync, run_summary_stream):
        want = sorted((tuple(r) for r in job(spark, base).collect()), key=repr)
        assert sorted((tuple(r) for r in job(spark, str(tmp_path), files_per_batch=3).collect()), key=repr) == want
