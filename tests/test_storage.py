import os
import threading
import time
from types import SimpleNamespace

import pytest

from tableferry import Ledger, Refused, TransientError, read_folder
from tableferry.sources.folders import arrow_path, write_folder
from tableferry.storage.files import Location
from tableferry.storage.lock import writer_lock
from tableferry.storage.scratch import scratch_space, shared_folder


def test_scratch_space_is_created_in_shared_folder_and_removed_on_exit(spark):
    shared_dir = shared_folder(spark)
    assert str(shared_dir).endswith(spark.conf.get("spark.checkpoint.dir"))
    initial_entries = shared_dir.listing().keys()
    with pytest.raises(ZeroDivisionError), scratch_space(spark) as scratch:
        assert scratch.stage(spark.range(5)).count == 5
        assert len(shared_dir.listing().keys() - initial_entries) == 1
        raise ZeroDivisionError
    assert shared_dir.listing().keys() == initial_entries


def test_cluster_without_shared_folder_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(Refused, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_replacement_restores_previous_contents(spark, tmp_path):
    folder = Location(spark, str(tmp_path / "folder"))
    (folder / "file").write_text("earlier")
    with pytest.raises(Exception), folder.replacement():
        pass
    assert (folder / "file").read_bytes() == b"earlier"


@pytest.mark.parametrize("is_killed", [False, True], ids=["interrupted", "killed"])
@pytest.mark.parametrize("moves, rows", [(0, 3), (1, 3), (2, 5)])
def test_swap_interrupted_at_any_step_leaves_complete_export(
    spark, tmp_path, monkeypatch, moves, rows, is_killed
):
    def move_or_interrupt(source, target):
        attempted_moves.append(target)
        if (
            len(attempted_moves) == moves + 1
            or is_killed
            and len(attempted_moves) > moves
        ):
            raise KeyboardInterrupt
        original_move_to(source, target)

    folder = str(tmp_path / "folder")
    attempted_moves = []
    original_move_to = Location.move_to
    write_folder(spark.range(3), folder)
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Location, "move_to", move_or_interrupt)
        write_folder(spark.range(5), folder)
    assert read_folder(spark, folder).count() == rows
    write_folder(spark.range(7), folder)
    assert (
        read_folder(spark, folder).count() == 7
        and not (tmp_path / ".previous-folder").exists()
    )


def test_writer_is_cancelled_when_lease_is_lost(spark, tmp_path, monkeypatch):
    def fail(*_):
        raise OSError("The file system did not answer")

    with writer_lock(
        Location(spark, str(tmp_path / "table")), lease_seconds=8
    ) as check_lease:
        check_lease()
        monkeypatch.setattr(Location, "write_text", fail)
        with pytest.raises(Exception, match="cancelled"):
            spark.range(0, 100, numPartitions=1).where(
                "reflect('java.lang.Thread', 'sleep', 50L + id) IS NULL"
            ).count()
        with pytest.raises(TransientError, match="was lost"):
            check_lease()


def test_sibling_of_root_level_folder_stays_on_same_file_system(spark):
    assert (
        str(Location(spark, "file:/table").parent / ".staging-a:b")
        == "file:/.staging-a:b"
    )


def test_ledger_keeps_entries_in_order(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    assert ledger.entries() == [] and ledger.last() is None
    for step in range(12):
        ledger.record(step=step)
    assert Ledger(spark, str(tmp_path / "ledger")).entries() == [
        {"step": step} for step in range(12)
    ]


def test_lock_serializes_writers_even_when_held_longer_than_lease(spark, tmp_path):
    folder = Location(spark, str(tmp_path / "table"))
    events = []

    def hold_lock(seconds):
        with writer_lock(folder, lease_seconds=2):
            events.append("in")
            time.sleep(seconds)
            events.append("out")

    writers = [
        threading.Thread(target=hold_lock, args=[seconds])
        for seconds in (3, 0.1, 0.1, 0.1)
    ]
    for writer in writers:
        writer.start()
        time.sleep(0.1)
    for writer in writers:
        writer.join()
    assert events == ["in", "out"] * 4


def test_stale_lock_file_is_ignored_and_not_deleted(spark, tmp_path):
    lock_file = tmp_path / ".writers-table" / "ticket-of-a-killed-job"
    lock_file.parent.mkdir()
    lock_file.touch()
    os.utime(lock_file, (time.time() - 1000,) * 2)
    with writer_lock(Location(spark, str(tmp_path / "table"))):
        assert lock_file.exists()


@pytest.mark.parametrize("path", ["/data/a b", "file:/data/a b", "file:///data/a b"])
def test_arrow_path_normalizes_local_paths(path):
    assert arrow_path(path)[1] == "/data/a b"
