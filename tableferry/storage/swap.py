"""All-or-nothing replacement of files in a directory, on file systems that move one file at a time.

New files are staged in a hidden directory. The swap is committed once a manifest of its moves is written next to
them: any writer that finds the manifest completes the moves. Replaced files are retained in ``.replaced``.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from tableferry.storage.files import REPLACED_MARKER, Location
from tableferry.threads import parallel_map

SWAP_PREFIX = ".swap-"
MOVES_FILE = "_moves.json"


@dataclass(frozen=True)
class FileSwap:
    """A swap whose new files are staged in ``draft``. Concurrent writers to the same directory are not supported."""

    draft: Location

    def commit(self, arriving: Mapping[str, str], leaving: Collection[str]) -> None:
        """Move the ``arriving`` files (staged path to target path) into the directory and the ``leaving`` files out."""
        if arriving or leaving:
            (self.draft / f"{MOVES_FILE}.draft").write_text(
                json.dumps({"arriving": arriving, "leaving": list(leaving)})
            )
            (self.draft / f"{MOVES_FILE}.draft").move_to(self.draft / MOVES_FILE)
            self.finish()

    def finish(self) -> None:
        """Apply the pending moves. New files are moved first, so a directory listing never misses rows."""
        folder = self.draft.parent
        manifest = json.loads((self.draft / MOVES_FILE).read_bytes())
        archive_dir = folder / REPLACED_MARKER / self.draft.name.lstrip(".")
        parallel_map(
            lambda paths: _move(self.draft / paths[0], folder / paths[1]),
            manifest["arriving"].items(),
        )
        parallel_map(
            lambda name: _move(folder / name, archive_dir / name), manifest["leaving"]
        )
        (self.draft / MOVES_FILE).move_to(self.draft / f"{MOVES_FILE}.done")


@contextmanager
def file_swap(folder: Location) -> Iterator[FileSwap]:
    """Yield a swap to prepare and commit. Its staging directory is retained only if it is committed but incomplete."""
    with folder.temporary_child(SWAP_PREFIX, keep_while=MOVES_FILE) as staging_dir:
        yield FileSwap(staging_dir)


def is_swap_in_progress(folder: Location) -> bool:
    """Return whether a swap is running or was interrupted, in which case the directory may contain duplicate rows."""
    return bool(folder.find(f"{SWAP_PREFIX}*/{MOVES_FILE}"))


def recover_swaps(folder: Location) -> None:
    """Complete the swaps committed by interrupted writers and move all leftover staging directories aside."""
    for name in folder.find(f"{SWAP_PREFIX}*"):
        if (folder / name / MOVES_FILE).exists():
            FileSwap(folder / name).finish()
        (folder / name).set_aside()


def _move(source: Location, target: Location) -> None:
    """Move a file idempotently, even on object stores, where an interrupted move leaves it at both paths."""
    if not source.exists():
        return
    if target.exists():
        source.set_aside()
    else:
        source.move_to(target)
