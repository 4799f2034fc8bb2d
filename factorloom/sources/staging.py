"""Crash-safe table replacement: a failure at any point leaves a complete table, either the old or the new one.

The new table is written to a staging folder and swapped in by renaming. The old one moves to the sibling folder
``_replaced/<table>/<number>``. It is not deleted, since this run did not create it; apply your own retention policy.
On an object store a rename is a copy, so the swap is only as safe as the store's connector makes it.
"""

from collections.abc import Callable
from uuid import uuid4

from factorloom.sources.filesystem import Location

_REPLACED_DIR = "_replaced"
# Holds the fully written new table while the old one is archived.
_READY_DIR = "ready"


def replace_table(table: Location, write: Callable[[str], None]) -> None:
    """Call ``write`` with a staging path and swap the result in as the table. Concurrent writers are not supported."""
    history_dir = _get_history_dir(table)
    staging_dir = history_dir / f"staged-{uuid4().hex}"
    try:
        write(str(staging_dir))
        _finish_swap(table)
        staging_dir.move_to(history_dir / _READY_DIR)
    except BaseException:
        staging_dir.delete()
        raise
    _finish_swap(table)


def get_current_version(table: Location) -> Location:
    """Return the table's location, or the ready folder if an ongoing or interrupted swap has left the table missing."""
    ready_dir = _get_history_dir(table) / _READY_DIR
    return ready_dir if not table.exists() and ready_dir.exists() else table


def list_replaced_versions(table: Location) -> list[Location]:
    """List the archived versions of a table that still exist, oldest first."""
    history_dir = _get_history_dir(table)
    return [history_dir / name for name in history_dir.names() if name.isdigit()]


def _get_history_dir(table: Location) -> Location:
    return table.parent / _REPLACED_DIR / table.name


def _finish_swap(table: Location) -> None:
    history_dir = _get_history_dir(table)
    if (history_dir / _READY_DIR).exists():
        if table.exists():
            latest_version = max(
                (int(version.name) for version in list_replaced_versions(table)),
                default=0,
            )
            table.move_to(history_dir / f"{latest_version + 1:08d}")
        (history_dir / _READY_DIR).move_to(table)
