"""All-or-nothing transactional writes to warehouse tables.

Data is first written to a staging folder. A marker file then commits the transaction, and the
staged files are moved into place; if that is interrupted, the next writer completes it. Superseded
files are deleted only if this application wrote them. Files from earlier runs are archived under
``_replaced``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from earnwatch.sources.folders import Folder, WorkFolder

log = logging.getLogger(__name__)

_COMMITTED = "_COMMITTED"
_FINISHED = "_FINISHED"

# Maps each folder published by this application to its listing at the time it was published.
_own_folders: dict[str, list[str]] = {}


class TableTransaction:
    """Allocates staging folders whose names encode the write action and target path."""

    def __init__(self, base_dir: Folder, transaction_dir: Folder) -> None:
        self._home = base_dir
        self._stage = transaction_dir
        self._numbers = count()

    def addition(self, target: Folder) -> Folder:
        """Return a staging folder whose files will be appended to the target."""
        return self._draft("add", target)

    def replacement(self, target: Folder) -> Folder:
        """Return a staging folder that will overwrite the target."""
        return self._draft("replace", target)

    def replacement_parts(self, target: Folder) -> Folder:
        """Return a staging folder whose partitions will overwrite the matching target partitions.

        An empty partition folder drops that partition from the target.
        """
        return self._draft("parts", target)

    def _draft(self, action: str, target: Folder) -> Folder:
        encoded_path = target.path_within(self._home).replace("/", "+")
        return self._stage / f"{next(self._numbers):03d}.{action}.{encoded_path}"


@contextmanager
def changing(
    table: Folder, within: TableTransaction | None = None
) -> Iterator[TableTransaction]:
    """Open a transaction on a table and its siblings, and commit it if the block succeeds.

    Args:
        within: An open transaction to join instead of starting a new one.
    """
    if within:
        yield within
        return
    recover_transactions(table)
    transaction_dir = WorkFolder(_staging(table))
    try:
        yield TableTransaction(table.parent(), transaction_dir)
    except BaseException:
        transaction_dir.remove()
        raise
    if transaction_dir.exists():
        transaction_dir.mark(_COMMITTED)
        _publish(transaction_dir, table.parent())
        transaction_dir.remove()


@contextmanager
def replacing(target: Folder) -> Iterator[Folder]:
    """Yield a staging folder that overwrites the target if the block succeeds."""
    with changing(target) as transaction:
        yield transaction.replacement(target)


def list_pending_transactions(table: Folder) -> list[Folder]:
    """List a table's transactions that are committed but not fully published."""
    staging_root = _staging(table)
    transaction_dirs = (staging_root / name for name in staging_root.names())
    return [
        d
        for d in transaction_dirs
        if (d / _COMMITTED).exists() and not (d / _FINISHED).exists()
    ]


def recover_transactions(table: Folder) -> None:
    """Publish what an interrupted writer had committed. Only the table's writer may call this."""
    for transaction_dir in list_pending_transactions(table):
        log.warning("finishing an interrupted change from %s", transaction_dir.path)
        _publish(transaction_dir, table.parent())
        transaction_dir.mark(_FINISHED)


def _staging(table: Folder) -> Folder:
    return table.parent() / f"_staging/{table.name}"


def _publish(transaction_dir: Folder, base_dir: Folder) -> None:
    """Move staged files into place. Safe to retry, as each move removes its source from staging."""

    def replace_target(staged_dir: Folder, relative_path: str) -> None:
        target = base_dir / relative_path
        staged_names = staged_dir.names()
        if target.exists():
            is_owned = _own_folders.pop(target.path, None) == target.names()
            backup_dir = (
                transaction_dir / "_superseded"
                if is_owned
                else base_dir / f"_replaced/{transaction_dir.name}"
            )
            target.move_to(backup_dir / relative_path)
        if staged_names:
            staged_dir.move_to(target)
            _own_folders[target.path] = staged_names

    for name in transaction_dir.visible_names():
        _, action, relative_path = name.replace("+", "/").split(".", 2)
        staged_dir = transaction_dir / name
        if action == "add":
            _move_into(staged_dir, base_dir / relative_path)
        elif action == "replace":
            replace_target(staged_dir, relative_path)
        else:
            for partition in staged_dir.visible_names():
                replace_target(staged_dir / partition, f"{relative_path}/{partition}")


def _move_into(source: Folder, target: Folder) -> None:
    if not target.exists():
        source.move_to(target)
        return
    for name in source.visible_names():
        _move_into(source / name, target / name)
