"""Crash-safe commit protocol that swaps staged output into its target folder.

Renaming the staging folder to `_pending` is the commit point. The remaining renames are safe to retry, so the next
writer completes an interrupted swap. Nothing is deleted: replaced files are archived under `_replaced`. Until the final
rename, a reader can therefore still reconstruct the previous snapshot.
"""

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from roadflow.sources.folders import Location

_PENDING, _PLAN = "_pending", "_plan.json"


@dataclass(frozen=True)
class Swap:
    """The progress of a folder's pending swap. All sets are empty if no swap is pending.

    `outdated` entries are to be archived in the `aside` folder, and `displaced` lists those already moved. `incoming`
    holds top-level names, plus "folder/file" paths for files that are merged into an existing folder.
    """

    root: Location
    aside: Location | None = None
    outdated: frozenset[str] = frozenset()
    incoming: frozenset[str] = frozenset()
    displaced: frozenset[str] = frozenset()

    @classmethod
    def at(cls, root: Location) -> "Swap":
        """Load the swap state of `root` without writing anything."""
        plan_json = (root / _PENDING / _PLAN).read_text()
        if plan_json is None:
            return cls(root)
        plan = json.loads(plan_json)
        archive_folder = root / plan["aside"]
        return cls(
            root,
            archive_folder,
            *map(
                frozenset,
                (plan["outdated"], plan["incoming"], archive_folder.names(hidden=True)),
            ),
        )

    def names_before(self) -> list[str]:
        """List the entries that were visible to Spark before the swap."""
        names = set(self.root.names()) - self.incoming | self.outdated
        return sorted(name for name in names if not name.startswith("_"))

    def parent_of(self, name: str) -> Location:
        """Return the folder that currently holds the pre-swap version of `name`."""
        return self.aside if name in self.displaced else self.root

    def paths_before(self, name: str) -> list[Location]:
        """Locate the pre-swap contents of `name`: nothing, a file or folder, or the original files of a merged folder."""
        location = self.parent_of(name) / name
        if name in self.outdated:
            return [location]
        if name in self.incoming or not location.exists():
            return []
        if self.aside and (self.root / _PENDING / name).exists():
            return [
                location / file
                for file in location.names()
                if f"{name}/{file}" not in self.incoming
            ]
        return [location]


def new_staging_folder(root: Location) -> Location:
    """Return a unique staging location on the same file system, hidden from readers of `root`."""
    return root / "_staging" / uuid.uuid4().hex


def commit_staged_files(
    root: Location, staging_folder: Location, outdated: Collection[str]
) -> None:
    """Archive the `outdated` entries of `root` and move the staged ones in. Folders with the same name are merged.

    The cost of a small commit does not depend on how much data `root` holds.
    """
    outdated = root.existing(outdated)
    staged_names = set(staging_folder.names(hidden=True)) - {"_SUCCESS"}
    folders_to_merge = root.existing(staged_names - outdated)
    incoming = staged_names - folders_to_merge | {
        f"{name}/{file}"
        for name in folders_to_merge
        for file in (staging_folder / name).names()
    }
    plan = {
        "aside": f"_replaced/{uuid.uuid4().hex}",
        "outdated": sorted(outdated),
        "incoming": sorted(incoming),
    }
    (staging_folder / _PLAN).write_text(json.dumps(plan))
    staging_folder.rename(root / _PENDING)
    finish_pending_commit(root)


def finish_pending_commit(root: Location) -> None:
    """Complete the pending swap in `root`, if there is one."""
    swap = Swap.at(root)
    pending_folder = root / _PENDING
    if swap.aside is None:
        return
    swap.aside.make_folder()
    to_archive = swap.outdated - swap.displaced
    pending_names = set(pending_folder.names(hidden=True))
    to_publish = {
        path
        for path in swap.incoming
        if path in pending_names or (pending_folder / path).exists()
    }

    # Publish new entries before archiving old ones, so that readers unaware of this protocol still find data.
    # Hidden entries hold metadata about the rows, so they move last.
    for path in sorted(
        to_archive | to_publish,
        key=lambda path: (path.startswith("_"), path in swap.outdated, path),
    ):
        if path in to_archive:
            (root / path).rename(swap.aside / path)
        if path in to_publish:
            (pending_folder / path).rename(root / path)
    pending_folder.rename(swap.aside / _PENDING)
