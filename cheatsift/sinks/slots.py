"""Persist and validate the op-to-slot mapping needed to interpret stored vectors and weights."""

from cheatsift.operators.catalog import Catalog
from cheatsift.sources.files import Folder

_SLOTS_FILE = "slots.json"


class SlotMismatchError(ValueError):
    """Raised when the catalog's slots differ from those the stored data was built with."""


def read_stored_ops(folder: Folder) -> list[str]:
    """Read the op codes stored in ``folder``, in slot order."""
    return folder.read_json(_SLOTS_FILE)


def validate_slots(folder: Folder, catalog: Catalog) -> None:
    """Raise :class:`SlotMismatchError` if the catalog's slots differ from those in ``folder``."""
    if mismatched_ops := set(read_stored_ops(folder)) ^ set(catalog.ops):
        raise SlotMismatchError(
            f"The stored slots differ from the catalog in {sorted(mismatched_ops)}"
        )


def pin_slots(folder: Folder, catalog: Catalog) -> None:
    """Save the catalog's slots to ``folder``, or validate them if a mapping already exists."""
    if folder.has(_SLOTS_FILE):
        validate_slots(folder, catalog)
    else:
        folder.create_json(_SLOTS_FILE, catalog.ops)
