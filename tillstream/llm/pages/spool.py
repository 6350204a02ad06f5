"""Buffer pages for multiple passes, spilling to disk to limit memory use."""

import os
import pickle
import weakref
from collections.abc import Iterator
from functools import cached_property
from tempfile import TemporaryFile
from typing import BinaryIO

from tillstream.llm.pages.alignment import Slot

MEMORY_CHARACTERS = 4 << 20


class Spool:
    """An ordered buffer of pages or page trees that spills to a temporary file when full.

    Slots are owned by the wrapper and pickled by reference, so a reloaded tree points to the
    original `Slot` objects.
    """

    def __init__(self):
        self._held = []
        self._offsets = []
        self._slots = {}
        self._characters = 0

    def append(self, item: object, num_chars: int) -> None:
        """Append an item, counting its HTML length, `num_chars`, towards the memory limit."""
        self._characters += num_chars
        if self._characters <= MEMORY_CHARACTERS:
            self._held.append(item)
        else:
            self._offsets.append(self._file.seek(0, os.SEEK_END))
            _SlotPickler(self._file, self._slots).dump(item)

    def __len__(self) -> int:
        return len(self._held) + len(self._offsets)

    def __iter__(self) -> Iterator:
        yield from self._held
        for offset in self._offsets:
            self._file.seek(offset)
            yield _SlotUnpickler(self._file, self._slots).load()

    @cached_property
    def _file(self) -> BinaryIO:
        file = TemporaryFile(prefix="tillstream-")
        weakref.finalize(self, file.close)
        return file


class _SlotPickler(pickle.Pickler):
    def __init__(self, file: BinaryIO, slots: dict[int, Slot]):
        super().__init__(file)
        self._slots = slots

    def persistent_id(self, value: object) -> int | None:
        if not isinstance(value, Slot):
            return None
        self._slots[id(value)] = value
        return id(value)


class _SlotUnpickler(pickle.Unpickler):
    def __init__(self, file: BinaryIO, slots: dict[int, Slot]):
        super().__init__(file)
        self._slots = slots

    def persistent_load(self, key: int) -> Slot:
        return self._slots[key]
