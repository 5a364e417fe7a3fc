"""Shared tokenizer utilities for locating tokenizer files and caching encoded words."""

from __future__ import annotations

import inspect
import os
import weakref
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

_MAX_CACHED_LENGTH = 128


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path to `name` in `folder` (default: TOKENIZER_DIR). Executors get the contents, not the path."""
    folder = folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not folder:
        raise ValueError(
            f"give the folder of {name} or set {TOKENIZER_FOLDER_VARIABLE}"
        )
    return Path(folder, name)


class TransientCacheMixin:
    """Excludes cached properties from pickling, so each worker recomputes them."""

    def __getstate__(self) -> dict:
        cached_names = {
            name
            for name, member in vars(type(self)).items()
            if isinstance(member, cached_property)
        }
        return {
            name: value
            for name, value in vars(self).items()
            if name not in cached_names
        }


class BoundedCache(dict):
    """Memoizes up to `capacity` results of a function, skipping any longer than `_MAX_CACHED_LENGTH`.

    When full, it evicts the newest quarter of its entries: frequent words appear early, and most later ones
    never recur.
    """

    def __init__(self, function: Callable, capacity: int = 500_000):
        super().__init__()
        # Avoid a reference cycle with the owner, which would keep the cache alive after the job in a reused worker.
        self._function = (
            weakref.WeakMethod(function)
            if inspect.ismethod(function)
            else lambda: function
        )
        self._capacity = capacity

    def __missing__(self, key):
        value = self._function()(key)
        if len(value) <= _MAX_CACHED_LENGTH:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 4 + 1):
                    self.popitem()
            self[key] = value
        return value
