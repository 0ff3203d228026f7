"""Models that Python workers keep between tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_LOADED: dict[str, Any] = {}


def loaded_model(key: str, load: Callable[[], Any]) -> Any:
    """The model called ``key``, loaded on its first use in this Python process.

    Spark pickles functions defined inside others together with what they refer to, so a
    cache held there starts empty in every task; this module is imported once per process.
    """
    if key not in _LOADED:
        _LOADED[key] = load()
    return _LOADED[key]
