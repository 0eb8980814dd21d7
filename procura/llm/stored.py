"""Intermediate tables written to the session's shared folder."""

from procura.sources.storage import store

__all__ = ["store"]
