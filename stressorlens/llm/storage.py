"""Intermediate tables that several later steps read."""

from __future__ import annotations

from ..session import stored

__all__ = ["stored"]
