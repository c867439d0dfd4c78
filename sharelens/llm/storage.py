"""Intermediate results on shared storage."""

from sharelens.session import stored

__all__ = ["stored"]
