"""Spark jobs for a book shop's reports, constraint-checked data changes and integrity checks."""

from shelfline.session import build_session
from shelfline.sources.database import Database
from shelfline.sources.scratch import temporary_results

__all__ = ["Database", "build_session", "temporary_results"]
