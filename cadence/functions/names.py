"""Account names.

An account is known by its screen name compared case-insensitively. Nothing is
trimmed: ``'@ann'`` and ``'ann '`` are other names than ``'ann'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def account_key(name: Column | str) -> Column:
    """The account key of a screen name or dump folder name."""
    col = F.col(name) if isinstance(name, str) else name
    return F.lower(col)
