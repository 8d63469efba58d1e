"""Bot detection by case-insensitive substring match against configured patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def load_bot_patterns(patterns: DataFrame) -> list[str]:
    """Read the ``pattern`` column of a bot-pattern setting table, without nulls and repeats."""
    rows = patterns.select("pattern").where(F.col("pattern").isNotNull()).distinct()
    return sorted(r["pattern"] for r in rows.collect())


def bot_flag(login: Column, patterns: Sequence[str]) -> Column:
    """True when the lower-cased login contains any pattern as a plain substring.

    ``contains`` is literal, so ``_`` and ``[`` are never wildcards ('jo-botha' matches '-bot').
    """
    lowered = F.lower(login)
    flag = F.lit(False)
    for pattern in patterns:
        flag = flag | lowered.contains(F.lit(pattern))
    return flag


def flag_bots(valid: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """One row per distinct actor login of valid events, the empty login included, with ``is_bot``."""
    logins = valid.select("actor_login").distinct()
    return logins.select("actor_login", bot_flag(F.col("actor_login"), patterns).alias("is_bot"))
