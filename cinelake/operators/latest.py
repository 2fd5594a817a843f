"""Current rating per user and movie: later ``rated_at`` wins, then the larger rating.

The winner of a key is the maximum of ``(rated_at, rating)`` with a null rating
lowest, which makes the rule associative and commutative: any split of the
ratings into batches, merged in any order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["user_id", "item_id"]
CURRENT_SCHEMA = "user_id bigint, item_id bigint, rating double, rated_at timestamp"


def latest_per_key(ratings: DataFrame) -> DataFrame:
    """One row per (user, movie): the winning rating by the rule above."""
    best = F.max(F.struct("rated_at", "rating")).alias("w")
    return ratings.groupBy(*KEYS).agg(best).select(*KEYS, "w.rating", "w.rated_at")


def latest_wins(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge rule for a keyed table of current ratings; replaying a batch changes nothing."""
    cols = KEYS + ["rating", "rated_at"]
    both = existing.select(*cols, "_bucket").unionByName(updates.select(*cols, "_bucket"))
    best = F.max(F.struct("rated_at", "rating")).alias("w")
    return both.groupBy(*KEYS, "_bucket").agg(best).select(*KEYS, "w.rating", "w.rated_at", "_bucket")
