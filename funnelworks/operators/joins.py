"""Equi-joins that stay balanced when one key holds a large share of rows.

CRM links are heavily skewed: most leads carry no opportunity link, and a
chain-wide deal can be named by a tenth of all leads or more.  A plain
shuffle join sends every row of one key to one task.  ``skew_safe_left_join``
splits the work in two:

* rows whose key is NULL or hot (held by at least ``hot_share`` of the keyed
  rows, so at most ``1 / hot_share`` such keys exist) stay where they are and
  meet the few partner rows of the hot keys in a broadcast join;
* every other row takes an ordinary shuffle join, which adaptive execution
  can still rebalance.

Should the hot keys have too many partner rows to broadcast, their rows are
salted over many tasks instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
# Partner rows of hot keys up to this many are broadcast (notes of several KB included, under 100 MB).
BROADCAST_ROWS = 10_000


# Hot keys already measured in this process, by the semantic hash of the
# probed plan.  The hot set only decides how rows are spread over tasks, never
# which rows are produced, so a stale entry can cost balance but not results.
_HOT_KEY_CACHE: dict[tuple[int, str, float, int], list] = {}


def find_hot_keys(df: DataFrame, key: str, hot_share: float, min_rows: int) -> list:
    """Keys holding at least ``hot_share`` of the non-NULL-key rows.

    The answer has at most ``1 / hot_share`` entries, which bounds what is
    brought to the driver.  Counting is a map-side combined aggregation over
    the key column alone.
    """
    keyed = df.select(key).where(F.col(key).isNotNull())
    cache_key = (keyed.semanticHash(), key, hot_share, min_rows)
    if cache_key in _HOT_KEY_CACHE:
        return _HOT_KEY_CACHE[cache_key]
    total = keyed.count()
    threshold = max(min_rows, int(math.ceil(total * hot_share)))
    hot: list = []
    if total >= threshold:
        counts = keyed.groupBy(key).count().where(F.col("count") >= threshold).select(key)
        hot = [row[0] for row in counts.collect()]
    _HOT_KEY_CACHE[cache_key] = hot
    return hot


def skew_safe_left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    *,
    salt_buckets: int = 32,
    hot_share: float = 0.001,
    min_hot_rows: int = 1000,
    salt_columns: list[str] | None = None,
    hot_keys: list | None = None,
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_key = right_key, skew-proof.

    Same rows as the plain join: every left row appears once per matching
    right row, or once with NULL right columns.  ``salt_columns`` picks the
    left columns hashed into the salt (all columns by default), so the salt
    is deterministic and a recomputed task sends rows to the same place.
    ``hot_keys`` skips the measurement when the caller already knows them.
    """
    hot = hot_keys if hot_keys is not None else find_hot_keys(left, left_key, hot_share, min_hot_rows)
    is_hot, same_key = F.col(left_key).isin(hot), F.col(left_key) == F.col(right_key)
    hot_right = right.where(F.col(right_key).isin(hot))
    if not hot or hot_right.count() <= BROADCAST_ROWS:
        aside = left.where(F.col(left_key).isNull() | is_hot).join(F.broadcast(hot_right), same_key, "left")
    else:
        salt_src = [F.col(c) for c in (salt_columns or left.columns)]
        salted = left.where(F.col(left_key).isNull() | is_hot).withColumn(
            SALT, F.pmod(F.xxhash64(*salt_src), F.lit(salt_buckets)).cast("int")
        )
        copies = hot_right.withColumn("_rsalt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        aside = salted.join(copies, same_key & (F.col(SALT) == F.col("_rsalt")), "left").drop(SALT, "_rsalt")
    others = left.where(F.col(left_key).isNotNull() & ~is_hot)
    return aside.unionByName(others.join(right, same_key, "left"))
