"""Partition columns of stored tables and the SQL expressions that derive them."""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

# Season-partitioned tables have one partition per start year; malformed seasons go to partition 0.
# The season string stays a data column, so it round-trips unchanged and never appears in a path.
SEASON_PARTITION_COLUMN = "season_start"
_SEASON_PATTERN = "[0-9]{4}-[0-9]{4}"
SEASON_START_YEAR_EXPR = (
    rf"if(season RLIKE r'^{_SEASON_PATTERN}\z', int(left(season, 4)), 0)"
)

# Tables that are upserted by key are subpartitioned by a value derived from the key.
KEY_PARTITION_COLUMN = "key_part"

# The match month as yyyymm, clamped to three centuries to bound the number of partitions.
# Matches with a null date go to a partition that sorts last.
MONTH_PARTITION_EXPR = """if(match_date IS NULL, 999999,
    least(greatest(100 * year(match_date) + month(match_date), 185001), 215001))"""

_PARTITIONS_PER_BUCKET = 32
_MIN_BUCKETS, _MAX_BUCKETS = 4, 1024


def first_year(season: str) -> int:
    """Return the partition value for `season`: its start year, or 0 if it is malformed."""
    return int(season[:4]) if re.fullmatch(_SEASON_PATTERN, season) else 0


def key_partition_expr(spark: SparkSession, key_columns: Sequence[str]) -> str:
    """Return the key partition expression for a new table.

    Tables keyed on `match_date` are partitioned by month, others by a hash bucket of the first key
    column. The bucket count scales with the shuffle partitions, which are tuned to the data size.
    """
    if "match_date" in key_columns:
        return MONTH_PARTITION_EXPR
    target_buckets = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) // _PARTITIONS_PER_BUCKET
    )
    return f"int(pmod(xxhash64({key_columns[0]}), {min(max(target_buckets, _MIN_BUCKETS), _MAX_BUCKETS)}))"
