"""Size thresholds at which jobs switch strategy. Only `MAX_RECORD_BYTES` can affect results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """An integer setting that can be overridden through the Spark config ``key``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups with more rows than this are split across multiple tasks.
MAX_GROUP_ROWS = Limit("spark.platewatch.maxGroupRows", 100_000)

# Materialized tables above either limit use a shuffle join instead of a broadcast join.
MAX_BROADCAST_BYTES = Limit("spark.platewatch.maxBroadcastBytes", 16 << 20)
MAX_BROADCAST_ROWS = Limit("spark.platewatch.maxBroadcastRows", 1_000_000)

# CSV files larger than this are split into blocks of this size and read in parallel.
MAX_WHOLE_FILE_BYTES = Limit("spark.platewatch.maxWholeFileBytes", 32 << 20)

# In a split file, a quoted field that stays open for more bytes than this is treated as unclosed.
MAX_RECORD_BYTES = Limit("spark.platewatch.maxRecordBytes", 256 << 20)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
