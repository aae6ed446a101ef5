"""Default job parameters and Spark session settings for performance tuning."""

from datetime import date

from pyspark.sql import SparkSession

# Jobs never read the system clock, so runs are reproducible. The run date acts as "today":
# it closes open-ended intervals but does not filter out any data.
RUN_DATE = date(2021, 12, 31)
REFRESH_DATE = date(2022, 1, 31)

# Accounts excluded from the profile tables in every region.
EXCLUDED_USER_IDS = (23560, 107297, 125100)

# Exclusive end date of the projected specialist stage.
SPECIALIST_HORIZON = date(2030, 1, 1)

VERSIONS_PER_CHUNK = "spark.daybook.versionsPerChunk"
ROWS_PER_CHUNK = "spark.daybook.rowsPerChunk"
ROWS_PER_CELL = "spark.daybook.rowsPerCell"
MAX_LOOKUP_BYTES = "spark.daybook.maxBroadcastLookupBytes"
MAX_BROADCAST_ROWS = "spark.daybook.maxBroadcastRows"
MAX_BROADCAST_BYTES = "spark.daybook.maxBroadcastBytes"
LOG_BYTES_PER_PARTITION = "spark.daybook.logBytesPerPartition"

_DEFAULTS = {
    VERSIONS_PER_CHUNK: 4096,
    ROWS_PER_CHUNK: 500_000,
    ROWS_PER_CELL: 500_000,
    MAX_LOOKUP_BYTES: 8 * 1024 * 1024,
    MAX_BROADCAST_ROWS: 500_000,
    MAX_BROADCAST_BYTES: 64 * 1024 * 1024,
    LOG_BYTES_PER_PARTITION: 8 * 1024 * 1024,
}


def get_setting(spark: SparkSession, key: str) -> int:
    """Return the session's value for one of the config keys above, or its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))
