"""Spark configuration used by the library. All values are read from the caller's session."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
COALESCE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.enabled"
MAX_BROADCAST_VALUES = "spark.tritally.maxBroadcastValues"
MIN_HOT_KEY_ROWS = "spark.tritally.minHotKeyRows"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_REJECT_CORE_SETTINGS = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"


def get_max_broadcast_values(spark: SparkSession) -> int:
    """Return the maximum broadcast table size (rows times columns). Zero disables broadcasting."""
    return int(spark.conf.get(MAX_BROADCAST_VALUES, "4000000"))


def get_min_hot_key_rows(spark: SparkSession) -> int:
    """Return the minimum row count at which a skewed join key may be split across tasks."""
    return int(spark.conf.get(MIN_HOT_KEY_ROWS, "20000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Create a session with the config of ``spark``, applying ``overrides`` only to the clone."""
    session = spark.newSession()
    # A session builder can leave Spark core configs in a session, which ``set`` rejects by default.
    session.conf.set(_REJECT_CORE_SETTINGS, "false")
    inherited_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | dict(overrides)).items():
        if key != _REJECT_CORE_SETTINGS and inherited_conf.get(key) != value:
            session.conf.set(key, str(value))
    return session


def bind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Return ``df`` bound to ``session``, so derived DataFrames use that session's config."""
    if df.sparkSession is session:
        return df
    view_name = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        database = session.conf.get("spark.sql.globalTempDatabase")
        return session.table(f"{database}.{view_name}")
    finally:
        session.catalog.dropGlobalTempView(view_name)
