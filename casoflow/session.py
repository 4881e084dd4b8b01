"""Session settings recommended for these jobs.

The jobs run on any session; these settings are what they were tuned with.

- Adaptive execution coalesces small shuffle partitions, splits skewed ones
  (the capital holds a tenth of all rows) and turns small joins into
  broadcasts at run time.
- Skew-join splitting stays on: the current-state semi join relies on it
  when one case carries a large share of the rows.
- Session time zone UTC, so timestamps print as they are stored; the rules
  themselves do not depend on it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def with_recommended_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder
