"""History of each user's state from the shared event stream (``events``) read as a change log.

Key user_id, sequence ts, a delete when event_type is exactly 'error'; event_type is tracked,
value overwrites the current version; event_id, ts and props are left out. Rows with a null
user_id or ts are set aside; different rows sharing user_id and ts make the job fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.operators.scd import ChangeSpec, apply_scd2
from changelane.sources.tables import read_table

EVENTS_SPEC = ChangeSpec(keys=["user_id"], sequence_by="ts",
                         apply_as_deletes="event_type = 'error'",
                         except_columns=["event_id", "ts", "props"],
                         track_history_except=["value"])


def event_state_history(events: DataFrame) -> DataFrame:
    usable = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return apply_scd2(usable, EVENTS_SPEC).select("user_id", "event_type", "value",
                                                  "valid_from", "valid_to")


def q_event_state_history(spark: SparkSession, root: str) -> DataFrame:
    """History table (type 2) of each user's state from the event stream."""
    return event_state_history(read_table(spark, root, "events"))


EVENT_STATE_HISTORY_SQL = """
WITH log AS (
  SELECT DISTINCT user_id AS k, ts AS seq, event_type AS tracked, value AS untracked,
         coalesce(event_type = 'error', false) AS del
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
edges AS (
  SELECT *, CASE WHEN del OR lag(del, 1, true) OVER w
                   OR tracked IS DISTINCT FROM lag(tracked) OVER w THEN 1 ELSE 0 END AS opens,
         lead(seq) OVER w AS next_seq
  FROM log WINDOW w AS (PARTITION BY k ORDER BY seq)),
runs AS (
  SELECT *, max(CASE WHEN opens = 1 THEN seq END) OVER w AS run_start,
         lead(opens, 1, 1) OVER w AS closes
  FROM edges WINDOW w AS (PARTITION BY k ORDER BY seq))
SELECT k AS user_id, tracked AS event_type, untracked AS value, run_start AS valid_from,
       next_seq AS valid_to
FROM runs WHERE closes = 1 AND NOT del
"""
