"""How often septic shock was charted during, soon after and outside sustained fevers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.timestamps import truncate_ms
from pulsegrid.operators.scan import Scan, add_chunks, ordered_scan
from pulsegrid.plans.episodes import ROWS_PER_CHUNK

DAY = dt.timedelta(hours=24)

# From the views alerts (the sustained fevers) and outcome_labels, for a horizon of 24 hours.
FEVER_OUTCOMES_SQL = """
WITH labels AS (
    SELECT sensor_id, date_trunc('milliseconds', ts_smp) AS t, sceptic_shock_label AS y
    FROM outcome_labels WHERE sceptic_shock_label IS NOT NULL
), placed AS (
    SELECT y, CASE
        WHEN EXISTS (FROM alerts a WHERE a.sensor_id = l.sensor_id AND t BETWEEN a.start_ts AND a.end_ts) THEN 'during'
        WHEN EXISTS (FROM alerts a WHERE a.sensor_id = l.sensor_id AND t > a.end_ts AND t <= a.end_ts + INTERVAL 24 HOUR) THEN 'after'
        ELSE 'none' END AS phase
    FROM labels l
)
SELECT phase, count(y), count(*) FILTER (y = 1), count(*) FILTER (y = 1) / nullif(count(y), 0)
FROM (VALUES ('during'), ('after'), ('none')) p(phase) LEFT JOIN placed USING (phase) GROUP BY phase
"""


def fever_outcomes(
    episodes: DataFrame, labels: DataFrame, horizon: dt.timedelta = DAY, *, rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """One row per phase: labels, positive labels and their share.

    Labels and episode starts are scanned together in time order. The latest
    end among the episodes begun so far tells a label's phase, so no label is
    paired with more than one episode.
    """
    begun = episodes.select(
        "sensor_id", F.col("start_ts").alias("at"), F.lit(0).alias("is_label"), F.col("end_ts"), F.lit(None).cast("long").alias("label"))
    charted = labels.where("sceptic_shock_label is not null").select(
        "sensor_id", truncate_ms(F.col("ts_smp")).alias("at"), F.lit(1).alias("is_label"),
        F.lit(None).cast("timestamp").alias("end_ts"), F.col("sceptic_shock_label").alias("label"))
    rows, chunked = add_chunks(begun.unionByName(charted), ["sensor_id"], F.unix_micros("at"), rows_per_chunk)
    scanned = ordered_scan(
        rows, ["sensor_id"], [F.col("at"), F.col("is_label")], [Scan("max_before", F.col("end_ts"), "last_end")], chunked=chunked)
    phase = (
        F.when(F.col("last_end") >= F.col("at"), "during")
        .when(F.col("last_end") + F.lit(horizon) >= F.col("at"), "after")
        .otherwise("none")
    )
    counts = scanned.where("is_label = 1").groupBy(phase.alias("phase")).agg(
        F.count("label").alias("n_labels"), F.count_if(F.col("label") == 1).alias("n_pos"))
    phases = episodes.sparkSession.createDataFrame([("during",), ("after",), ("none",)], "phase string")
    filled = phases.join(counts, "phase", "left").na.fill(0, ["n_labels", "n_pos"])
    return filled.withColumn("shock_share", F.try_divide("n_pos", "n_labels"))
