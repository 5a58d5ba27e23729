"""pulsegrid: bedside vital-sign telemetry on Spark.

Raw sensor packets are validated and flagged (never corrected), stored as a
recent-vitals table, a device-health log, a long warehouse table of readings
and a quarantine, and analysed with DataFrame plans: sustained-fever alerts,
rolling statistics, data quality, drift, and a time-aware retraining flow for
the septic-shock risk model.
"""

__version__ = "0.1.0"
