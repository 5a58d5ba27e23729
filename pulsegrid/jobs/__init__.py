"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds ``packets.parquet`` and the supporting tables
(``outcome_labels``, ``served_scores``, ``sensors``, ``sensor_assignments``,
``model_registry``). Jobs that analyse readings first ingest the packets
into a warehouse under the shared work folder; within one application the
same input folder is ingested once and its warehouse reused.
"""
