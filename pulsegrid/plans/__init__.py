"""Composed plans: ingest, storage, alerts, monitoring and retraining."""
