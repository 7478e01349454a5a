"""Anomaly and onset models, feature scaling and evaluation metrics."""
