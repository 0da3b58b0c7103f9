"""Anomaly detection and traffic models, the model registry and model evaluation."""
