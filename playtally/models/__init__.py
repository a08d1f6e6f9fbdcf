"""Estimators and ML models. Predictions are evaluated on held-out data against a baseline."""
