"""Estimation and forecasting models trained on the report and entity tables."""
