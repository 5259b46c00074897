"""Batch demand forecasting for all medicines."""
