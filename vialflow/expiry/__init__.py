"""Shelf-life regression: features, random forest model and evaluation."""
