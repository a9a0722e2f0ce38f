"""Prediction and estimation models built from the pickup log and the reference tables."""
