"""Prediction and estimation models trained on the staffing tables."""
