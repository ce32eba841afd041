"""Prediction, scoring and segmentation models trained on user actions and ad clicks."""
