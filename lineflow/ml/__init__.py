"""Probability models: inputs, boosting, calibration, evaluation and the model registry."""
