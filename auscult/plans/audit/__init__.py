"""Evaluation of risk scores against observed outcomes: discrimination, calibration, fairness and errors."""
