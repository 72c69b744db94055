"""Classifier training on Spark and saved model definitions."""
