"""Exploratory analysis of patient data: distributions, associations with the outcome, and feature screening."""
