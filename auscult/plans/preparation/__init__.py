"""Data preparation jobs that turn source files into a training-ready table."""
