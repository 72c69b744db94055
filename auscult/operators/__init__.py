"""Reusable operators that transform DataFrames or fit small objects that can be applied to new rows."""
