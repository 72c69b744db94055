"""Jobs for dataset splitting, baseline fitting, boosted tree tuning and building the production model package."""
