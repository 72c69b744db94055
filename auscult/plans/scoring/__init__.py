"""Jobs that use saved models: request scoring, evaluation, patient profiling and score explanation.

These jobs read the model registry from ``model_dir``, which defaults to the data folder.
"""
