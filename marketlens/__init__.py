"""Spark analytics for market quotes, price bars and the logs of the jobs that process them.

functions   column expressions: metrics, validation rules, timestamp and JSON parsing
operators   DataFrame transformations
models      fitted models and iterative algorithms
sources     topics, archives, live tables and log directories
streaming   long-running jobs
plans       predefined queries over a directory of captured tables
llm         optional: text preprocessing operators for language model training
"""

__version__ = "0.1.0"
