"""Training, comparison, tuning, scoring and explanation of binary classifiers.

Training tables are packed tables with a unique bigint ``id``, a 0/1 ``label`` and finite features.
"""
