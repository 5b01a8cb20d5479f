"""Feature engineering, model training and evaluation.

Jobs use ``pyspark.ml`` where its algorithm is fully distributed. Where it would collect rows or
vocabularies on one node, or scan the table once per parameter setting, they use aggregates instead.
"""
