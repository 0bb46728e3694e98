"""Prepare text corpora for language model training: filtering, deduplication, scoring, mixing and encoding.

Unless documented otherwise, an operator takes a DataFrame with an integer ``doc_id`` and a string ``text``, and returns
the same rows with its output columns added. As with ``withColumn``, an input column of the same name is replaced.
Nothing else in the library depends on this package.
"""
