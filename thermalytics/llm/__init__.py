"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames; :mod:`thermalytics.llm.jobs`
applies them to the stored tables.  Intermediate tables go to the shared folder
named by ``spark.checkpoint.dir``, so a lost executor never loses a result.
"""
