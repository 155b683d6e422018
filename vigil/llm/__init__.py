"""Operations for preparing language-model training data on Spark.

Each module is one operation that takes and returns DataFrames: exact-size
shuffled sharding, n-gram model scoring, toxicity and quality classifiers,
benchmark decontamination, preference formatting, exact vector search,
near-duplicate detection, token record files and piece encoding with spans.
:mod:`vigil.llm.queries` applies them to a folder of tables.
"""
