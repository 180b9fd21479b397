"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface, and a ``run_*``
function of ``(spark, data_dir)`` that applies it to a whole table.
"""
