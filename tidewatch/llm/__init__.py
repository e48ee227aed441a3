"""Operators that prepare and check text for language-model training.

One module per operator. Each has a general function on DataFrames and one or
more ``*_job(spark, folder)`` functions that apply it to a folder of tables.
"""
