"""Whole jobs: each reads named tables from a folder, chains operators and writes outputs.

Job functions take ``(spark, tables_dir)`` plus keyword options and return a DataFrame;
outputs go under the session's shared work folder unless a path is given.
"""
