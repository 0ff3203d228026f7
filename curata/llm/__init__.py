"""Text-corpus preparation for language-model training data.

Each module holds one operator with a general interface; :mod:`curata.llm.queries`
applies them to a folder of tables.
"""
