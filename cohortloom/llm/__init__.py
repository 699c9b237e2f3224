"""Text corpus preprocessing for language model training.

Operators take DataFrames with the columns listed in their docstrings, such as `doc_id` and `text`.
Extra columns are allowed under any name. When an operator appends columns to its input, each new
column overwrites any input column of the same name.
"""
