"""Corpus preprocessing for language model training: extraction, filtering, deduplication and tokenization.

Every operator takes DataFrames, returns a DataFrame and follows the same conventions:

* Null text is treated as an empty string, and text of any length is processed without truncation.
* Each input row produces one output row, even with duplicate rows or IDs. Empty input produces empty output.
* Output columns overwrite input columns of the same name. No other column names are reserved.
"""
