"""Text corpus preparation for language model training: scanning, deduplication, filtering and tokenization.

Every operator takes a DataFrame of documents and the names of its `text` and, where needed, `key` columns.
Unless documented otherwise, it returns every input row with its output columns added. The rest of the library
does not depend on this package.
"""
