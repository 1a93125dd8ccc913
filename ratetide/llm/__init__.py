"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, null text is treated as empty, null is a valid ID, extra columns pass through, output
columns overwrite input columns of the same name, and empty input produces empty output.

``queries`` applies each operator to the tables in a data directory.
"""
