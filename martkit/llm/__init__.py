"""Training data preparation from web crawls: archives, filters, deduplication, mixing and sharding.

Operators take a DataFrame of documents with a ``text`` column and, where documented, an integer
``doc_id``. Other columns pass through unless an output column of the same name overwrites them.
`martkit.llm.reports` applies each operator to the input tables.
"""
