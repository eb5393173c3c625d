"""Corpus preparation for language model training: extraction, filtering, deduplication, tokenization and search.

Operators that add columns preserve all input rows, including duplicates, and pass other columns through. An existing
column with the same name as an output column is overwritten. Token ids are stored as binary values of little-endian
unsigned 32-bit integers, readable with `numpy.frombuffer(value, "<u4")`.
"""

from embergrid.runtime import register_module_by_value

register_module_by_value(__name__)
