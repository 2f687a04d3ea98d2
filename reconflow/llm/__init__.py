"""Operators that prepare a text corpus and its embeddings for training a language model.

Nothing else in the library depends on this package. ``README.md`` in this directory lists the
operators, and each module documents its algorithm and how it handles invalid or edge-case rows.
"""

from reconflow.session import pickle_module_by_value

pickle_module_by_value(__name__)
