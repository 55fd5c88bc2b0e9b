"""Preparation of text corpora for training language models.

Each module holds one job on a table of documents, pages or vectors: quality scoring,
language identification, near-duplicate and repeated-passage removal, benchmark
decontamination, pseudonyms for personal numbers, URL rules, exact vector search and
packing into training sequences. Nothing else in the library imports this package.
"""

import sys

from shopwright.session import ship_by_value

# Python workers need not have the library installed.
ship_by_value(sys.modules[__name__])
