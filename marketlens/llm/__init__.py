"""Operators that turn a raw corpus into training data for language models.

token_counts    token counts per text, with a fast path for single-token words
piece_codec     SentencePiece encoding with seeded merge dropout, and decoding
exact_dedup     exact deduplication using sequences of verified chunks
jaccard_join    near-duplicate detection using an exact similarity join on shingle sets
licenses        licence notice detection, with inheritance from parent directories
toxicity        abusive language detection, robust to misspellings
language        language identification with rejection of unknown languages
main_text       main content extraction from web pages
top_k           exact inner-product search
packing         sequence packing that keeps duplicates in separate training sequences
byte_codec      byte-level BPE using a finite-state transducer, and streaming decoding
periodic_runs   detection and removal of consecutive verbatim repeats
clustering      exact k-means on embeddings
queries         queries that apply each operator to a directory of tables

Nothing else in ``marketlens`` depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
