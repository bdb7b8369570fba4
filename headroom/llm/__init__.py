"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents, pages, vectors or
conversations: tokenised packing, n-gram scoring, URL filtering, near-duplicate
detection, benchmark decontamination, line de-duplication, main-text
extraction, reply linking and toxicity scoring. Nothing else in the library
depends on this package.
"""
