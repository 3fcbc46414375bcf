"""Text corpus preprocessing for language model training. Nothing else in the library imports this package.

Operators:

``line_quality``   filters documents by their fraction of content lines, as labelled by a conditional random field
``main_text``      extracts the article text from a web page by scoring its DOM tree
``toxicity``       scores toxicity from fuzzy lexicon matches and their context
``bpe``            encodes and decodes byte-level BPE, using speculative encoding with verification
``mixing``         samples sources to target mixture weights with hash thresholds
``language``       identifies languages with hyperdimensional n-gram profiles
``spot_signatures`` fingerprints documents by the words that follow stop words
``cotraining``     classifies document quality with two co-trained classifiers
``line_dedup``     removes lines that are near-duplicates of an earlier line
``near_dedup``     clusters near-duplicate documents with MinHash
``spelling_variants`` clusters words at edit distance 1, using PartEnum signatures
``sharding``       assigns records to weighted shards by rendezvous hashing
``token_alignment`` aligns the tokens of two tokenizers using sparse matrix products

Operators that add columns overwrite existing columns of the same name and pass all others through unchanged.
The remaining modules are shared utilities, and ``queries`` runs each operator on a directory of tables.
"""
