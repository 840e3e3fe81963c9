"""Operations for preparing language-model training data.

Each module holds one operator with its own general interface and one query
that applies it to the corpus tables:

* ``near_vectors``: near-duplicate embeddings by collision counting
* ``fingerprints``: one-permutation MinHash document fingerprints
* ``web_archives``: conversion of legacy ARC web archives to WARC
* ``source_mixing``: mixing sources to target weights
* ``repeated_passages``: removal of repeated passages with suffix arrays
* ``byte_pairs``: byte-level BPE encoding and decoding
* ``language_model``: n-gram scoring from a log-frequency Bloom filter
* ``quality``: quality scores from random Fourier features
* ``page_text``: main text of web pages by boosted trees over DOM nodes
* ``jaccard_groups``: exact Jaccard similarity groups by PartEnum signatures
* ``periodic_runs``: words repeated over and over, found by seed and extend
* ``importance_resampling``: drawing documents towards a target's n-grams
* ``nearest_vectors``: nearest vectors from a forest of random-projection trees

``hashing`` holds the vectorised text hashing that several of them share.
"""
