"""Operators that prepare a text corpus for training language models.

``quality``       select documents that resemble a trusted sample, by importance resampling
``targeting``     sample documents to match a target corpus, using n-grams hashed by prefix CRCs
``filter_audit``  report what each filter removes, for every possible filter order
``jaccard``       find near-duplicate documents with a prefix-filtered join of word n-grams
``passages``      find passages duplicated across documents with content-defined chunking
``embeddings``    find near-duplicate vectors with an epsilon grid order join
``fingerprints``  compute fuzzy fingerprints with context-triggered piecewise hashing
``secrets``       detect credentials in text, with a random forest to reduce false positives
``urls``          filter by host rules and large URL blocklists
``mixing``        compute per-document copy counts for a target source mix, by entropy balancing
``pieces``        SentencePiece encoding and decoding
``bpe``           byte-pair encoding and decoding, in batched merge rounds
``warc``          Spark data source for web archives

Every operator returns no rows for empty input. Texts are never split or truncated, so a Python
task needs memory of roughly 30 times the size of its longest text.

``queries`` applies the operators to a directory of tables. The rest of the library never imports
this package.
"""
