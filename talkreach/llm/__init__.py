"""Operators that turn a web-scale text corpus into language-model training data.

* ``quality_labels``   - weak labels from overlapping heuristics train a linear quality scorer
* ``line_templates``   - drops lines whose template recurs across documents
* ``jaccard_join``     - exact set-similarity join on word shingles
* ``decontamination``  - finds benchmark passages in documents, substitutions tolerated
* ``packing``          - concatenates token ids and cuts them into fixed-length sequences
* ``token_planes``     - compact binary files of token ids, stored as shuffled planes
* ``url_reputation``   - URL rules and host reputation shrunk towards domain and suffix
* ``warc``             - writes WARC archives and assembles captures from their records
* ``vector_links``     - near-duplicate embeddings through small-world graphs
* ``language_mixture`` - languages of a document as a mixture
* ``collocations``     - phrases whose words stand together more often than by chance
* ``mixing``           - mixes sources to target weights without repeating any too often
* ``prefix_trie``      - the trie of conversations that begin alike

Each operator is a function over DataFrames with its own parameters; a
``run_*`` function beside it applies it to a folder of tables.
"""
