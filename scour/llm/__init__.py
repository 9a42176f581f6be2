"""Preparing text corpora for language-model training.

Each module is one operation on a table of documents (``doc_id``, ``text`` and any
other columns) or vectors, as functions from DataFrame to DataFrame:

* ``sharding``        uniformly shuffled shards of equal row counts
* ``language_model``  token log-probabilities from a log-bilinear model
* ``disclosure``      personal data, and the terms that give it away
* ``mixing``          sources drawn to target weights
* ``toxicity``        a chain of text classifiers
* ``nearest``         exact top-k search by inner product
* ``id_files``        token ids as compressed byte planes
* ``near_copies``     groups of texts that share most word shingles
* ``exact_copies``    groups of texts equal but for white space
* ``word_pieces``     byte-pair encoding and decoding of words
* ``spelling``        words grouped with their misspelt variants
* ``whitening``       vectors as principal components of variance one
* ``secret_scan``     passwords, keys and random strings in texts

``tables`` and ``words`` hold what they share.
"""
