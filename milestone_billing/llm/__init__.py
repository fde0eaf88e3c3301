"""Preparation of text corpora for training language models.

Each module holds one operator and the query that applies it to an export
folder with the tables ``documents``, ``labels``, ``pages``, ``benchmark`` and ``embeddings``:

* ``urls``        -- allow and block rules for hosts and paths.
* ``passages``    -- word passages that repeat across documents.
* ``surrogates``  -- replacement of personal data by consistent surrogates.
* ``scoring``     -- code lengths from context-tree weighting.
* ``simhash``     -- near-duplicate documents by fingerprint distance.
* ``leaks``       -- benchmark items inside documents.
* ``toxicity``    -- counterfactual-regularised toxicity classifier.
* ``quality``     -- divergence from a language's usual character and word mix.
* ``packing``     -- packing of token sequences into fixed lengths.
* ``substrings``  -- byte strings that repeat anywhere in the corpus.
* ``negatives``   -- hard negatives for training embeddings.
* ``infilling``   -- fill-in-the-middle forms of texts.
* ``token_counts`` -- number of tokens of each text.

``arrays`` holds the vectorised text kernels, ``repeats`` finds repeated windows for
``passages`` and ``substrings``, and ``store`` holds the helpers for
tables that are written once and read several times.
"""
