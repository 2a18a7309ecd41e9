"""Text corpus preprocessing for language model training.

* Filtering: ``quality``, ``toxicity``, ``jaccard`` (near-duplicates) and ``decontamination`` (benchmark leakage).
* Scoring: ``context_mixing``, with ``unigrams`` as its baseline.
* Training inputs: ``tokens``, ``packing``, ``chat``, ``token_records`` and ``sharding``.
* Web archives: ``warc`` and ``capture_index``.

``jobs`` applies each of these to stored tables. Nothing outside this package depends on it.
"""
