"""Text corpus preprocessing for language model training.

* Filters: ``url_filter``, ``quality`` and ``toxicity``.
* Deduplication: ``exact_dedup``, ``simhash`` and ``suffix_dedup``.
* Tokenization: ``bpe``, ``token_counts`` and ``packing``.
* Archives: ``warc``.

All operators follow the same input conventions. Null text is treated as empty, and text is never truncated.
Each row is a separate document, even if it is a duplicate or its id is null or not unique; null ids sort
last wherever the smallest id is selected. Empty input produces an empty result. Columns that an operator
does not read may have any name: verdict tables omit them, and the ``drop_`` functions preserve them.

Nothing else in the library imports this package.
"""
