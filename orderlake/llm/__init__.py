"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it.

* Extraction: ``html_text``.
* Filtering: ``quality_rules``, ``decontamination``, ``licenses``, ``pii``.
* Deduplication: ``jaccard`` (documents), ``substring_dedup`` (words), ``byte_dedup`` (bytes).
* Training formats: ``reply_trees`` with ``chat``, and ``packing``.

``corpus`` documents their null and duplicate handling; ``queries`` applies them to stored tables.
"""
