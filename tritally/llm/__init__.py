"""Operators that turn a raw text corpus into training data for language models.

They cover filtering (``quality``, ``toxicity``, ``language``, ``secrets``), deduplication
(``exact_dedup``, ``jaccard``, ``embedding_dedup``, ``substring_dedup``, ``periodic_runs``), data
selection (``importance``, ``mixing``) and tokenization (``bpe``, ``token_files``). ``queries``
applies each operator to a directory of tables. The rest of the library does not depend on this
package.

A corpus is any DataFrame with an integer ``doc_id`` column and a string ``text`` column. Unless an
operator documents otherwise, null text is treated as empty, text is never truncated, empty input
produces empty output, and output columns overwrite input columns of the same name.
"""
