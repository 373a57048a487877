"""Operators that turn crawled text into training data for language models.

They filter, deduplicate, mix, archive and tokenize tables of documents (``doc_id``, ``text``) and web pages
(``page_id``, ``url``, ``html``). They also search, mine and cluster embeddings (``vec_id``, ``embedding``, ``label``).
Nothing else in the library depends on this package.
"""
