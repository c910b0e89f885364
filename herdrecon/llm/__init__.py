"""Operators for preparing training text: language, near copies, repeats, leaks, quality, mixing and sharding.

They work on a table of documents (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``) or of web
pages. ``queries`` holds one ready-made job per operator; ``common`` the helpers they share.
"""
