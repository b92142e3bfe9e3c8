"""Preparing text for language-model training: one module per operation.

Every operation takes a ``documents`` DataFrame (``doc_id``, ``text``, and for
some ``lang`` or ``source``), reads only the columns it names, and returns new
columns beside ``doc_id``; other columns, whatever they are called, are left
alone.  ``queries`` holds ready-made jobs over a folder of tables.
"""
