"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames. Operators over ``documents``
expect the columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``;
each module ends with one function of (spark, folder) that applies its
operator to the tables of a folder.
"""
