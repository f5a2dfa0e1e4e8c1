"""Preparation of text corpora for training language models.

Document operators read the columns ``doc_id`` (an integer) and ``text``. Reports have a fixed schema and ignore
all other input columns, while filters return the input columns unchanged, so extra columns never cause name
collisions. Empty input produces an empty result.
"""
