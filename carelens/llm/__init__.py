"""Operators that prepare text for training language models.

Each module holds one operator: byte-pair encoding, a secret scan, chat
formatting, line-based quality rules, near copies by SimHash, web-archive
conversion, a quality classifier, I-Match fingerprints, token counts and
sequence packing. ``jobs`` applies them to the tables of a data folder.
"""
