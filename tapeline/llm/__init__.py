"""Prepare text corpora for training language models: filter, deduplicate, tokenize, format, pack and archive.

Operators that evaluate individual rows return their input with added columns. Input columns with the same name
are overwritten; all others pass through. Nothing else in the library depends on this subpackage.
"""
