"""Readers and writers: delivered record files, delimited text, code-list text, the lake."""
