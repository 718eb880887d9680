"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames: quality rules, near-duplicate
grouping, benchmark decontamination, licence and secret scans, pseudonyms for
personal data, chat formatting, token files, sequence packing and language-model
scores.  ``queries`` applies them to the tables of an input folder.  Python that runs
inside tasks is sent with the task, so executors need only the third-party packages.
"""

from starmart._shipping import ship_by_value

ship_by_value(__name__)
