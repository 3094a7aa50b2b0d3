"""Prepare text corpora for language-model training: cleaning, deduplication, mixing and tokenising.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- every input row is returned once with all its columns, and empty input produces empty output;
- an added column overwrites an input column of the same name, and no other column names are reserved;
- null text is treated as empty, and text is never truncated;
- ``doc_id`` may be null or duplicated. Rows are the same document only if both id and text are equal.

Nothing outside this package imports it.
"""
