"""Text corpus preparation for language model training: filtering, deduplication, tokenising and packing.

The operators take *documents*: any DataFrame with an integer ``doc_id`` and a ``text`` column. Common conventions:

* Null text is treated as an empty string, and empty input produces empty output.
* ``doc_id`` may be null or duplicated. When the smallest id is selected, nulls sort last.
* Other columns are ignored unless listed in ``carry``, which passes them through to the output. If a pass-through
  column has the same name as a result column, the result column takes precedence.
* Texts are never split. A task holds a few megabytes of text in memory at a time, or a single text if that is larger.

Nothing else in the library depends on this package.
"""
