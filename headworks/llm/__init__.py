"""Operators that turn raw text and web pages into training data for language models.

Nothing else in Headworks imports this subpackage. The operators share these conventions:

* A document table has ``doc_id`` and ``text`` columns. Operators read no other columns unless documented, and
  other columns may have any name.
* Operators that compute metrics return a fixed schema and one row per input row, including duplicates. Operators
  named ``keep_*``, ``drop_*`` or ``strip_*`` preserve the input columns.
* Null text is treated as an empty string, text is never truncated, and an empty input produces an empty result.
* Token ids are encoded as a single binary value of little-endian unsigned 32-bit integers.
"""
