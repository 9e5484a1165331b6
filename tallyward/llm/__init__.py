"""Prepare a text corpus for language-model training: extract, clean, deduplicate, mix, tokenize and pack.

All operators follow these conventions, in addition to those in their own docstrings:

- A *word* is a sequence of characters other than ASCII whitespace. Null text is treated as an empty string.
- An operator reads only the columns it specifies, so other columns may have any name.
- Empty input produces an empty result with the usual schema.
- Cleaning, extraction and packing work row by row. The other operators identify rows by id and deduplicate
  their input with `tables.deduplicate_by_key`.
- Intermediate data is stored in shuffle files or under `spark.checkpoint.dir`, so losing an executor only
  requires rerunning its tasks.
"""
