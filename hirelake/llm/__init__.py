"""Prepare text corpora for language model training.

Nothing else in the library depends on this package. Its operators share these conventions:

- Null text is treated as an empty string, and texts are always processed in full.
- Row-wise operators return their input with added columns. Existing columns with the same names are overwritten;
  all others pass through. Duplicate rows are preserved, and empty input produces empty output.
- Intermediate tables are materialized in a `ScratchFolder`, so losing an executor only reruns that executor's tasks.
  The folder must outlive the returned DataFrame.
"""
