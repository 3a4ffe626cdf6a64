"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. All its operators follow these conventions:

* They read only the columns they document, so extra columns are ignored regardless of name.
* Rows with a null id are dropped, and the rest are deduplicated by id; see `corpus.deduplicate_by_key`.
* Null text is treated as an empty string, and empty input produces an empty result.
* Intermediate tables are written under `spark.checkpoint.dir`, and all randomness is seeded, so a task
  retried after executor loss produces the same rows.
"""
