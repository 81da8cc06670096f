"""Text corpus preparation for LLM training: profiling, filtering, deduplication, mixing, sharding.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and follow the same contract:

- Every input row produces a result, even if its ``doc_id`` is null or duplicated. Rows with the
  same ``doc_id`` and ``text`` produce the same result unless the operator documents otherwise.
- Empty input produces an empty result with the usual schema.
- Extra input columns do not affect an operator. Operators that *add* columns pass the extra
  columns through and overwrite any that share a name with their output columns.
"""
