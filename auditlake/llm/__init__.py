"""Text preprocessing for language model training: filtering, deduplication, tokenization and packing.

The operators take *documents*, a DataFrame with the columns ``doc_id`` (an integer) and ``text``.
Unless its docstring says otherwise, every operator handles edge cases in the same way:

- Null text is treated as empty. Each text is read in full and must fit in a task's memory.
- Rows are not deduplicated: a duplicate row, or a row with a duplicate or null id, gets its own result.
- An empty input produces an empty result with the usual schema.
- Extra columns are never read, regardless of their names or null values. Operators that report on
  documents drop them, and those that filter or rewrite documents pass them through.

Nothing outside this package depends on it.
"""
