"""Operators that turn a large text corpus into training data for language models.

All operators handle edge cases the same way, as implemented in :mod:`signalsieve.llm.corpus`:

- Ids are integers. Rows with a null id can't be referenced and are dropped.
- Rows are deduplicated by id, keeping the one with the greatest text.
- Null text is treated as empty. Documents are not split, so each must fit in one task.
- Columns that an operator doesn't use are never read, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

from signalsieve.functions.arrays import register_pickle_by_value

register_pickle_by_value(__name__)
