"""Prepare a text corpus for training language models.

Operators take and return DataFrames. Spark handles partitioning, shuffles and joins, and NumPy
processes size-bounded chunks within each task. Unless documented otherwise:

- Operators return one row per input row: duplicates are kept and empty input gives empty output.
- Null text is treated as an empty string. IDs are passed through and may be null or duplicated.
- Texts are never truncated. A text over the chunk size limit gets its own chunk and is processed
  in sections where the algorithm allows.
- Other columns pass through, unless overwritten by an output column of the same name.
"""

from chatyard.session import ship_modules_with_tasks

ship_modules_with_tasks(__name__)
