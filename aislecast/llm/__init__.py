"""Text corpus preparation for language model training: extract, filter, deduplicate and pack.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` (integer) and ``text``, and:

- returns every input row with its output columns added. These overwrite input columns of the same
  name, and all other columns pass through unchanged;
- treats null text as an empty string, and never truncates its input text;
- orders documents by ``doc_id``, nulls last. Different texts with the same id are distinct
  documents, ordered by a hash. Rows with identical id and text get the same result;
- returns an empty DataFrame for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
