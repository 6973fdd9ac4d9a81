"""Unicode normalisation of names.

Spark has no built-in Unicode normal form, so NFC and the full Unicode
lower case that follows it run in Python on Arrow batches (a vectorised
pandas UDF), once per distinct spelling. White-space handling stays in
Spark.
"""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark import cloudpickle

# Executors may not have this package installed: ship this module's code
# with the tasks that use it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nfc_lower(names: pd.Series) -> pd.Series:
    """Unicode NFC followed by full Unicode lower case; NULL stays NULL."""
    return names.map(
        lambda s: unicodedata.normalize("NFC", s).lower() if isinstance(s, str) else None
    )
