"""Text keys that Spark has no built-in function for.

Unicode normalisation runs as an Arrow-batched pandas UDF: a small per-value
helper, vectorised per batch, inside an otherwise JVM-side plan. The UDF is
built as a closure so that it is shipped to the Python workers by value and
does not need this package installed on the executors.
"""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(r"\s+")


def _name_key(value):
    """NFKC form, case-folded, trimmed, each run of white space one space."""
    if value is None:
        return None
    folded = unicodedata.normalize("NFKC", value).casefold()
    return _SPACES.sub(" ", folded).strip()


def name_key(col) -> Column:
    """Column of :func:`_name_key` applied to ``col``."""
    def keys(names):
        import re as _re
        import unicodedata as _ud
        spaces = _re.compile(r"\s+")

        def one(v):
            return spaces.sub(" ", _ud.normalize("NFKC", v).casefold()).strip()
        return names.map(one, na_action="ignore")

    return F.pandas_udf(keys, T.StringType())(F.col(col) if isinstance(col, str) else col)
