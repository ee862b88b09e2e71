"""Read JSON whose values are wanted as written."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A number outside strings, with all that lies between it and the number before.
_NUMBER = r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


def parse_json_text(text: Column, schema: T.DataType) -> Column:
    """One JSON value of ``schema``, or null if the text isn't exactly one.

    Numbers read into string fields keep their digits, such as 4.50 or 1e-05.
    """
    quoted = F.regexp_replace(text, _NUMBER, '$1"$2"')
    # as an array's only element, a value can't be followed by other text
    values = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), T.ArrayType(schema))
    # a lambda's argument is computed once, however often it is used
    return F.transform(F.array(values), lambda v: F.when(F.size(v) == 1, v[0]))[0]
