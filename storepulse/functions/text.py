"""Text normalisation helpers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Maximal runs of Unicode letters or digits; combining marks and other number signs separate.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


@pandas_udf(StringType())
def nfkc(text: pd.Series) -> pd.Series:
    """Unicode NFKC form (full-width letters, digits and brackets become ASCII). Spark has no
    built-in normaliser, so this runs as an Arrow-batched UDF; nulls stay null."""
    return text.map(lambda t: None if t is None else unicodedata.normalize("NFKC", t))


def json_object(text: str | Column, schema: str) -> Column:
    """The text as one JSON object of a map type; null if anything else stands before or after it.

    Spark's parser stops after the first value, so the text is read as the only element of a list."""
    text = F.col(text) if isinstance(text, str) else text
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>")
    return F.when(F.size(listed) == 1, listed[0])
