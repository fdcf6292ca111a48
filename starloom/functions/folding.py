"""Comparing names and words regardless of case and accents.

Spark has no canonical decomposition, so that one step runs in Python, on Arrow
batches; splitting, counting and joining stay in the engine.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def without_marks(text: str) -> str:
    """``text`` canonically decomposed, without marks (Unicode category M), in lower case."""
    if text.isascii():
        return text.lower()
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M").lower()


@F.pandas_udf(StringType())
def folded(texts: pd.Series) -> pd.Series:
    """Each text without marks and in lower case; NULL stays NULL."""
    return texts.map(without_marks, na_action="ignore")


def folded_name(text: Column | str) -> Column:
    """A name without marks, in lower case, with single inner and no outer spaces; NULL if nothing is left."""
    return F.nullif(F.btrim(F.regexp_replace(folded(text), r"(?U)\s+", " ")), F.lit(""))
