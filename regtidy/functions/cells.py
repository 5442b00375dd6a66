"""Cell values as text, for exports and markers that mix column types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for null in flat text layouts.
NULL_TEXT = "NULL"


def cell_text(c: Column, t: T.DataType) -> Column:
    """A value as text: dates ``yyyy-MM-dd``, timestamps ``yyyy-MM-dd HH:mm:ss[.ffffff]``, numbers as Spark prints them."""
    if isinstance(t, T.StringType):
        return c
    return c.cast("string")


def null_marked(c: Column) -> Column:
    """Text with null written as ``NULL`` (for conflict markers)."""
    return F.coalesce(c, F.lit(NULL_TEXT))


def escape_null_text(c: Column) -> Column:
    """Text that looks like the null marker gains one leading underscore (``NULL`` -> ``_NULL``)."""
    return F.when(c.endswith(NULL_TEXT) & c.rlike(r"\A_*NULL\z"), F.concat(F.lit("_"), c)).otherwise(c)


def unescape_null_text(c: Column) -> Column:
    """Inverse of ``escape_null_text``: unquoted ``NULL`` is null, ``_NULL`` is the text ``NULL``."""
    return F.when(c == F.lit(NULL_TEXT), F.lit(None).cast("string")).when(
        c.endswith(NULL_TEXT) & c.rlike(r"\A_+NULL\z"), F.substring(c, 2, 1 << 30)
    ).otherwise(c)


_WHOLE = r"\A[+-]?[0-9]+\z"
_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?\z"


def typed_value(text: Column, t: T.DataType) -> Column:
    """Text converted to a column type; text that is not wholly a value of the type becomes null.

    A plain cast also takes type suffixes (``12d``), partial dates (``2024``) and text after a date.
    """
    if isinstance(t, T.StringType):
        return text
    forms = {
        T.ByteType: _WHOLE, T.ShortType: _WHOLE, T.IntegerType: _WHOLE, T.LongType: _WHOLE, T.FloatType: _NUMBER,
        T.DoubleType: _NUMBER, T.DecimalType: _NUMBER, T.DateType: _DATE, T.TimestampType: _TIME, T.TimestampNTZType: _TIME,
    }
    form = forms.get(type(t))
    return text.try_cast(t) if form is None else F.when(text.rlike(form), text.try_cast(t))
