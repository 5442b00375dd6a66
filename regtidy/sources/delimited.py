"""Delimited text (CSV, TSV, SSV, PSV) that round-trips every value.

Layout: a header line, the chosen separator, CRLF line ends by default. A field
is enclosed in double quotes when it is empty or holds the separator, a quote,
CR, LF or leading/trailing whitespace; inner quotes are doubled. Null is the
unquoted text ``NULL``; text that looks like it (``NULL``, ``_NULL``, ...) gains
one leading underscore. Dates are ``yyyy-MM-dd`` and timestamps
``yyyy-MM-dd HH:mm:ss[.ffffff]``.

Fields are formatted with column expressions and joined into lines; each task
then writes its own part file with the header as its first line, so writing
stays fully parallel and no writer re-quotes the already formatted fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regtidy.functions.cells import NULL_TEXT, escape_null_text

# Separators by format name; PSV uses the pile-of-poo character U+1F4A9.
SEPARATORS = {"csv": ",", "tsv": "\t", "ssv": ";", "psv": "\U0001F4A9"}
CRLF = "\r\n"

# Characters that a field must not begin or end with unless it is quoted.
WHITESPACE = " \t\n\x0b\f\r"

# Types whose text never holds a separator, a quote, a line end or outer spaces.
PLAIN_TYPES = (T.IntegralType, T.FractionalType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)

# Rows per written part file; keeps every file small enough to be read back as one value.
MAX_ROWS_PER_FILE = 100_000


def format_field(c: Column, t: T.DataType, sep: str) -> Column:
    """One field as written: quoted when needed, null as unquoted NULL."""
    if isinstance(t, PLAIN_TYPES):
        return F.coalesce(c.cast("string"), F.lit(NULL_TEXT))
    text = c if isinstance(t, T.StringType) else c.cast("string")
    needs_quote = (text == "") | (F.btrim(text, F.lit(WHITESPACE)) != text)
    for mark in (sep, '"', "\r", "\n"):
        needs_quote = needs_quote | text.contains(mark)
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    # Text that looks like the null marker never needs quotes.
    return F.when(text.isNull(), F.lit(NULL_TEXT)).when(needs_quote, quoted).otherwise(escape_null_text(text))


def delimited_lines(df: DataFrame, fmt: str = "csv") -> DataFrame:
    """One text column ``value``: each row as a formatted delimited line (no line end)."""
    sep = SEPARATORS[fmt]
    fields = [format_field(F.col(f.name), f.dataType, sep) for f in df.schema.fields]
    return df.select(F.concat_ws(sep, *fields).alias("value"))


def _with_headers(lines: DataFrame, header: str, rows_per_file: int) -> DataFrame:
    """Insert the header before every ``rows_per_file`` lines of a task.

    The writer cuts files every ``rows_per_file + 1`` lines, so each part file
    starts with exactly one header.
    """
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    first = row_in_task % rows_per_file == 0
    return lines.select(F.explode(F.when(first, F.array(F.lit(header), "value")).otherwise(F.array("value"))).alias("value"))


def write_delimited(df: DataFrame, path: str, fmt: str = "csv", line_sep: str = CRLF,
                    rows_per_file: int | None = None) -> None:
    """Write ``df`` as delimited part files, each starting with the header line."""
    sep = SEPARATORS[fmt]
    n = rows_per_file or MAX_ROWS_PER_FILE
    header = sep.join(format_field_name(f.name, sep) for f in df.schema.fields)
    lines = _with_headers(delimited_lines(df, fmt), header, n)
    # Bounded part files: each is later read back whole as one value.
    lines.write.mode("errorifexists").option("lineSep", line_sep).option("maxRecordsPerFile", n + 1).text(path)


def write_ordered_table(df: DataFrame, path: str, order: str, header_row: DataFrame, fmt: str = "csv",
                        line_sep: str = CRLF) -> None:
    """Write rows of ``df`` in ``order`` as delimited text whose header line is ``header_row``.

    For layouts whose first row is itself the header (such as the flat diff
    layout). Rows are range-sorted, so part files hold consecutive ranges and
    read in name order give the whole sequence; each part file starts with the
    header line so it can be read on its own.
    """
    cols = [c for c in df.columns if c != order]
    header = delimited_lines(header_row.select(*cols), fmt).first()[0]
    lines = delimited_lines(df.orderBy(order).select(*cols), fmt)
    _with_headers(lines, header, MAX_ROWS_PER_FILE).write.mode("errorifexists").option(
        "lineSep", line_sep).option("maxRecordsPerFile", MAX_ROWS_PER_FILE + 1).text(path)


def format_field_name(name: str, sep: str) -> str:
    if name == "" or sep in name or any(ch in name for ch in '"\r\n') or name != name.strip():
        return '"' + name.replace('"', '""') + '"'
    return name


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    """Read files written by ``write_delimited`` back with ``schema``.

    Each file is read whole and parsed with the same JVM-side record and field
    splitting used for delivered files, which keeps CR LF inside quoted values
    exactly (a line-based CSV reader would normalise it). Files are spread over
    tasks, so parallelism comes from the number of part files.
    """
    from regtidy.sources import deliveries

    names = tuple(f.name for f in schema.fields)
    files = deliveries.text_files(spark, path)
    good, _ = deliveries.parse_delimited(files, fmt, names)
    return good.select(*[
        (F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])
