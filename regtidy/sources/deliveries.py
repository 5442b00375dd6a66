"""Parsing delivered files whose whole content sits in one text column.

Delimited files (CSV, TSV, SSV, PSV) are split into records and fields with
Spark's regular-expression functions, so parsing stays on the JVM: a record is
a run of quoted strings (which may span lines) and other characters up to a
line end; a field is a quoted string or a run without separator and quote.
NDJSON lines and JSON table documents are parsed with ``from_json``.

Each file is one row, and files are spread over tasks by Spark, so the work
grows with the number of files, never with one task. Bad input is never dropped
silently: it goes to a quarantine DataFrame with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regtidy import storage
from regtidy.functions.cells import unescape_null_text
from regtidy.sources.delimited import SEPARATORS

# The fields a delivered registration record may carry, in output order.
DELIVERY_FIELDS = (
    "id_paciente", "sexo", "obito", "bairro", "religiao", "renda_familiar", "data_nascimento",
    "meios_transporte", "meios_comunicacao", "altura", "peso", "updated_at",
)

RECORD_COLUMNS = ["file_id", "registro", *DELIVERY_FIELDS]
QUARANTINE_COLUMNS = ["file_id", "registro", "formato", "motivo"]



def _computed(**values: Column) -> Column:
    """Columns to select that are computed once for each row, however many later expressions read them.

    Spark may put a projected expression into every expression that names it, and would parse a record again for each
    of its fields. It doesn't do so with what a generator returns.
    """
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in values.items()])))


def _field(sep: str) -> str:
    """Regular expression of one field as written.

    A quote opens only at the start of a field; elsewhere it is text. Inside quotes separators and line ends are
    text, and so is whatever follows the closing quote. A CR without LF is text too. Loops are "unrolled", with
    possessive quantifiers, so the regex engine iterates instead of recursing.
    """
    plain = f"[^{sep}\\r\\n]*+(?:\\r(?!\\n)[^{sep}\\r\\n]*+)*+"
    after = f"[^\"{sep}\\r\\n]*+(?:\\r(?!\\n)[^\"{sep}\\r\\n]*+)*+"
    return f"(?:\"[^\"]*+(?:\"{after}\"[^\"]*+)*+(?:\"{after}|\\z)|{plain})"


def record_pattern(sep: str) -> str:
    """Regular expression of one record (group 1) with its line end."""
    return f"({_field(sep)}(?:{sep}{_field(sep)})*+)(?:\\r?\\n|\\z)"


def field_pattern(sep: str) -> str:
    """Regular expression of one field (group 1) followed by its separator or the record's end."""
    return f"(?:(?<={sep})|\\A)({_field(sep)})(?:{sep}|\\z)"


def _matches(text: Column, sep: str | Column, pattern) -> Column:
    """Group 1 of all matches; ``sep`` is a separator or a column of format names (``csv``, ``tsv``, ...)."""
    if isinstance(sep, str):
        return F.regexp_extract_all(text, F.lit(pattern(sep)), 1)
    chosen = F
    for name, s in SEPARATORS.items():
        chosen = chosen.when(sep == name, F.lit(pattern(s)))
    return F.regexp_extract_all(text, chosen, 1)


def split_records(content: Column, sep: str | Column) -> Column:
    """Records of a delimited text, trailing blank lines removed."""
    def filled(recs: Column) -> Column:
        last = F.array_max(F.transform(recs, lambda r, i: F.when(r != "", i + 1).otherwise(F.lit(0))))
        return F.slice(recs, F.lit(1), F.coalesce(last, F.lit(0)))

    # The pattern also matches the empty end of the text; drop trailing empty records. The text is searched once.
    return F.get(F.transform(F.array(_matches(content, sep, record_pattern)), filled), F.lit(0))


def split_fields(record: Column, sep: str | Column) -> Column:
    """Fields of one record as written (quotes still on)."""
    return _matches(record, sep, field_pattern)


def field_value(token: Column) -> Column:
    """Decode a field: quoted text is literal (doubled quotes undone); unquoted NULL is null, _NULL is NULL."""
    # Most quoted text holds no quotes; only the rest needs a search.
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    plain = token.endswith('"') & (F.length(token) > 1) & ~inner.contains('"')
    quoted = F.when(plain, inner).otherwise(F.regexp_replace(F.substring(token, 2, 1 << 30), '"("?)', "$1"))
    return F.when(token.startswith('"'), quoted).otherwise(unescape_null_text(token))


def unterminated(fields: Column) -> Column:
    """True when a quote is still open at the end of the record's fields as written."""
    return F.exists(fields, lambda t: t.startswith('"') & ((F.length(t) - F.length(F.replace(t, F.lit('"'), F.lit("")))) % 2 == 1))


def _divided(tagged: DataFrame, carry: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) of tagged records: those without and those with a reason in ``__why``.

    Fields travel in one struct, so they may have any name.
    """
    good = tagged.filter(F.col("__why").isNull()).select(*carry, "file_id", "registro", "__fields.*")
    bad = tagged.filter(F.col("__why").isNotNull()).select("file_id", "registro", F.col("__fmt").alias("formato"), F.col("__why").alias("motivo"))
    return good, bad


def parse_delimited(files: DataFrame, fmt: str | None, fields: tuple[str, ...] = DELIVERY_FIELDS,
                    store: bool = False) -> tuple[DataFrame, DataFrame]:
    """``files(file_id, conteudo[, formato])`` -> (records with ``fields`` as text, quarantine).

    With ``fmt`` None each file's own ``formato`` picks its separator, so files of
    every delimited format are parsed in one pass. Whoever reads both results should
    ``store`` the parsed records, or the files are parsed for each.
    """
    tagged = _tagged_delimited(files, fmt, fields, ())
    return _divided(storage.cut_lineage(tagged) if store else tagged)


def _tagged_delimited(files: DataFrame, fmt: str | None, fields: tuple[str, ...], carry: tuple[str, ...]) -> DataFrame:
    fmt_col = F.lit(fmt) if fmt is not None else F.col("formato")
    keep = list(carry)
    # A fixed format splits on its separator; otherwise each row's format name picks it.
    sep = SEPARATORS[fmt] if fmt is not None else F.col("__fmt")
    recs = files.select("file_id", *keep, fmt_col.alias("__fmt"), F.col("conteudo")).select(
        "file_id", *keep, "__fmt", _computed(__recs=split_records(F.col("conteudo"), sep))
    )
    headed = recs.select(
        "file_id", *keep, "__fmt", "__recs", _computed(__hdr=F.transform(split_fields(F.get("__recs", F.lit(0)), sep), field_value))
    )
    # Where the fields stand is looked up once for each file. No generated row carries the whole file.
    placed = headed.select(
        "file_id", *keep, "__fmt", "__recs",
        _computed(__width=F.size("__hdr"), __places=F.array(*[F.array_position("__hdr", name).cast("int") for name in fields])),
    )
    rows = placed.select(
        "file_id", *keep, "__fmt", "__width", "__places", F.posexplode(F.slice("__recs", 2, 1 << 30)).alias("__i", "__rec")
    ).select("file_id", *keep, "__fmt", "__width", "__places", "__i", _computed(__written=split_fields(F.col("__rec"), sep)))
    bad_count = F.size("__written") != F.col("__width")
    reason = F.when(unterminated(F.col("__written")), F.lit("unterminated_quote")).when(bad_count, F.lit("field_count"))
    parsed = rows.select(
        "file_id", *keep, "__fmt", "__places", (F.col("__i") + 1).cast("long").alias("registro"),
        _computed(__vals=F.transform("__written", field_value), __why=reason),
    )
    place = [(name, F.get("__places", F.lit(i))) for i, name in enumerate(fields)]
    return parsed.select(
        *keep, "file_id", "registro", "__fmt", "__why",
        F.struct(*[F.when(F.col("__why").isNull() & (at > 0), F.element_at("__vals", at)).alias(name) for name, at in place]).alias("__fields"),
    )


def trimmed_cells(files: DataFrame) -> DataFrame:
    """``files(file_id, formato, conteudo)`` -> ``(file_id, linha, celulas)`` without trailing blank lines and columns.

    The header is line 1. A cell is blank when null, empty or missing. Blank lines and columns before a filled cell
    stay, and every line gets the same number of cells. A last line with an open quote is left out; a file without a
    filled cell gives no rows.
    """
    def last_filled(cells: Column, filled) -> Column:
        return F.coalesce(F.array_max(F.transform(cells, lambda c, i: F.when(filled(c), i + 1))), F.lit(0))

    written = F.transform(split_records(F.col("conteudo"), F.col("formato")), lambda r: split_fields(r, F.col("formato")))
    lines = files.select("file_id", F.filter(written, lambda fields: ~unterminated(fields)).alias("__written")).select(
        "file_id", F.transform("__written", lambda fields: F.transform(fields, field_value)).alias("__lines")
    )
    ends = lines.withColumn("__ends", F.transform("__lines", lambda cells: last_filled(cells, lambda c: F.coalesce(c != "", F.lit(False)))))
    kept = ends.select(
        "file_id", F.array_max("__ends").alias("__width"),
        F.slice("__lines", F.lit(1), last_filled(F.col("__ends"), lambda end: end > 0)).alias("__lines"),
    )
    return kept.select("file_id", "__width", F.posexplode("__lines").alias("__i", "__cells")).select(
        "file_id", (F.col("__i") + 1).cast("long").alias("linha"),
        F.transform(F.sequence(F.lit(0), F.col("__width") - 1), lambda i: F.get("__cells", i)).alias("celulas"),
    )


def _one_object(text: Column) -> Column:
    """True when a text is one complete JSON object with nothing after it."""
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    return F.coalesce(F.json_object_keys(text).isNotNull() & (F.size(alone) == 1), F.lit(False))


def parse_ndjson(files: DataFrame, fields: tuple[str, ...] = DELIVERY_FIELDS) -> tuple[DataFrame, DataFrame]:
    """One JSON object per non-blank line; registro is the line number."""
    return _divided(storage.cut_lineage(_tagged_ndjson(files, fields, ())))


def _tagged_ndjson(files: DataFrame, fields: tuple[str, ...], carry: tuple[str, ...]) -> DataFrame:
    keep = list(carry)
    lines = files.select("file_id", *keep, F.posexplode(F.split(F.col("conteudo"), "\r?\n", -1)).alias("__i", "__line")).filter(
        F.trim(F.col("__line")) != ""
    ).select("file_id", *keep, (F.col("__i") + 1).cast("long").alias("registro"), "__line")
    schema = ", ".join(f"`{n}` string" for n in fields)
    ok = _one_object(F.col("__line"))
    return lines.select(
        *keep, "file_id", "registro", F.lit("ndjson").alias("__fmt"), F.when(~ok, F.lit("bad_json")).alias("__why"),
        F.from_json(F.when(ok, F.col("__line")), schema).alias("__fields"),
    )


def parse_json_tables(files: DataFrame, fields: tuple[str, ...] = DELIVERY_FIELDS) -> tuple[DataFrame, DataFrame]:
    """``{"columns": [...], "rows": [...]}`` documents; rows are arrays or objects."""
    return _divided(storage.cut_lineage(_tagged_json_tables(files, fields, ())))


def _tagged_json_tables(files: DataFrame, fields: tuple[str, ...], carry: tuple[str, ...]) -> DataFrame:
    """As records of a document, or one record 0 with the reason if the document does not parse."""
    keep = list(carry)
    doc = files.select(
        "file_id", *keep,
        F.from_json("conteudo", "columns array<string>, rows array<string>").alias("__d"),
        _one_object(F.col("conteudo")).alias("__ok"),
    )
    ok = F.col("__ok") & F.col("__d.rows").isNotNull()
    # A document that does not parse keeps one row; one without rows keeps none.
    listed = F.when(ok, F.col("__d.rows")).otherwise(F.array(F.lit(None).cast("string")))
    rows = doc.select(
        "file_id", *keep, F.when(~ok, F.lit("bad_json")).alias("__why"), F.col("__d.columns").alias("__cols"), F.posexplode(listed).alias("__i", "__row")
    ).select(
        "file_id", *keep, "__why", F.when(F.col("__why").isNull(), F.col("__i") + 1).otherwise(0).cast("long").alias("registro"), "__cols",
        F.from_json("__row", "array<string>").alias("__arr"),
        F.from_json("__row", "map<string,string>").alias("__obj"),
    )

    def value(name: str) -> Column:
        idx = F.array_position("__cols", name).cast("int")
        from_arr = F.when(idx > 0, F.get("__arr", idx - 1))
        from_obj = F.col("__obj").getItem(name)
        return F.when(F.col("__arr").isNotNull(), from_arr).otherwise(from_obj).alias(name)

    return rows.select(*keep, "file_id", "registro", F.lit("json").alias("__fmt"), "__why", F.struct(*[value(n) for n in fields]).alias("__fields"))


def parse_workbooks(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``{"names": [...], "tables": {name: {"columns": [...], "rows": [...]}}}`` documents: (records, quarantine).

    Every listed table is read once: ``(file_id, tabela, registro, valores)``, one record per entry of its rows, which
    is an array in column order or an object. Quarantined are documents that do not parse or list no names
    (``bad_json``) and listed names without a table of columns and rows (``missing_table``).
    """
    docs = files.select(
        "file_id", F.from_json("conteudo", "names array<string>, tables map<string,string>").alias("__d"),
        _one_object(F.col("conteudo")).alias("__ok"),
    ).withColumn("__ok", F.col("__ok") & F.col("__d.names").isNotNull())
    named = docs.filter("__ok").select("file_id", "__d.tables", F.explode(F.array_distinct("__d.names")).alias("tabela")).select(
        "file_id", "tabela", F.from_json(F.col("tables")[F.col("tabela")], "columns array<string>, rows array<string>").alias("__t")
    )
    whole = F.col("__t.columns").isNotNull() & F.col("__t.rows").isNotNull()
    rows = named.filter(whole).select("file_id", "tabela", "__t.columns", F.posexplode("__t.rows").alias("__i", "__row")).select(
        "file_id", "tabela", (F.col("__i") + 1).cast("long").alias("registro"), "columns",
        F.from_json("__row", "array<string>").alias("__arr"), F.from_json("__row", "map<string,string>").alias("__obj"),
    )
    good = rows.select("file_id", "tabela", "registro", F.transform("columns", lambda name, i: F.struct(
        name.alias("coluna"), F.when(F.col("__arr").isNotNull(), F.get("__arr", i)).otherwise(F.col("__obj")[name]).alias("valor")
    )).alias("valores"))
    bad = docs.filter(~F.col("__ok")).select("file_id", F.lit(None).cast("string").alias("tabela"), F.lit("bad_json").alias("motivo"))
    return good, bad.unionByName(named.filter(~whole).select("file_id", "tabela", F.lit("missing_table").alias("motivo")))


def tag_deliveries(deliveries: DataFrame) -> DataFrame:
    """Every record of ``(file_id, nome, formato, conteudo)`` files, each file once, with the reason ``__why`` if it is bad.

    Three passes over the distinct files: every delimited format at once, NDJSON,
    and JSON tables. File name and format travel with the records.
    """
    files = deliveries.dropDuplicates(["file_id"])
    fields, carry = DELIVERY_FIELDS, ("formato", "nome")
    known = F.coalesce(F.col("formato").isin(*SEPARATORS, "ndjson", "json"), F.lit(False))
    unknown = files.filter(~known).select(
        *carry, "file_id", F.lit(0).cast("long").alias("registro"), F.col("formato").alias("__fmt"), F.lit("unknown_format").alias("__why"))
    return (
        _tagged_delimited(files.filter(F.col("formato").isin(*SEPARATORS)), None, fields, carry)
        .unionByName(_tagged_ndjson(files.filter(F.col("formato") == "ndjson"), fields, carry))
        .unionByName(_tagged_json_tables(files.filter(F.col("formato") == "json"), fields, carry))
        .unionByName(unknown, allowMissingColumns=True)
    )


def parse_deliveries(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) of delivered files of all formats. Files are parsed once, and the outcome is stored for both."""
    good, bad = _divided(storage.cut_lineage(tag_deliveries(deliveries)), ("formato", "nome"))
    return good.select("formato", "nome", *RECORD_COLUMNS), bad


def quarantined(deliveries: DataFrame) -> DataFrame:
    """Only the quarantine of ``parse_deliveries``."""
    return _divided(tag_deliveries(deliveries))[1]


def text_files(spark, path: str) -> DataFrame:
    """Each file under ``path`` as one row ``(file_id, conteudo)``, for parsing written exports back."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64(F.input_file_name()).alias("file_id"), F.col("value").alias("conteudo")
    )
