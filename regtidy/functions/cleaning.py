"""Column rules that clean one field of a registration form.

Each function maps a ``Column`` to a ``Column``; composing them in a single
``select`` keeps the cleaning of a whole table a narrow projection.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Yes/no answers: only these exact texts count; everything else becomes null.
FLAG_TRUE = ("True", "1")
FLAG_FALSE = ("False", "0")

# English answers of the sex field, translated to the Portuguese labels.
SEX_LABELS = {"male": "Masculino", "female": "Feminino"}

# Characters that serialise a multi-select answer as a list literal; double quotes are kept.
LIST_SYNTAX_CHARS = "[]'"

# Separator used when the surviving elements of a multi-select answer are joined again.
LIST_JOIN = ", "


def normalize_flag(c: Column) -> Column:
    """Exact yes/no mapping to 1, 0 or null; no trimming or case folding."""
    return F.when(c.isin(*FLAG_TRUE), F.lit(1)).when(c.isin(*FLAG_FALSE), F.lit(0)).cast("int")


def translate_values(c: Column, mapping: Mapping[str, str]) -> Column:
    """Replace exact values by their translation; other values (null included) pass unchanged."""
    out = None
    for raw, label in mapping.items():
        out = (F.when(c == F.lit(raw), F.lit(label)) if out is None else out.when(c == F.lit(raw), F.lit(label)))
    return c if out is None else out.otherwise(c)


def restrict_domain(c: Column, accepted: Mapping[str, str], blank: str = "") -> Column:
    """An accepted raw value becomes its label; anything else, null included, becomes ``blank``.

    Values that are their own label share one ``isin`` branch, and so do values with
    the same other label, so the expression stays a short CASE for large vocabularies.
    """
    own = [raw for raw, label in accepted.items() if raw == label]
    by_label: dict[str, list[str]] = {}
    for raw, label in accepted.items():
        if raw != label:
            by_label.setdefault(label, []).append(raw)
    out = F.when(c.isin(*own), c) if own else None
    for label, raws in by_label.items():
        cond = c.isin(*raws)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(blank) if out is None else out.otherwise(F.lit(blank))


def repair_escapes(c: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    """Replace each literal escape text (such as the six characters ``\\u00e3``) by its letter.

    ``replace`` matches literally; a regular expression or a SQL literal would decode
    the backslash sequence first and silently repair nothing.
    """
    for seq, ch in escapes:
        c = F.replace(c, F.lit(seq), F.lit(ch))
    return c


# Literal escapes of one or more letters in a row; a surrogate counts only in a pair.
_UNIT = r"\\u(?![dD][89a-fA-F])[0-9a-fA-F]{4}|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
_ESCAPES = f"(?:{_UNIT})+"


def decode_escapes(c: Column) -> Column:
    """Turn every literal escape, such as the six characters ``\\u00E7``, into its letter, whichever letter it is."""
    letters = F.transform(F.regexp_extract_all(c, F.lit(_ESCAPES), F.lit(0)),
                          lambda run: F.decode(F.unhex(F.replace(run, F.lit("\\u"), F.lit(""))), "UTF-16BE"))
    # One more text stands between escapes than there are escapes.
    return F.array_join(F.zip_with(F.split(c, _ESCAPES, -1), letters, lambda text, letter: F.concat(text, F.coalesce(letter, F.lit("")))), "")


def list_answers(c: Column, dropped: str) -> Column:
    """The filled answers of a multi-select question, in order: ``dropped`` characters deleted, spaces around each trimmed."""
    parts = F.transform(F.split(F.translate(decode_escapes(c), dropped, ""), ",", -1), lambda part: F.trim(part))
    return F.filter(parts, lambda part: part != "")


def strip_list_syntax(c: Column, chars: str = LIST_SYNTAX_CHARS) -> Column:
    """Delete every bracket and apostrophe of a serialised list."""
    return F.translate(c, chars, "")


def filter_list_values(c: Column, accepted: Iterable[str], sep: str = ",", joiner: str = LIST_JOIN) -> Column:
    """Keep the elements whose space-trimmed text is accepted, untrimmed, in order, repeats kept.

    A null answer gives ``''``: ``concat_ws`` skips the null array.
    """
    vocab = sorted(set(accepted))
    kept = F.filter(F.split(c, sep, -1), lambda x: F.trim(x).isin(*vocab))
    return F.concat_ws(joiner, kept)
