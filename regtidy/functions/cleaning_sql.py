"""The cleaning rules rendered as Spark SQL text.

A view defined by SQL text is re-analysed on every query, so it sees files
appended to its source since it was created; a view captured from a DataFrame
would keep the file listing of the moment it was made. The text produced here
applies exactly the rules of ``regtidy.operators.clean`` with inline rules.
"""

from __future__ import annotations

from regtidy.functions import cleaning as R
from regtidy.operators.clean import FORM_SPEC, FormSpec, Rules


def lit(s: str) -> str:
    """A Spark SQL string literal holding ``s`` verbatim (backslashes and quotes escaped)."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _in_list(values) -> str:
    return ", ".join(lit(v) for v in values)


def flag_sql(c: str) -> str:
    return (
        f"CAST(CASE WHEN {c} IN ({_in_list(R.FLAG_TRUE)}) THEN 1 "
        f"WHEN {c} IN ({_in_list(R.FLAG_FALSE)}) THEN 0 END AS INT)"
    )


def translate_sql(c: str, mapping: dict[str, str]) -> str:
    if not mapping:
        return c
    branches = " ".join(f"WHEN {c} = {lit(k)} THEN {lit(v)}" for k, v in mapping.items())
    return f"CASE {branches} ELSE {c} END"


def domain_sql(c: str, accepted: dict[str, str]) -> str:
    by_label: dict[str, list[str]] = {}
    for raw, label in accepted.items():
        by_label.setdefault(label, []).append(raw)
    if not by_label:
        return "''"
    branches = " ".join(f"WHEN {c} IN ({_in_list(raws)}) THEN {lit(label)}" for label, raws in by_label.items())
    return f"CASE {branches} ELSE '' END"


def list_sql(c: str, escapes: list[tuple[str, str]]) -> str:
    for seq, ch in escapes:
        c = f"replace({c}, {lit(seq)}, {lit(ch)})"
    return f"translate({c}, {lit(R.LIST_SYNTAX_CHARS)}, '')"


def filtered_list_sql(c: str, accepted) -> str:
    vocab = _in_list(sorted(set(accepted)))
    return f"concat_ws({lit(R.LIST_JOIN)}, filter(split({c}, ',', -1), x -> trim(x) IN ({vocab})))"


def clean_select_sql(columns: list[str], rules: Rules, source: str, spec: FormSpec = FORM_SPEC) -> str:
    """``SELECT <cleaned columns> FROM <source>`` for these rules."""
    translated = dict(spec.translated)
    out = []
    for name in columns:
        c = ident(name)
        if name in spec.flags:
            e = flag_sql(c)
        elif name in translated:
            e = translate_sql(c, dict(translated[name]))
        elif name in spec.domains:
            e = domain_sql(c, rules.accepted_values(name))
        elif name in spec.filtered_lists:
            e = filtered_list_sql(list_sql(c, rules.escape_map.get(name, [])), rules.accepted_values(name).keys())
        elif name in spec.lists:
            e = list_sql(c, rules.escape_map.get(name, []))
        else:
            e = c
        out.append(f"{e} AS {c}")
    return "SELECT " + ",\n       ".join(out) + f"\nFROM {source}"
