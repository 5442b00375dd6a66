"""Cleaning of raw registration forms into the cleaned registration table.

The rules are data: accepted values and their labels come from a vocabulary
table (``coluna, valor, rotulo``) and escape repairs from an escape table
(``coluna, sequencia, caractere``). Both are lookup tables of fixed size, so they
are read whole and compiled into literal ``CASE`` / ``isin`` expressions: cleaning
is one projection over the scan, without shuffle or join, whatever the number of rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regtidy.functions import cleaning as R


@dataclass(frozen=True)
class FormSpec:
    """Which rule applies to which column of a registration form."""

    flags: tuple[str, ...] = (
        "obito",
        "luz_eletrica",
        "em_situacao_de_rua",
        "possui_plano_saude",
        "vulnerabilidade_social",
        "familia_beneficiaria_auxilio_brasil",
        "crianca_matriculada_creche_pre_escola",
    )
    translated: tuple[tuple[str, tuple[tuple[str, str], ...]], ...] = (
        ("sexo", tuple(R.SEX_LABELS.items())),
    )
    domains: tuple[str, ...] = ("religiao", "renda_familiar", "situacao_profissional", "identidade_genero")
    lists: tuple[str, ...] = ("meios_transporte", "doencas_condicoes", "meios_comunicacao", "em_caso_doenca_procura")
    filtered_lists: tuple[str, ...] = ("meios_comunicacao", "em_caso_doenca_procura")

    def touched(self) -> list[str]:
        return list(self.flags) + [c for c, _ in self.translated] + list(self.domains) + list(self.lists)


FORM_SPEC = FormSpec()


@dataclass
class Rules:
    """Accepted values with their labels, and escape repairs, by column."""

    accepted: dict[str, dict[str, str]] = field(default_factory=dict)
    escape_map: dict[str, list[tuple[str, str]]] = field(default_factory=dict)

    def accepted_values(self, column: str) -> dict[str, str]:
        return self.accepted.get(column, {})


def load_rules(domains: DataFrame, escapes: DataFrame) -> Rules:
    """Read both rule tables whole."""
    rules = Rules()
    for column, sequence, letter in escapes.select("coluna", "sequencia", "caractere").distinct().orderBy("coluna", "sequencia").collect():
        rules.escape_map.setdefault(column, []).append((sequence, letter))
    for column, value, label in domains.select("coluna", "valor", "rotulo").collect():
        rules.accepted.setdefault(column, {})[value] = label
    return rules


def repaired_list(c: Column, column: str, rules: Rules) -> Column:
    """Escape repair followed by removal of list syntax characters."""
    return R.strip_list_syntax(R.repair_escapes(c, rules.escape_map.get(column, [])))


def clean_forms(raw: DataFrame, rules: Rules, spec: FormSpec = FORM_SPEC) -> DataFrame:
    """Clean every row of ``raw``: same rows, same column order, nothing dropped.

    Works unchanged on a streaming DataFrame.
    """
    exprs = []
    translated = dict(spec.translated)
    for name in raw.columns:
        c = F.col(name)
        if name in spec.flags:
            e = R.normalize_flag(c)
        elif name in translated:
            e = R.translate_values(c, dict(translated[name]))
        elif name in spec.domains:
            e = R.restrict_domain(c, rules.accepted_values(name))
        elif name in spec.filtered_lists:
            e = R.filter_list_values(repaired_list(c, name, rules), rules.accepted_values(name).keys())
        elif name in spec.lists:
            e = repaired_list(c, name, rules)
        else:
            e = c
        exprs.append(e.alias(name))
    return raw.select(*exprs)
