"""Licence statements in texts, by ordered signature rules.

The rules are written one by one in ``licence_rules.txt``: names of licences with what
stands around them in a statement, and sentences of the licences' own texts, which
often name no licence. They are regular expressions over a text's words in lower case.
A text is searched only if it holds a word with which statements begin, and a rule is
tried only where its keyword stands. Where detections overlap, one that lies inside
another of higher priority, or inside a longer one of the same priority, is dropped.

A match has at most ``REACH`` words, so long texts are searched in stretches that
overlap by that much, each detection counting where it begins; the work grows with the
text's length.

Apart from the rules, the places of a few plain phrases are counted in full;
their labels always stay.

Null texts count as empty: no words, no labels, score 0.
"""

from __future__ import annotations

import re
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases whose every place is counted, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: What the shorthands in the rules stand for.
SHORTHANDS = {
    "<u> ": "(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?",
    "<l>": "licen[cs]e",
    "<v>": "(?:(?: version| v)?(?: [0-9]+){1,3})?(?: or later| only)?",
    "<s>": "this (?:program|software|file|package|library|work)",
}

_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Beginnings of statements that hold no rarer word: "released under", "CC BY".
OPENING = f"(?i)(?:released|distributed|available|published|provided){_BETWEEN}under|cc{_BETWEEN}by"

#: Words of a stretch in which detections begin, and the most words of a match.
STRETCH = 200
REACH = 48


def read_rules() -> list[tuple[str, int, str, str]]:
    """All rules as written: label, priority, keyword and pattern."""
    lines = resources.files("regtidy.llm").joinpath("licence_rules.txt").read_text(encoding="utf-8").splitlines()
    split = [line.split(" | ") for line in lines if line and not line.startswith("#")]
    return [(label, int(priority), keyword, pattern) for label, priority, keyword, pattern in split]


def _openings() -> list[str]:
    """Words of which every text holds one that a rule can match, if it has no ``OPENING``."""
    words = {"licen"}
    for _, _, keyword, pattern in read_rules():
        needed, before = pattern, ""
        while needed != before:  # leave out what is optional
            needed, before = re.sub(r"\(\?:[^()]*\)\?", "", needed), needed
        if not any(sign in needed for sign in ("<l>", "<u>", "licen", "cc by")):
            words.add(keyword)
    return sorted(words)


def _rules_by_keyword() -> Column:
    """The rules of each keyword, for lines in which every word has its number behind it: `` mit#7 license#8``."""
    groups: dict[str, list[Column]] = {}
    for label, priority, keyword, pattern in read_rules():
        for short, full in SHORTHANDS.items():
            pattern = pattern.replace(short, full)
        numbered = " " + pattern.replace(" ?", "\0").replace(" ", "#[0-9]+ ").replace("\0", "(?:#[0-9]+ )?") + "#[0-9]+"
        groups.setdefault(keyword, []).append(F.struct(F.lit(label).alias("label"), F.lit(priority).alias("priority"), F.lit(numbered).alias("pattern")))
    return F.array(*[F.struct(F.lit(f" {keyword}").alias("keyword"), F.array(*own).alias("rules")) for keyword, own in groups.items()])


def _matches(line: Column) -> Column:
    """All matches of all rules in a numbered line as structs (label, priority, first, last), the last two being words."""

    def of_rule(rule: Column) -> Column:
        def place(match: Column) -> Column:
            number = [F.regexp_extract(match, f"{before}#([0-9]+)", 1).cast("int") for before in ("", ".*")]
            return F.struct(rule["label"].alias("label"), rule["priority"].alias("priority"), number[0].alias("first"), number[1].alias("last"))

        return F.transform(F.regexp_extract_all(line, rule["pattern"], F.lit(0)), place)

    tried = F.flatten(F.transform(F.filter(_rules_by_keyword(), lambda group: F.contains(line, group["keyword"])), lambda group: group["rules"]))
    return F.flatten(F.transform(tried, of_rule))


def _standing(found: Column, start: Column) -> Column:
    """The matches that begin in the stretch from word ``start`` on and that no stronger one contains."""

    def stands(one: Column) -> Column:
        def beats(other: Column) -> Column:
            longer = other["last"] - other["first"] > one["last"] - one["first"]
            around = (other["first"] <= one["first"]) & (other["last"] >= one["last"])
            return around & ((other["priority"] > one["priority"]) | ((other["priority"] == one["priority"]) & longer))

        return (one["first"] >= start) & (one["first"] < start + STRETCH) & ~F.exists(found, beats)

    return F.filter(found, stands)


def _detections(words: Column) -> Column:
    """The detections that stand among a text's words."""

    def line(start: Column) -> Column:
        low = F.greatest(start - REACH, F.lit(0))
        some = F.slice(words, low + 1, start + STRETCH + REACH - low)
        return F.struct(start.alias("start"), F.concat(F.lit(" "), F.array_join(F.transform(some, lambda w, i: F.concat(w, F.lit("#"), low + i)), " ")).alias("line"))

    # Each step's result is an item of an array, so that Spark computes it once.
    lines = F.transform(F.sequence(F.lit(0), F.size(words) - 1, F.lit(STRETCH)), line)
    found = F.transform(lines, lambda at: F.struct(at["start"].alias("start"), _matches(at["line"]).alias("found")))
    return F.flatten(F.transform(found, lambda at: _standing(at["found"], at["start"])))


def _places(words: Column, phrase: str) -> Column:
    """Numbers of the words, from 0, at which a phrase begins; ``words`` is an array."""
    fits = [lambda i, n=n, w=w: F.get(words, i + n) == w for n, w in enumerate(phrase.split())]
    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.coalesce(reduce(lambda a, b: a & b, [f(i) for f in fits]), F.lit(False)))


def _labelled(places: Column, label: str) -> Column:
    return F.transform(places, lambda i: F.struct(F.lit(label).alias("label"), i.cast("long").alias("word")))


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence statements of every text.

    Returns key, n_words, places (array of (label, word) for each place of a phrase), detections (array of (label,
    priority, first, last) that stand, the last two being numbers of words from 0) and score (0 to 1).
    """
    whole = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    low = F.lower("text")
    begins = reduce(lambda a, b: a | b, [F.contains(low, F.lit(word)) for word in _openings()]) | F.col("text").rlike(OPENING)
    counted = whole.select("key", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"), F.when(begins, F.col("text")).alias("text"))
    listed = counted.withColumn("words", F.regexp_extract_all(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(WORD), F.lit(0)))
    places = F.concat(*[_labelled(_places(F.col("words"), phrase), label) for phrase, label in PHRASES.items()])
    some = F.size("words") > 0
    found = listed.select("key", "n_words", F.when(some, places).alias("places"), F.when(some, _detections(F.col("words"))).alias("detections"))
    stands = found.select("key", "n_words", *[F.coalesce(c, F.array()).alias(c) for c in ("places", "detections")])
    best = F.greatest(F.array_max(F.transform("detections", lambda d: d["priority"])) / 10, F.when(F.size("places") > 0, F.lit(0.5)), F.lit(0.0))
    return stands.select(F.col("key").alias(key), "n_words", "places", "detections", best.alias("score"))
