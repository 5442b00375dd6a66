"""Order MinHash fingerprints: close for texts a few edits apart, far for the same words in another order.

A text's word pairs are numbered by occurrence, so that repeats count. Numbered
pairs are dealt into bins by hash, and each bin keeps its few smallest, in the
order in which they stand in the text. The hash of that ordered tuple is the bin's
part of the signature. The share of bins that agree estimates how alike two texts
are, in content and order.

Everything is done within a row on sorted arrays of packed numbers, so the cost of
a text grows with n log n of its words. Null texts count as empty; texts without
words have an empty fingerprint and are fully alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: 2 ** BIN_BITS bins.
BIN_BITS = 6
#: Numbered pairs a bin keeps.
KEPT = 2

_PLACE = 28  # bits for a word's place in the text
_PLACES = (1 << _PLACE) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _numbered(pairs: Column) -> Column:
    """Hashes of (pair, occurrence) with their places, from sorted (pair hash, place) numbers.

    Equal pairs are neighbours. An occurrence's number is its distance to the first of its kind, found by
    binary steps backwards.
    """

    def occurrence(x: Column, i: Column) -> Column:
        kind = F.shiftright(x, _PLACE)
        first = F.aggregate(
            F.lit([1 << s for s in reversed(range(_PLACE))]),
            i,
            lambda at, step: F.when((at >= step) & (F.shiftright(F.get(pairs, at - step), _PLACE) == kind), at - step).otherwise(at),
        )
        repeated = (i > 0) & (F.shiftright(F.get(pairs, i - 1), _PLACE) == kind)
        return F.when(repeated, i - first).otherwise(F.lit(0))

    def numbered(x: Column, i: Column) -> Column:
        code = F.xxhash64(F.shiftright(x, _PLACE), occurrence(x, i))
        return F.shiftleft(F.shiftrightunsigned(code, _PLACE + 1), _PLACE).bitwiseOR(x.bitwiseAND(F.lit(_PLACES)))

    return F.transform(pairs, numbered)


def _bin(x: Column) -> Column:
    return F.shiftright(x, 63 - BIN_BITS)


def _signature(numbered: Column) -> Column:
    """Bin number and hash of the bin's smallest pairs in text order, for each bin in use."""

    def part(x: Column, i: Column) -> Column:
        own = F.filter(F.slice(numbered, i + 1, KEPT), lambda y: _bin(y) == _bin(x))
        places = F.array_sort(F.transform(own, lambda y: F.struct(y.bitwiseAND(F.lit(_PLACES)).alias("at"), F.shiftright(y, _PLACE).alias("pair"))))
        code = F.aggregate(places, F.lit(0).cast("long"), lambda h, y: F.xxhash64(h, y["pair"]))
        begins = (i == 0) | (_bin(F.get(numbered, i - 1)) != _bin(x))
        return F.when(begins, F.shiftleft(_bin(x), 32).bitwiseOR(F.shiftrightunsigned(code, 32)))

    return F.filter(F.transform(numbered, part), lambda x: x.isNotNull())


def signature(text: Column) -> Column:
    """The Order MinHash of whole texts: an array with one number for each bin in use."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")

    def pairs(w: Column) -> Column:
        return F.transform(w, lambda x, i: F.shiftleft(F.shiftrightunsigned(F.xxhash64(x, F.get(w, i + 1)), _PLACE + 1), _PLACE).bitwiseOR(i.cast("long")))

    return _let(words, lambda w: _let(F.sort_array(pairs(w)), lambda p: _let(F.sort_array(_numbered(p)), _signature)))


def fingerprint(sig: Column) -> Column:
    """A signature as text: ten hexadecimal digits for each bin in use."""
    return F.lower(F.array_join(F.transform(sig, lambda x: F.lpad(F.hex(x), 10, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """The share of bins, of those in use in either text, that agree."""
    used = F.size(F.array_union(F.transform(a, lambda x: F.shiftright(x, 32)), F.transform(b, lambda x: F.shiftright(x, 32))))
    return F.when(used == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / used)
