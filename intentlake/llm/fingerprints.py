"""Order MinHash fingerprints: texts with a small edit distance share many of their entries.

A text's k-mers are runs of words, numbered when they recur. For each entry of the fingerprint the k-mers with the
smallest hashes are picked, put back into text order and hashed together, so that moving a passage changes the
fingerprint as well as editing it. One hash is computed for each k-mer; entry j picks the k-mers that follow
the j-th of equally spaced points on the circle of hash values, which draws them as evenly as a hash of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

KMER_WORDS = 3
ENTRIES = 64
#: Low bits of a packed k-mer hold its position, the high bits its hash.
_PLACE_BITS = 24
_PLACES = (1 << _PLACE_BITS) - 1
_WORD_GAP = r"[\x09-\x0D\x20]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _pack(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_PLACES)).bitwiseOR(place.cast("bigint"))


def _place(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(_PLACES))


def _hash_part(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(~_PLACES))


def _kmers(words: Column) -> Column:
    """Packed hashes of all runs of words, sorted; a shorter text is one k-mer."""
    return F.sort_array(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - KMER_WORDS, F.lit(0))),
        lambda i: _pack(F.xxhash64(*[F.get(words, i + j) for j in range(KMER_WORDS)]), i)))


def _numbered(kmers: Column) -> Column:
    """Hash each k-mer anew together with how often it occurred before."""
    last = F.size(kmers) - 1
    starts = F.filter(F.sequence(F.lit(0), last), lambda i: (i == 0) | (
        _hash_part(F.get(kmers, i)) != _hash_part(F.get(kmers, i - 1))))
    return _let(starts, lambda s: F.flatten(F.transform(s, lambda start, i: F.transform(
        F.sequence(start, F.coalesce(F.get(s, i + 1) - 1, last)),
        lambda at: _pack(F.xxhash64(_hash_part(F.get(kmers, at)), at - start), _place(F.get(kmers, at)))))))


def _entries(kmers: Column) -> Column:
    """For each point, a 16-bit hash of the two k-mers that follow it, in text order."""
    step = (1 << 64) // ENTRIES
    points = F.array(*[F.lit(((i * step - (1 << 63)) & ~_PLACES) | _PLACES) for i in range(ENTRIES)])
    merged = F.sort_array(F.concat(kmers, points))

    def entry(at: Column, number: Column, order: Column) -> Column:
        first = F.get(order, F.pmod(at - number, F.size(order)))
        second = F.get(order, F.pmod(at - number + 1, F.size(order)))
        early = _place(first) <= _place(second)
        return F.xxhash64(_hash_part(F.when(early, first).otherwise(second)),
                          _hash_part(F.when(early, second).otherwise(first))).bitwiseAND(F.lit(0xFFFF)).cast("int")

    def pick(all_: Column) -> Column:
        order = F.filter(all_, lambda x: _place(x) != _PLACES)
        marks = F.filter(F.sequence(F.lit(0), F.size(all_) - 1), lambda i: _place(F.get(all_, i)) == _PLACES)
        return _let(order, lambda o: F.transform(marks, lambda at, number: entry(at, number, o)))

    return _let(merged, pick)


def order_minhash(text: Column) -> Column:
    """The fingerprint of a text, an array of ``ENTRIES`` integers.

    Equal texts have equal fingerprints. Null counts as empty; all texts without words share one fingerprint, and
    texts of fewer words than a k-mer are compared as a whole. Texts may have up to 16 million words.
    """
    words = F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), _WORD_GAP), "")
    return _let(words, lambda w: _let(_kmers(w), lambda k: _let(_numbered(k), _entries)))


def fingerprint_text(entries: Column) -> Column:
    """A fingerprint as text, four hexadecimal digits for each entry."""
    return F.lower(F.array_join(F.transform(entries, lambda x: F.lpad(F.hex(x), 4, "0")), ""))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal entries, from 0 to 1."""
    return F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)) / F.lit(float(ENTRIES))
