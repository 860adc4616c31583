"""Document fingerprints: a homomorphic multiset hash over paragraphs.

A paragraph is hashed to a wide vector; a document's fingerprint is the sum of
its paragraphs' vectors, each lane modulo 2**60. So the order of paragraphs does
not matter, and a paragraph is inserted or deleted by adding or subtracting its
own fingerprint, without the rest of the text.

The vector has two parts. ``EXACT`` lanes hold hashes of the whole paragraph and
decide equality. The others hold one bit for each hash bit of every phrase (up to
four words, counted from the paragraph's start), two bits to a lane, 30 places
apart, so that sums keep 60 counters that no text is long enough to overflow; from two fingerprints' counters follows how
many phrases they share.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODULUS = (1 << 60) - 1  # as a mask: lanes are kept modulo 2**60
EXACT = 3
PLACES = 30              # bits of a counter; a lane has two
COUNTERS = 1 | 1 << PLACES
PHRASE = r"\S+(?:[^\S\n]+\S+){0,3}"


def _wrapped(value: Column) -> Column:
    return value.bitwiseAND(F.lit(MODULUS))


def _total(hashes: Column, part) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: _wrapped(total + part(h)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column: an array of lanes, the last of which counts phrases.

    Paragraphs are separated by line feeds. Null is taken as the empty text, which
    is one empty paragraph. Equal texts have equal fingerprints.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    paragraphs = F.split(text, "\n", -1)
    phrases = F.transform(F.regexp_extract_all(text, F.lit(PHRASE), F.lit(0)), lambda p: F.xxhash64(p))
    exact = [_total(paragraphs, lambda p, seed=seed: _wrapped(F.xxhash64(F.lit(seed), p))) for seed in range(EXACT)]
    counters = F.transform(F.array(phrases), lambda hashes: F.array(*(  # the array names the hashes once for all lanes
        _total(hashes, lambda h, bit=bit: F.shiftrightunsigned(h, bit).bitwiseAND(F.lit(COUNTERS)))
        for bit in range(PLACES)), F.size(hashes).cast("long")))[0]
    return F.concat(F.array(*exact), counters)


def insert(document: Column, paragraph: Column) -> Column:
    """Fingerprint of a document with further paragraphs, from both fingerprints."""
    return F.zip_with(document, paragraph, lambda a, b: _wrapped(a + b))


def delete(document: Column, paragraph: Column) -> Column:
    """Fingerprint of a document without some of its paragraphs, from both fingerprints."""
    return F.zip_with(document, paragraph, lambda a, b: _wrapped(a - b))


def as_text(lanes: Column) -> Column:
    """A fingerprint as fixed-width hexadecimal text."""
    return F.array_join(F.transform(lanes, lambda x: F.lpad(F.lower(F.hex(x)), 15, "0")), "")


def signature(lanes: Column) -> Column:
    """The 60 phrase counters, centred: how many more phrases set the bit than did not."""
    size = F.element_at(lanes, -1)
    half, full = 1 << (PLACES - 1), 1 << PLACES
    centred = [F.pmod(2 * F.shiftrightunsigned(lanes[EXACT + lane], PLACES * i).bitwiseAND(F.lit(full - 1)) - size
                      + half, F.lit(full)) - half
               for lane in range(PLACES) for i in range(2)]
    return F.array(*(x.cast("double") for x in centred))


def likeness(a: Column, b: Column, same: Column) -> Column:
    """Estimated share of common phrases (0 to 1) of two signatures; exactly 1 where ``same`` holds.

    Products of centred counters average the product of the phrases' numbers, so
    the estimate has a standard error of about 0.1 whatever the texts' length.
    """
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda t, v: t + v)

    size = dot(a, a) + dot(b, b)
    shared = F.when(size > 0, 2 * dot(a, b) / size).otherwise(0.0)
    return F.when(same, 1.0).otherwise(F.least(F.greatest(shared, F.lit(0.0)), F.lit(1.0)))
