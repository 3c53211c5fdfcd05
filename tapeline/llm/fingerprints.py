"""Fingerprints that treat a text as a multiset of paragraphs, from built-in functions alone.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors modulo 2^32 (Bellare and
Micciancio, 1997). So the order of paragraphs does not matter, and paragraphs can be inserted into a fingerprint or
deleted from it without the rest of the text.

The first lanes of a vector are the words of the paragraph's SHA-256 and decide equality; they resist accidents, not
forgery. The others are random signs times the root of the paragraph's length, so the inner product of two
fingerprints estimates how many characters lie in paragraphs that both texts have.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    call_function,
    ceil,
    coalesce,
    concat,
    conv,
    flatten,
    greatest,
    least,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tapeline.functions.columns import ColumnOrName, as_column
from tapeline.llm.columns import let, null_to_empty

IDENTITY_LANES = 8
SIGN_LANES = 120
LANE_BITS = 32

_MODULUS = 2**LANE_BITS
_HEX_DIGITS = LANE_BITS // 4


def fingerprint(text: ColumnOrName, separator: str = "\n") -> Column:
    """The lanes of a whole text of any length, whose paragraphs the pattern `separator` parts.

    Empty paragraphs do not count, so a null or empty text has zeros. A repeated paragraph counts each time.
    """
    seeds = transform(
        array_remove(split(null_to_empty(text), separator), ""), _hash_paragraph
    )
    return let(
        seeds,
        lambda own: transform(
            concat(_identity_sums(own), _sign_sums(own)), _wrap_to_lane
        ),
    )


def insert(whole: ColumnOrName, part: ColumnOrName) -> Column:
    """The fingerprint of a text after the paragraphs with the fingerprint `part` are added to it."""
    return zip_with(whole, part, lambda left, right: _wrap_to_lane(left + right))


def delete(whole: ColumnOrName, part: ColumnOrName) -> Column:
    """The fingerprint of a text after the paragraphs with the fingerprint `part` are taken out of it."""
    return zip_with(whole, part, lambda left, right: _wrap_to_lane(left - right))


def combine_fingerprints(lanes: ColumnOrName) -> Column:
    """An aggregate: the fingerprint of all paragraphs of a group of texts. Without rows it is that of no text."""
    totals = [
        F.sum(as_column(lanes)[lane].cast("decimal(20,0)"))
        for lane in range(IDENTITY_LANES + SIGN_LANES)
    ]
    return array(*(coalesce(total % _MODULUS, lit(0)).cast("long") for total in totals))


def likeness(left: ColumnOrName, right: ColumnOrName) -> Column:
    """An estimate, from 0 to 1, of the share of two texts that lies in common paragraphs.

    It is 1 for equal fingerprints. For unrelated texts it is 0 or, by chance, a tenth or two. Null gives null.
    """

    def signs(lanes: ColumnOrName) -> Column:
        return transform(
            F.slice(lanes, IDENTITY_LANES + 1, SIGN_LANES),
            lambda lane: (_wrap_to_lane(lane + _MODULUS // 2) - _MODULUS // 2).cast(
                "double"
            ),
        )

    def dot(first: Column, second: Column) -> Column:
        return aggregate(
            zip_with(first, second, lambda x, y: x * y),
            lit(0.0),
            lambda total, term: total + term,
        )

    dice = let(
        signs(left),
        lambda a: let(
            signs(right), lambda b: try_divide(2 * dot(a, b), dot(a, a) + dot(b, b))
        ),
    )
    are_equal = as_column(left) == as_column(right)
    return when(are_equal, 1.0).when(
        ~are_equal, least(greatest(dice, lit(0.0)), lit(1.0))
    )


def to_hex(lanes: ColumnOrName) -> Column:
    """A fingerprint as text, with eight lower-case digits per lane."""
    return lower(
        array_join(
            transform(lanes, lambda lane: lpad(F.hex(lane), _HEX_DIGITS, "0")), ""
        )
    )


def from_hex(digits: ColumnOrName) -> Column:
    """The reverse of `to_hex`."""
    lanes = regexp_extract_all(digits, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(lanes, lambda lane: conv(lane, 16, 10).cast("long"))


def _hash_paragraph(paragraph: Column) -> Column:
    """A paragraph's weight and the words of its hash, singly and two to a long."""

    def with_pairs(words: Column) -> Column:
        pairs = [
            words[low] + shiftleft(words[low + 1], LANE_BITS)
            for low in range(0, IDENTITY_LANES, 2)
        ]
        weight = ceil(sqrt(length(paragraph)))
        return struct(
            words.alias("words"), array(*pairs).alias("pairs"), weight.alias("weight")
        )

    return let(from_hex(sha2(paragraph, 256)), with_pairs)


def _sum(seeds: Column, term: Callable[[Column], Column]) -> Column:
    return aggregate(seeds, lit(0).cast("long"), lambda total, seed: total + term(seed))


def _identity_sums(seeds: Column) -> Column:
    return transform(
        lit(list(range(IDENTITY_LANES))),
        lambda lane: _sum(seeds, lambda seed: seed["words"][lane]),
    )


def _sign_sums(seeds: Column) -> Column:
    """Lane n takes its sign from bit n // 8 of word n % 8. Two lanes are summed at once, in the halves of a long."""

    def two_lanes(number: Column, all_weight: Column) -> Column:
        def weight_if_set(seed: Column) -> Column:
            bits = call_function(
                "shiftright", seed["pairs"][number.bitwiseAND(3)], shiftright(number, 2)
            )
            return bits.bitwiseAND(_MODULUS + 1) * seed["weight"]

        def signed(both: Column) -> Column:
            return array(
                *(
                    2 * half - all_weight
                    for half in (_wrap_to_lane(both), shiftright(both, LANE_BITS))
                )
            )

        return let(_sum(seeds, weight_if_set), signed)

    numbers = sequence(lit(0), lit(SIGN_LANES // 2 - 1))
    weight = _sum(seeds, lambda seed: seed["weight"])
    return let(
        weight,
        lambda all_weight: flatten(
            transform(numbers, lambda number: two_lanes(number, all_weight))
        ),
    )


def _wrap_to_lane(total: Column) -> Column:
    return total.bitwiseAND(_MODULUS - 1)
