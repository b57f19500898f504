"""A keyed permutation of mixed-radix numbers, as a column expression (after Black and Rogaway, 2002).

A number is an array of digits, each with a ``value`` that stays in the range ``[low, low + size)``. The even- and
odd-indexed digits form the two halves of a Feistel network: each round shifts one half by an amount derived with
SHA-256 from the key and the other half, so running the rounds in reverse inverts the permutation.
"""

from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    reverse,
    sequence,
    sha2,
    size,
    substring,
    transform,
    when,
)

from slotmetrics.functions.arrays import let
from slotmetrics.llm.spans import make_struct

NUM_PASSES = 10


def mixed_radix_digit(value: Column, low: Column | int, radix: Column | int) -> Column:
    """Build the struct for one digit of a mixed-radix number."""
    return make_struct(value=value.cast("int"), low=lit(low), size=lit(radix))


def permute(digits: Column, key: str, tweak: Column, inverse: bool = False) -> Column:
    """Return the digit values of the permuted number. Each ``tweak`` selects a different permutation."""
    key_hash = lit(sha256(key.encode()).hexdigest())

    def apply_round(state: Column, round_idx: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: i % 2 != round_idx % 2)["value"].cast(
            "array<string>"
        )

        def shift_digit(seed: Column, digit: Column, i: Column) -> Column:
            shift = conv(
                substring(sha2(concat_ws(",", seed, i), 256), 1, 15), 16, 10
            ).cast("bigint")
            offset = pmod(
                digit["value"] - digit["low"] + (-shift if inverse else shift),
                digit["size"],
            )
            return when(
                i % 2 == round_idx % 2,
                mixed_radix_digit(digit["low"] + offset, digit["low"], digit["size"]),
            ).otherwise(digit)

        seed = sha2(
            concat_ws(",", key_hash, tweak, round_idx, size(state), fixed_half), 256
        )
        return let(
            seed,
            lambda seed: transform(state, lambda digit, i: shift_digit(seed, digit, i)),
        )

    rounds = sequence(lit(0), lit(NUM_PASSES - 1))
    return aggregate(reverse(rounds) if inverse else rounds, digits, apply_round)[
        "value"
    ]
