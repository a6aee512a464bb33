"""Word hashes for the hashing trick, and deterministic pseudorandom values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    split,
    xxhash64,
)

_UINT32_RANGE = 1 << 32
_MANTISSA_BITS = 53


def word_hash(word: Column | str) -> Column:
    """Return the absolute value of the signed 32-bit base-31 polynomial hash of an ASCII word.

    The result is a bigint, because the absolute value of the smallest hash is 2^31.
    """
    return aggregate(
        split(word, ""),
        lit(0).cast("bigint"),
        lambda acc, char: (acc * 31 + F.ascii(char)).bitwiseAND(_UINT32_RANGE - 1),
        lambda unsigned: least(unsigned, _UINT32_RANGE - unsigned),
    )


def word_bucket(word: Column | str, n_buckets: int) -> Column:
    """Return the hash bucket of a word, from 0 to `n_buckets` - 1."""
    return (word_hash(word) % n_buckets).cast("int")


def seeded_random_bits(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Return 64 pseudorandom bits determined only by `seed`, `purpose` and `keys`.

    Unlike `rand`, the result is stable across repartitioning and task retries.
    """
    return xxhash64(lit(f"{purpose}:{seed}"), *keys)


def seeded_random_int(
    limit: Column | int, seed: int, purpose: str, *keys: Column | str
) -> Column:
    """Return a deterministic, uniformly distributed integer from 0 to `limit` - 1."""
    return pmod(seeded_random_bits(seed, purpose, *keys), lit(limit)).cast("int")


def random_fraction(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Return a deterministic, uniformly distributed double in [0, 1)."""
    mantissa = shiftrightunsigned(
        seeded_random_bits(seed, purpose, *keys), 64 - _MANTISSA_BITS
    )
    return mantissa / float(1 << _MANTISSA_BITS)
