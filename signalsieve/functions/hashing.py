"""Draws that depend on a row's id alone.

Samples and splits made from them survive task retries, new file layouts and added rows, none of
which is true of ``DataFrame.sample`` and ``DataFrame.randomSplit``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalsieve.schema import ID

TEST_PERCENT = 20


def digest() -> Column:
    """The MD5 of the decimal id as 32 hex digits, which any other tool can reproduce."""
    return F.md5(F.col(ID).cast("string"))


def digest_to_int(start: int, digits: int) -> Column:
    """Up to 15 hex digits of the digest, counted from 1, as an unsigned number."""
    return F.conv(F.substring(digest(), start, digits), 16, 10).cast("bigint")


def split_hash() -> Column:
    """The number that decides a row's side of a split, or its fold."""
    return digest_to_int(1, 8)


def split_bucket() -> Column:
    """The split draw as a bucket from 0 to 99."""
    return (split_hash() % 100).cast("int")


def sample_bucket() -> Column:
    """A bucket from 0 to 99 for subsamples, independent of the split bucket."""
    return (digest_to_int(9, 8) % 100).cast("int")


def is_test() -> Column:
    """Whether the row is held out in the standard split."""
    return split_bucket() < TEST_PERCENT


def side(held_out: Column) -> Column:
    """The name of a row's side of a split."""
    return F.when(held_out, "test").otherwise("train")


def seeded_uniform(purpose: str, seed: int) -> Column:
    """A uniform number in [0, 1) per id. Other purposes or seeds give independent numbers."""
    bits = F.xxhash64(F.lit(f"{purpose}:{seed}"), ID)
    return F.shiftrightunsigned(bits, 11) / float(1 << 53)
