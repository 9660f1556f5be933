"""The partition a message producer gives a key: its 32-bit murmur2 hash.

Spark has no such function of its own, but Apache Commons Codec, which ships
with Spark, has one: ``reflect`` calls it once per key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASHES = "org.apache.commons.codec.digest.MurmurHash2"
LOW_32_BITS = 0xFFFFFFFF


def murmur2(text: Column) -> Column:
    """The unsigned 32-bit hash of the text's UTF-8 bytes, with the producer's seed (0x9747b28c).

    Spark cannot know that a reflected method always gives the same result, so
    select the hash as a column before an aggregate uses it.
    """
    signed = F.reflect(F.lit(HASHES), F.lit("hash32"), text).cast("long")
    return F.when(text.isNotNull(), signed.bitwiseAND(F.lit(LOW_32_BITS)))


def key_partition(key: Column, partitions: int) -> Column:
    """Where the producer puts ``key`` among ``partitions``; null for a null key."""
    return (murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)) % partitions).cast("int")
