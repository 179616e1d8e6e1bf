"""SimHash fingerprints of documents and search within a Hamming radius.

Every pair of neighbouring words is a term. Its hash votes for or against each
bit of the fingerprint with the pair's length as weight, since long pairs are
rare and tell documents apart. Similar texts then differ in few bits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
_LANES = 0x0000000100000001  # two 32-bit counters share one long


def _terms(text: Column) -> Column:
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.struct(
        F.xxhash64(a, b).alias("hash"), (F.length(a) + F.coalesce(F.length(b), F.lit(0))).cast("long").alias("weight")))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per combination of ``keys`` with ``high`` and ``low``, its 128-bit fingerprint.

    ``keys`` must tell the rows apart; rows that share them count as one text. A
    NULL text counts as empty. A text without words has fingerprint 0. Other
    columns are left out.
    """
    terms = (texts.select(*keys, F.explode_outer(_terms(F.col(text))).alias("term"))
             .select(*keys, F.col("term.hash").alias("h0"), F.coalesce("term.weight", F.lit(0)).alias("weight")))
    terms = terms.withColumn("h1", F.xxhash64("h0"))
    votes = [F.sum(F.shiftrightunsigned(f"h{half}", bit).bitwiseAND(F.lit(_LANES)) * F.col("weight"))
             .alias(f"v{half}_{bit}") for half in range(2) for bit in range(32)]
    counted = terms.groupBy(*keys).agg(F.sum("weight").alias("total"), *votes)

    def word(half: int) -> Column:
        bits = []
        for bit in range(32):
            pair = F.col(f"v{half}_{bit}")
            lanes = ((bit, pair.bitwiseAND(F.lit(0xFFFFFFFF))), (bit + 32, F.shiftrightunsigned(pair, 32)))
            bits += [F.shiftleft((2 * lane > F.col("total")).cast("long"), at) for at, lane in lanes]
        return reduce(Column.bitwiseOR, bits)

    return counted.select(*keys, F.coalesce(word(0), F.lit(0)).alias("high"), F.coalesce(word(1), F.lit(0)).alias("low"))


def as_text(high: str, low: str) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def distance(high_a: str, low_a: str, high_b: str, low_b: str) -> Column:
    """Bits in which two fingerprints differ."""
    return (F.bit_count(F.col(high_a).bitwiseXOR(F.col(high_b)))
            + F.bit_count(F.col(low_a).bitwiseXOR(F.col(low_b))))


def likeness(bits: Column) -> Column:
    """Estimated cosine of the weighted terms of two texts, 0 to 1, from their distance in bits."""
    return F.greatest(F.lit(0.0), F.cos(F.lit(3.141592653589793) * bits / F.lit(BITS)))


def _block_tables(table: DataFrame, radius: int) -> DataFrame:
    """Every distinct fingerprint once per block, with the block's number and bits."""
    if not 0 <= radius <= 15:
        raise ValueError("the radius must lie between 0 and 15")
    width = BITS // (radius + 1)
    bits = F.concat(F.lpad(F.conv(F.hex("high"), 16, 2), 64, "0"), F.lpad(F.conv(F.hex("low"), 16, 2), 64, "0"))
    cut = F.array([F.substring(bits, 1 + i * width, width if i < radius else BITS) for i in range(radius + 1)])
    return table.select("high", "low").dropna().dropDuplicates().select("high", "low", F.posexplode(cut).alias("block", "bits"))


def within_radius(queries: DataFrame, table: DataFrame, radius: int) -> DataFrame:
    """All pairs of different fingerprints (high, low) at most ``radius`` bits apart.

    A fingerprint is cut into radius + 1 blocks. Two that differ in no more than
    ``radius`` bits agree in at least one block, so one table per block, keyed by
    it, finds every pair. Repeated fingerprints count once. Radius 0 to 15.
    Returns query_high, query_low, high, low, bits.
    """
    asked = _block_tables(queries, radius).select(
        "block", "bits", F.col("high").alias("query_high"), F.col("low").alias("query_low"))
    apart = distance("query_high", "query_low", "high", "low")
    return (asked.join(_block_tables(table, radius), ["block", "bits"]).drop("block", "bits").withColumn("bits", apart)
            .where((F.col("bits") > 0) & (F.col("bits") <= radius)).dropDuplicates())


def count_within_radius(table: DataFrame, radius: int, part_rows: int = 256) -> DataFrame:
    """high, low and ``others``, the number of other fingerprints at most ``radius`` bits apart, where there are any.

    Finds the pairs of :func:`within_radius` without a row for each: fingerprints that
    agree in a block are gathered in parts of about ``part_rows``, and each is compared
    with whole parts. A pair counts only in the first block in which it agrees.
    """
    blocks, key = _block_tables(table, radius), ["block", "bits"]
    sizes = (blocks.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")
             .select(*key, F.ceil(F.col("n") / part_rows).alias("parts")))
    parts = (blocks.join(sizes, key).withColumn("part", F.pmod(F.xxhash64("high", "low"), "parts"))
             .groupBy(*key, "parts", "part").agg(F.collect_list(F.struct("high", "low")).alias("marks")))
    met = (parts.select(*key, "marks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
           .join(parts.select(*key, "part", F.col("marks").alias("near")), [*key, "part"])
           .select("block", "near", F.explode("marks").alias("mark")).select("block", "near", "mark.*"))
    width = BITS // (radius + 1)

    def counts(other: Column) -> Column:
        high, low = F.col("high").bitwiseXOR(other.high), F.col("low").bitwiseXOR(other.low)
        bits = F.bit_count(high) + F.bit_count(low)
        found = (bits > 0) & (bits <= radius)
        for earlier in range(radius):
            mask = (((1 << width) - 1) << (BITS - (earlier + 1) * width)).to_bytes(BITS // 8, "big")
            upper, lower = (F.lit(int.from_bytes(half, "big", signed=True)).cast("long") for half in (mask[:8], mask[8:]))
            found &= (F.col("block") <= earlier) | (high.bitwiseAND(upper).bitwiseOR(low.bitwiseAND(lower)) != 0)
        return found

    return (met.select("high", "low", F.size(F.filter("near", counts)).alias("n"))
            .groupBy("high", "low").agg(F.sum("n").alias("others")).where("others > 0"))
