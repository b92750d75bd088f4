"""Document fingerprints by consistent weighted sampling of words."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Samples in a fingerprint.  The share of equal samples in two fingerprints estimates
# the generalised Jaccard similarity of their texts with a standard error of at most
# 0.5 / sqrt(SAMPLES).
SAMPLES = 128
# Hexadecimal digits per sample; unlike samples agree once in 16**DIGITS.
DIGITS = 6
# Values are drawn up to a limit that a sample's least value exceeds about once in
# exp(CERTAINTY) samples.  The text's first word in order has no limit and stands in there.
CERTAINTY = 12
# No array is long enough for a word's count to be halved more often.
DOUBLINGS = 30


def weighted_words(docs: DataFrame, keys: list[str], text: str) -> DataFrame:
    """(keys, _word, _weight, _limit): each text's distinct words, as hashes.

    A word weighs 1 plus the number of times its count in the text can be halved.  A
    text's words are sorted, so that looking ahead tells how often one occurs.  Values
    above ``_limit`` need not be drawn: in each sample another word has a lesser one.
    The first word has no limit, so that no sample stays empty.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \t-\r]+"), "")
    listed = docs.select(*keys, F.sort_array(words).alias("_words"))
    distinct = F.greatest(F.size(F.array_distinct("_words")), F.lit(1))
    limited = listed.select("*", (F.lit(CERTAINTY) / distinct).alias("_few"))

    def same(ahead: int) -> Column:
        return F.get("_words", F.col("_at") + F.lit(ahead)).eqNullSafe(F.col("_word"))

    weight = F.when(~same(1), 1.0)
    for halved in range(2, DOUBLINGS + 1):
        weight = weight.when(~same(2**halved - 1), float(halved))
    return (
        limited.select("*", F.posexplode_outer("_words").alias("_at", "_word"))
        .where(F.col("_word").isNotNull() & ~same(-1))
        .select(
            *keys,
            F.xxhash64("_word").alias("_word"),
            weight.otherwise(DOUBLINGS + 1.0).alias("_weight"),
            F.when(F.col("_at") == 0, float("inf")).otherwise(F.col("_few")).alias("_limit"),
        )
    )


def _uniform(bits: Column, shift: int) -> Column:
    """A number between 0 and 1, both excluded, from 31 of the bits."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit(2**31 - 1)).cast("double") + 0.5) * 2.0**-31


def drawn(words: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, _sample, _value): the words' values that can be the least of a sample.

    A word's value in a sample is ``c * exp(r * (b - step - 1))``, where ``r`` and ``c``
    are gamma variates of shape 2 and ``b`` is uniform, all fixed by the word and the
    sample.  ``step`` is the logarithm of the weight, rounded down on a grid that ``r``
    and ``b`` lay over it, so two texts that weigh a word a little differently mostly
    see the same step.  They then draw the same word and step with a probability equal
    to their generalised Jaccard similarity.  The value names the two.

    Most values are too large to matter, so they are drawn in rising order.  At weight
    1 a value is exponential; its ``SAMPLES`` draws come from as many equal parts of
    that distribution, the least part first, and go to the samples in an order of the
    word's own.  Given this ``base``, ``c`` exceeds it by an exponential variate, and so
    does ``r`` exceed ``log(c / base)``; ``rest``, which is ``b * r``, is that excess.  A
    greater weight lowers the value, at most to ``base * exp(-rest) / weight``.
    """
    order, weight, limit = F.col("_order"), F.col("_weight"), F.col("_limit")
    bits = F.xxhash64("_order", "_word")
    part, lowest = (order.cast("double") + _uniform(bits, 0)) * (1 / SAMPLES), _uniform(bits, 32)
    count = F.when(weight == 1, F.ceil(F.least(limit, F.lit(1.0)) * SAMPLES).cast("int")).otherwise(SAMPLES)
    stride = F.shiftrightunsigned("_word", 20).bitwiseOR(F.lit(1)).bitwiseAND(F.lit(SAMPLES - 1))
    sample = (F.col("_word").bitwiseAND(F.lit(SAMPLES - 1)) + stride * order).bitwiseAND(F.lit(SAMPLES - 1))
    base, c = F.col("_base"), F.col("_c")
    step = F.floor(F.log(weight / lowest) / F.log(c / (base * lowest)))
    return (
        words.select("*", F.explode(F.sequence(F.lit(0), count - 1)).alias("_order"))
        .where(F.when(weight == 1, part <= limit).otherwise(part * lowest <= limit * weight))
        .withColumn("_base", -F.log(1 - part))
        .withColumn("_c", F.when(weight > 1, base - F.log(_uniform(F.xxhash64("_word", "_order"), 0))))
        .select(
            *keys,
            sample.alias("_sample"),
            # The step is 0 unless the weight reaches c / base.
            F.when((weight == 1) | (weight * base < c), base)
            .otherwise(base * F.pow(base * lowest / c, step.cast("double")))
            .alias("_value"),
        )
    )


def distinct_fingerprints(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """(keys, fingerprint) for each value of ``keys`` whose text has a word.

    Rows with equal keys must have equal texts.  If ``docs`` is dealt by some of the keys,
    nothing is shuffled.
    """
    least = drawn(weighted_words(docs, keys, text), keys).groupBy(*keys, "_sample").agg(F.min("_value").alias("_value"))
    # A leading 1 keeps the zeros of the digits behind it.
    name = F.xxhash64("_value").bitwiseAND(F.lit(16**DIGITS - 1)) + (F.col("_sample") + 16**2) * F.lit(16**DIGITS)
    digits = F.transform("_names", lambda n: F.substring(F.hex(n), -DIGITS, DIGITS))
    return (
        least.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(name)).alias("_names"))
        .select(*keys, F.translate(F.array_join(digits, ""), "ABCDEF", "abcdef").alias("fingerprint"))
    )


def fingerprint(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint) for each row whose text has a word.

    A fingerprint is a string of ``SAMPLES * DIGITS`` hexadecimal digits.  Words are what
    blanks separate, in their own case.  Equal texts have equal fingerprints.  Null,
    empty and blank texts have no row: join their keys with a left join, and
    ``likeness`` takes the null.  Rows that share a key, null too, keep a row each.
    """
    rows = docs.select(key, F.col(text).alias("_text"), F.monotonically_increasing_id().alias("_row"))
    return distinct_fingerprints(rows, [key, "_row"], "_text").drop("_row")


def likeness(one: Column, other: Column) -> Column:
    """The share of equal samples, from 0 to 1.

    Two null fingerprints (texts without words) are alike, a null and another are not.
    """
    def sample(prints: Column, number: Column) -> Column:
        return F.substring(prints.cast("binary"), number * DIGITS + 1, F.lit(DIGITS))

    total = F.aggregate(
        F.sequence(F.lit(0), F.lit(SAMPLES - 1)),
        F.lit(0),
        lambda found, i: found + (sample(one, i) == sample(other, i)).cast("int"),
    )
    return F.when(one.isNull() & other.isNull(), F.lit(1.0)).otherwise(
        F.coalesce(total / F.lit(float(SAMPLES)), F.lit(0.0))
    )
