"""Texts as short fingerprints, by consistent weighted sampling of their words.

A word's weight in a text is how often it occurs there. Each sample draws, for
every word, two gamma values and a uniform one that depend on the word alone,
and keeps the word with the smallest rank together with a step of its weight. Two
texts keep the same with the probability of their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.

Samples come in turns. In each turn a word takes part in one of the turn's bins,
chosen by its hash, so a text is gone through ``TURNS`` times for ``TURNS * BINS``
samples. A bin that no word of either text fell into says nothing about them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = 8
BINS = 8
"""Fixed by the three bits of a hash that name a bin."""
SAMPLES = TURNS * BINS

_BLANK = r"[ \t-\r]+"
_NAMES = (1 << 16) - 1


def _uniform(bits: Column, shift: int) -> Column:
    """A number between 0 and 1, from 26 bits of a hash."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << 26) - 1)) + 0.5) * 2.0**-26


def _sample(weight: str) -> Column:
    """Rank and name of a word's sample in one number, ordered by rank; null where the word is missing.

    ``weight`` is the logarithm of the weight. The name, from 1 to 65,535, stands
    for the word and the step that its weight reaches.
    """
    step = F.floor(F.col(weight) / F.col("width") + F.col("start"))
    rank = F.col("gamma") - F.col("width") * (step - F.col("start") + 1)
    name = F.pmod(F.xxhash64("term", step), F.lit(_NAMES)) + 1
    return F.shiftleft(((rank + 128) * 2.0**38).cast("long"), 16) + name


def fingerprints(docs: DataFrame, keys: list[str], texts: dict[str, str]) -> DataFrame:
    """The fingerprints of one or more texts a row, as arrays of ``SAMPLES`` numbers.

    ``texts`` names the new column for each text column. ``keys`` tell the rows
    apart; rows that agree in them count as one text. A sample is 0 where no word
    took part, so a null text or one of white space has only zeros. Equal texts
    have equal fingerprints. Texts are moved once, by key, unless they are
    dealt out like that already; a text's words then stay in its task.
    """
    sides = [F.struct(F.lit(k).alias("side"), F.coalesce(F.col(t).cast("string"), F.lit("")).alias("text")) for k, t in enumerate(texts)]
    words = (
        docs.repartition(*keys).select(*keys, F.inline(F.array(*sides)))
        .select(*keys, "side", F.explode(F.split("text", _BLANK)).alias("word")))
    sampled = range(len(texts))
    weights = (
        words.groupBy(*keys, F.xxhash64("word").alias("term"))
        .agg(*[F.count_if((F.col("side") == k) & (F.col("word") != "")).alias(f"n{k}") for k in sampled]))
    drawn = (
        weights.select(*keys, "term", *[F.ln(f"n{k}").alias(f"w{k}") for k in sampled], F.explode(F.lit(list(range(TURNS)))).alias("turn"))
        .withColumns({"h": F.xxhash64("term", "turn"), "g": F.xxhash64("term", "turn", F.lit(1))})
        .withColumns({
            "width": -F.ln(_uniform(F.col("h"), 0) * _uniform(F.col("h"), 26)),
            "gamma": F.ln(-F.ln(_uniform(F.col("g"), 0) * _uniform(F.col("g"), 26))),
            "start": (F.shiftrightunsigned("h", 52) + 0.5) / 4096,
            "place": (F.col("turn") * BINS + F.shiftrightunsigned("g", 61)).cast("int")}))
    least = drawn.groupBy(*keys, "place").agg(*[F.min(_sample(f"w{k}")).alias(f"s{k}") for k in sampled])
    entries = F.struct("place", F.struct(*[F.coalesce(F.col(f"s{k}").bitwiseAND(F.lit(_NAMES)), F.lit(0)).cast("int").alias(f"s{k}") for k in sampled]))
    held = least.groupBy(*keys).agg(F.map_from_entries(F.collect_list(entries)).alias("held"))

    def samples(k: int) -> Column:
        return F.transform(F.lit(list(range(SAMPLES))), lambda place: F.coalesce(F.element_at("held", place)[f"s{k}"], F.lit(0)))

    return held.select(*keys, *[samples(k).alias(name) for k, name in enumerate(texts.values())])


def likeness(a: Column, b: Column) -> Column:
    """The share of samples in which two fingerprints agree: their texts' estimated similarity. Two without words are alike."""
    told = F.size(F.filter(F.zip_with(a, b, lambda x, y: (x > 0) | (y > 0)), lambda t: t))
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: (x > 0) & (x == y)), lambda t: t))
    return F.when(told > 0, same / told).otherwise(1.0)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text, four digits a sample."""
    return F.array_join(F.transform(fingerprint, lambda s: F.lpad(F.lower(F.hex(s)), 4, "0")), "")
