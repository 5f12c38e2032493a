"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens to the power of an exponent: 1 keeps the
natural shares, 0 makes all sources equal. The exponent is found by bisection. Each
source's documents are then dealt in permutations, whole ones first and a part of one
last, until its part of the token budget is spent. Everything stays in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Blocks of a source's last permutation; only the one in which the budget ends is put in order.
BLOCKS = 4096
#: Tables of sources up to so many rows are sent to all executors; larger ones are joined by shuffling.
SENT_SOURCES = 100_000


#: The largest exponent tried.
LAST_EXPONENT = 32


@dataclass(frozen=True)
class Mix:
    """What the mix must meet.

    The exponent is the smallest, that is the most even mix, at which no source is repeated
    more than `most_repeats` times and the entropy of the weights is at most `entropy` times
    that of equal sources. Exponents above 1 favour large sources beyond their share, as a low
    entropy may need. `budget` is in tokens; without one it is the least at which no source
    loses a document. A mix that no exponent up to LAST_EXPONENT meets is refused.
    """

    most_repeats: float = 2.0
    entropy: float = 1.0
    budget: int | None = None
    seed: int = 17


def source_repeats(totals: DataFrame, mix: Mix) -> DataFrame:
    """`totals` (source, tokens) with `repeats`: how often each source's documents are dealt, whole and in part."""
    n, total = totals.agg(F.count("*"), F.sum("tokens")).first()
    if not n:
        return totals.withColumn("repeats", F.lit(1.0))
    share = F.col("tokens") / F.lit(float(total))
    low, high = 0.0, float(LAST_EXPONENT)
    spread = F.log(share)
    while high - low > 1e-6:
        steps = [low + (high - low) * i / 32 for i in range(33)]
        tried = totals.select(spread.alias("s"), F.explode(F.array(*map(F.lit, steps))).alias("x"))
        power = F.exp(F.col("x") * F.col("s"))
        rows = tried.groupBy("x").agg(
            F.sum(power).alias("z"), F.sum(power * F.col("s")).alias("e"), F.min("s").alias("least"), F.max("s").alias("most")
        ).select("x", "z", (F.log("z") - F.col("x") * F.col("e") / F.col("z")).alias("entropy"), "least", "most")
        fits = [r.x for r in rows.collect() if _meets(r, mix, n, total)]
        if not fits:
            raise ValueError(f"no exponent up to {LAST_EXPONENT} meets {mix}")
        high = min(fits)
        low = max([s for s in steps if s < high], default=high)
    z, least, most = totals.agg(F.sum(F.exp(high * spread)), F.min(spread), F.max(spread)).first()
    rate = (mix.budget / total / z) if mix.budget else exp(-min((high - 1) * least, (high - 1) * most))
    return totals.withColumn("repeats", F.round(F.lit(rate) * F.exp((high - 1) * spread), 9))


def _meets(row, mix: Mix, n: int, total: int) -> bool:
    """Whether an exponent keeps both limits; the smallest source is repeated most below 1, the largest above."""
    low, top = sorted(exp((row.x - 1) * s) for s in (row.least, row.most))
    repeats = top * mix.budget / total / row.z if mix.budget else top / low
    return repeats <= mix.most_repeats + 1e-9 and row.entropy <= mix.entropy * log(n) + 1e-9


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text", mix: Mix = Mix(), into: str = "mix") -> DataFrame:
    """The documents as often as the mix deals them, with a struct `into`: tokens, repeats, turn, place.

    Tokens are words, at least one for each document. `turn` numbers a document's copies
    from 0. `place`, from 0 to 1, is where the copy stands in the mix: sorted by it, each
    stretch of the mix holds the sources in their weights. A null source is a source of its
    own. Repeated rows are dealt alike. A column named like `into` is replaced.
    """
    body = F.coalesce(F.col(f"row.`{text}`"), F.lit(""))
    words = F.size(F.split(F.btrim(body, F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")).cast("long")
    mark = F.xxhash64(F.lit(mix.seed), *[F.col(f"row.`{c}`") for c, kind in docs.dtypes if "map<" not in kind])
    dealt = docs.select(F.struct("*").alias("row")).select(
        "row", F.col(f"row.`{source}`").alias("source"), words.alias("tokens"), mark.alias("mark")
    )
    light = dealt.select("source", "tokens", _at("mark", -1).alias("at")).checkpoint()
    blocks = light.groupBy("source", F.floor(F.col("at") * BLOCKS).alias("block")).agg(F.sum("tokens").alias("tokens")).checkpoint()
    rates = source_repeats(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).checkpoint(), mix)
    few = rates.count() <= SENT_SOURCES
    sent = F.broadcast if few else (lambda table: table)
    rates = rates.withColumn("left", (F.col("repeats") - F.floor("repeats")) * F.col("tokens")).drop("tokens")
    running = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ends = blocks.withColumn("before", F.coalesce(F.sum("tokens").over(running), F.lit(0)))
    ends = _joined(ends, sent(rates)).where("before < left and before + tokens >= left")
    ends = ends.select("source", "block", "before", "left")
    inside = _joined(light.withColumn("block", F.floor(F.col("at") * BLOCKS)), sent(ends.withColumnRenamed("block", "last")))
    order = Window.partitionBy("source").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    inside = inside.where("block = last").withColumn("spent", F.col("before") + F.coalesce(F.sum("tokens").over(order), F.lit(0)))
    cuts = inside.where("spent < left").groupBy("source").agg(F.max("at").alias("cut"))
    plan = _joined(rates, cuts, "left").select("source", "repeats", F.coalesce("cut", F.lit(-1.0)).alias("cut")).checkpoint()
    turns = F.floor("repeats").cast("int") + (_at("mark", -1) <= F.col("cut")).cast("int")
    copies = _joined(dealt, sent(plan)).where(turns > 0).withColumn("turn", F.explode(F.sequence(F.lit(1), turns)))
    whole = F.col("turn") <= F.floor("repeats")
    place = (F.col("turn") - 1 + F.when(whole, _at("mark", F.col("turn"))).otherwise(_at("mark", -1))) / F.col("repeats")
    return copies.select(
        *[F.col(f"row.`{c}`") for c in docs.columns if c != into],
        F.struct("tokens", "repeats", (F.col("turn") - 1).alias("turn"), F.least(place, F.lit(1.0)).alias("place")).alias(into),
    )


def _at(mark: str, turn: int | Column) -> Column:
    """A document's place from 0 to 1 in one of its source's permutations."""
    value = F.xxhash64(F.col(mark), F.lit(turn) if isinstance(turn, int) else turn)
    return F.shiftrightunsigned(value, 11) / F.lit(2.0**53)


def _joined(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join on source, null to null."""
    other = sources.withColumnRenamed("source", "other_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("other_source")), how).drop("other_source")
