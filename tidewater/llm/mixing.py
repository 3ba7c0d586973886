"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens to the power of an exponent. The
exponent is narrowed down until the mix has the wanted entropy or repeats no
source more than allowed. The weights are then made real by a fixed random
order of each source's documents: whole passes first, then as much of the next
pass as its token budget holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidewater.session import new_work_dir

# With at most this many sources, the table of sources (a few numbers each) is broadcast.
BROADCAST_SOURCES = 100_000
GRID = 32
ROUNDS = 5


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def find_exponent(shares: DataFrame, entropy: float | None, max_repeats: float | None, low: float, high: float) -> float:
    """The exponent nearest to 1 that meets the target, by interval search.

    ``shares`` has the token ``share`` of each source. Every round tries evenly
    spaced exponents in one aggregation and keeps the interval around the
    target, so the number of sources does not matter. ``entropy`` (in nats) and
    ``max_repeats`` (most passes over a source for one pass over the least
    repeated) both fall as the exponent rises. A target out of reach gives the
    nearest end of the interval.
    """
    for _ in range(ROUNDS):
        tries = [low + (high - low) * i / GRID for i in range(GRID + 1)]
        power = lambda a: F.pow("share", F.lit(a))
        if entropy is None:
            value = lambda a: F.max(F.pow("share", F.lit(a - 1))) / F.min(F.pow("share", F.lit(a - 1)))
        else:
            value = lambda a: F.log(F.sum(power(a))) - a * F.sum(power(a) * F.log("share")) / F.sum(power(a))
        found = shares.agg(F.array(*[value(a) for a in tries])).first()[0]
        target = max_repeats if entropy is None else entropy
        met = next((i for i, v in enumerate(found) if v is not None and v <= target * (1 + 1e-12)), GRID)
        low, high = tries[max(met - 1, 0)], tries[met]
    return high


def mix_sources(docs: DataFrame, source: str = "source", tokens: Column | None = None, doc_id: str = "doc_id",
                entropy: float | None = None, max_repeats: float | None = None, budget: float | None = None,
                seed: int = 0) -> DataFrame:
    """``docs`` with a column ``copies``: how often each row occurs in the mix.

    Give either ``entropy`` or ``max_repeats``. With a ``budget`` the mix has
    about that many tokens, and rows beyond a source's part get 0 copies.
    Without one it is as small as possible while every row occurs at least
    once. ``tokens`` is the length of a row (by default the words of ``text``).

    A null source is a source of its own. Sources without tokens have no weight
    to change: their rows occur once. Rows with the same id stand at the same
    place of the order and get the same number of copies. A column of ``docs``
    that is already named ``copies`` is replaced.
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either entropy or max_repeats")
    spark = docs.sparkSession
    tokens = word_count(F.col("text")) if tokens is None else tokens
    place = F.xxhash64(F.lit(seed), F.col(doc_id))
    path = new_work_dir(spark, "mixing")
    docs.select(F.col(source).alias("source"), place.alias("place"), tokens.cast("long").alias("tokens")).write.parquet(path)
    rows = spark.read.parquet(path)

    totals_path = new_work_dir(spark, "mixing-totals")
    rows.groupBy("source").agg(F.sum("tokens").alias("total"), F.count("*").alias("n")).where("total > 0").write.parquet(totals_path)
    totals = spark.read.parquet(totals_path)
    all_tokens, sources = totals.agg(F.sum("total"), F.count("*")).first()
    if not sources:
        return docs.withColumn("copies", F.lit(1).cast("long"))
    small = (lambda frame: F.broadcast(frame)) if sources <= BROADCAST_SOURCES else (lambda frame: frame)

    shares = totals.withColumn("share", F.col("total") / F.lit(float(all_tokens)))
    exponent = find_exponent(shares, entropy, max_repeats, 0.0, 1.0 if entropy is None else 8.0)
    rate = F.pow("share", F.lit(exponent - 1))
    least, norm = shares.agg(F.min(rate), F.sum(rate * F.col("share"))).first()
    scale = 1 / least if budget is None else budget / all_tokens / norm
    # Rounded, so that a rate of one is exactly one pass.
    plan = shares.withColumn("rate", F.round(rate * F.lit(scale), 9)).select(
        F.col("source").alias("of"), "n", F.floor("rate").alias("passes"),
        ((F.col("rate") - F.floor("rate")) * F.col("total")).alias("rest"),
    )
    cuts = small(_last_places(rows, small(plan)).select(F.struct("*").alias("_cut")))
    extra = F.coalesce((place <= F.col("_cut.last_place")).cast("long"), F.lit(0))
    copies = F.coalesce(F.col("_cut.passes") + extra, F.lit(1))
    return docs.join(cuts, docs[source].eqNullSafe(F.col("_cut.of")), "left").select(
        *[docs[c] for c in docs.columns if c != "copies"], copies.alias("copies")
    )


def _last_places(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """For each source its whole ``passes`` and the last place (or null) of the pass that its budget cuts short.

    The order of a source is cut into about sqrt(n) blocks of about sqrt(n)
    rows. Running totals over the blocks find the block in which the budget
    ends, and running totals inside that block find the row, so no window sees
    a whole source.
    """
    blocks = F.ceil(F.sqrt("n"))
    placed = rows.join(plan, rows["source"].eqNullSafe(plan["of"])).select(
        "of", "place", "tokens", "rest", F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * blocks).alias("block")
    )
    earlier = Window.partitionBy("of").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        placed.groupBy("of", "block", "rest").agg(F.sum("tokens").alias("size"))
        .withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .where("before < rest AND rest <= before + size")
        .select(F.col("of").alias("cut"), F.col("block").alias("cut_block"), "before")
    )
    inside = Window.partitionBy("of").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    places = (
        placed.join(last, placed["of"].eqNullSafe(last["cut"]) & (placed["block"] == last["cut_block"]))
        .withColumn("reached", F.col("before") + F.sum("tokens").over(inside) - F.col("tokens") / 2)
        .groupBy("of").agg(
            # Without a row that fits, the pass ends before this block.
            F.coalesce(F.max(F.when(F.col("reached") <= F.col("rest"), F.col("place"))), F.min("place") - 1).alias("last_place")
        )
        .select(F.col("of").alias("ended"), "last_place")
    )
    return plan.join(places, plan["of"].eqNullSafe(places["ended"]), "left").select("of", "passes", "last_place")
