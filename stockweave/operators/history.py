"""What the log of snapshot writes tells about the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockweave.operators.reconcile import WRITER_SENDS
from stockweave.operators.screen import Bounds, bound_checks
from stockweave.operators.sequence import CHUNK, nearest
from stockweave.sources.tables import STOCKS_COLUMNS

FRESH_SECONDS, STALE_SECONDS, STEP_SECONDS = 300, 3600, 300
# The regular session in minutes of the New York day, both ends included.
SESSION = (9 * 60 + 30, 16 * 60)


def snapshot_history(updates: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """One version per logged write: the symbol's state from that write (``from_seq``) to its next (``to_seq``).

    Columns that every writer sends have the write's own value; the others carry over from the symbol's
    last write that sent them."""
    sent = [c for c in STOCKS_COLUMNS if c != "symbol" and any(c in s for s in WRITER_SENDS.values())]
    senders = {c: frozenset(w for w, s in WRITER_SENDS.items() if c in s) for c in sent}
    rows = nearest(updates.select("symbol", "seq", "writer", *sent), "symbol", ["seq"], F.col("seq"), "to_seq", later=True, chunk=chunk)
    values = {}
    for i, writers in enumerate(sorted({w for w in senders.values() if len(w) < len(WRITER_SENDS)}, key=sorted)):
        carried = [c for c in sent if senders[c] == writers]
        rows = nearest(rows, "symbol", ["seq"], F.when(F.col("writer").isin(*writers), F.struct(*carried)), f"_state{i}", own=True, chunk=chunk)
        values |= {c: F.col(f"_state{i}.{c}").alias(c) for c in carried}
    return rows.select("symbol", F.col("seq").alias("from_seq"), "to_seq", *(values.get(c, F.col(c)) for c in sent))


def screen_entries(updates: DataFrame, bounds: Bounds, chunk: int = CHUNK) -> DataFrame:
    """One row per spell of a symbol's consecutive writes that meet all bounds, strictly: its first write, the
    write that ended it (NULL while it is open) and its number of writes."""
    met = F.lit(True)
    for _, (missing, outside) in bound_checks(bounds).items():
        met = met & ~missing & ~outside
    rows = updates.select("symbol", "seq", "updated_at", "price", F.coalesce(met, F.lit(False)).alias("met"))
    rows = nearest(rows, "symbol", ["seq"], F.col("met"), "was_met", chunk=chunk)
    first = F.when(F.col("met") & ~F.coalesce("was_met", F.lit(False)), F.struct("seq", "updated_at", "price"))
    rows = nearest(rows, "symbol", ["seq"], first, "entered", own=True, chunk=chunk)
    rows = nearest(rows, "symbol", ["seq"], F.when(~F.col("met"), F.struct("seq", "updated_at", "price")), "left", later=True, chunk=chunk)
    spells = rows.where("met").groupBy("symbol", "entered", "left").agg(F.count(F.lit(1)).alias("updates"))
    return spells.select("symbol", *(F.col(f"{side}.{c}").alias(name) for side, names in (
        ("entered", ("entered_seq", "entered_at", "entry_price")), ("left", ("left_seq", "left_at", "exit_price")))
        for c, name in zip(("seq", "updated_at", "price"), names)), "updates")


def session_instants(first_day, last_day, holidays: DataFrame) -> DataFrame:
    """``as_of``: every five minutes of the regular session on each open New York day from first to last."""
    spark = holidays.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")) if first_day else spark.createDataFrame([], "day date")
    days = days.where(~F.dayofweek("day").isin(1, 7)).join(holidays.select(F.col("holiday_date").alias("day")), "day", "left_anti")
    minutes = F.explode(F.sequence(F.lit(SESSION[0]), F.lit(SESSION[1]), F.lit(STEP_SECONDS // 60))).alias("minute")
    local = F.to_timestamp(F.col("day")) + F.make_dt_interval(mins=F.col("minute"))
    return days.select("day", minutes).select(F.to_utc_timestamp(local, "America/New_York").alias("as_of"))


def freshness_history(updates: DataFrame, symbols: DataFrame, instants: DataFrame, chunk: int = 1 << 40) -> DataFrame:
    """Per instant, how many of ``symbols`` have a fresh, stale, very stale or no quote, and their mean age.

    A write is its symbol's latest until the next one, and ages meanwhile. So it raises and lowers the counts at a few
    times; these changes are summed per five-minute step, and running sums over the steps give the counts.
    Neither symbols nor writes are ever paired with the instants."""
    times = updates.where(F.col("updated_at").isNotNull()).select("symbol", F.unix_micros("updated_at").alias("at")).distinct()
    times = times.join(symbols, "symbol", "left_semi")
    times = nearest(times, "symbol", ["at"], F.col("at"), "next", later=True, chunk=chunk)

    def step(at):  # the first instant at or after a time
        return F.ceil(at / F.lit(STEP_SECONDS * 1_000_000.0)).cast("long")

    def until(seconds):
        return F.least(F.col("at") + seconds * 1_000_000, F.coalesce("next", F.lit(2**62)))

    bounds = [F.col("at"), until(FRESH_SECONDS), until(STALE_SECONDS), F.coalesce("next", F.lit(2**62))]
    changes = F.array(*[F.struct(step(bound).alias("step"), *(F.lit(int(k == i) - int(k == i - 1)).alias(c) for k, c in enumerate(("fresh", "stale", "very_stale"))),
                                 (F.lit({0: 1, 3: -1}.get(i, 0)) * F.col("at").cast("decimal(38,0)")).alias("sum_at"))
                        for i, bound in enumerate(bounds)])
    counts = ["fresh", "stale", "very_stale", "sum_at"]
    asked = instants.select((F.unix_seconds("as_of") / STEP_SECONDS).cast("long").alias("step"), F.lit(True).alias("asked"))
    steps = times.select(F.inline(changes)).groupBy("step").agg(*(F.sum(c).alias(c) for c in counts))
    # One row per five minutes that anything changed or is asked for, whatever the number of symbols.
    steps = steps.unionByName(asked, allowMissingColumns=True).groupBy("step").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts), F.max("asked").alias("asked"))
    running = Window.orderBy("step")
    steps = steps.select("step", "asked", *(F.sum(c).over(running).alias(c) for c in counts)).where("asked")
    known = F.col("fresh") + F.col("stale") + F.col("very_stale")
    age = (known * F.col("step") * F.lit(STEP_SECONDS * 1_000_000).cast("decimal(20,0)") - F.col("sum_at")).cast("double") / 1e6
    return steps.select(
        F.timestamp_seconds(F.col("step") * STEP_SECONDS).alias("as_of"), "fresh", "stale", "very_stale", (F.lit(symbols.count()) - known).alias("never"),
        F.when(known > 0, age / known).alias("mean_age_seconds"))
