"""The few best suppliers for each question, without pairing every question with every supplier.

What a supplier is worth to a question depends on the quantity and the month's
weather risk. Quantities fall into ranges within which suppliers compare in a
simple way, so suppliers are narrowed down once per range and weather risk, and
each question meets only the few that are left there.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyscope.functions.calendar import DEFAULT_WEATHER_RISK, WEATHER_RISK
from supplyscope.functions.numeric import round_half_even
from supplyscope.models.bounds import Leaves, answers, reached
from supplyscope.session import checkpointed, ship_package

# Groups of suppliers narrowed down side by side before the last pass.
SLICES = 64
# Scores closer than this count as level, so that rounding drops no supplier.
SLACK = 1e-9
# Suppliers and groups of questions combined at a time, which bounds the memory of a task.
SUPPLIERS_AT_ONCE, GROUPS_AT_ONCE = 2_000, 200

COST_POINTS, DELAY_POINTS, HEALTH_POINTS = 30.0, 40.0, 30.0
# Health of suppliers without a score yet.
DEFAULT_HEALTH = 50.0
# Delay percentage above which a recommended supplier is risky.
RISKY_DELAY = 60.0


def _layers(rows: DataFrame, groups: list[str], k: int) -> DataFrame:
    same = Window.partitionBy(*groups, "at_low", "at_high").orderBy("supplier_id")
    before = (Window.partitionBy(*groups).orderBy(F.col("at_low").desc(), F.col("at_high").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = (rows.repartition(*groups).withColumn("_copy", F.row_number().over(same))
            .filter(F.col("_copy") <= k).withColumn("_kept", F.lit(False)))
    for _ in range(k):
        best = F.max(F.when(~F.col("_kept"), F.col("at_high"))).over(before)
        rows = rows.withColumn("_best", best).withColumn(
            "_kept", F.col("_kept") | F.col("_best").isNull() | (F.col("at_high") >= F.col("_best") - SLACK))
    return rows.filter("_kept").drop("_copy", "_best", "_kept")


def contenders(rows: DataFrame, group: str, k: int) -> DataFrame:
    """Suppliers that may be among the ``k`` best of their group somewhere in a range.

    ``at_low`` and ``at_high`` are a supplier's values at the two ends of the
    range. Where the order of two suppliers changes at most once in between, one
    beaten at both ends by ``k`` others is beaten throughout. Each of ``k`` passes
    keeps those that no remaining supplier beats at both ends; of suppliers with
    equal values the ``k`` first by id stay.
    """
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64("supplier_id"), F.lit(SLICES)))
    return _layers(_layers(sliced, [group, "_slice"], k).drop("_slice"), [group], k)


def highest_lines(lines: list[tuple[float, float]], low: float, high: float) -> list[tuple[float, float, float]]:
    """(first quantity, price, fixed cost) of the dearest cost line, from ``low`` to ``high``."""
    at = low
    price, fixed = max(lines, key=lambda line: (line[0] * at + line[1], line[0]))
    found = [(at, price, fixed)]
    while steeper := [((fixed - f) / (p - price), -p, f) for p, f in lines if p > price]:
        at, price, fixed = min(steeper)
        price = -price
        if at >= high:
            break
        found.append((at, price, fixed))
    return found


def range_of(quantity: Column, bounds: list[float]) -> Column:
    """Number of the range a quantity falls into; a bound belongs to the range below it."""
    below = F.array(*map(F.lit, bounds)) if bounds else F.array().cast("array<double>")
    return F.size(F.filter(below, lambda bound: bound < quantity))


def per_range(suppliers: DataFrame, ends: list[float]) -> DataFrame:
    """Delay-model inputs of every supplier for each quantity range and weather risk.

    ``ends`` has the highest quantity of each range. The number of ranges depends on the model
    and the price list, never on the number of questions. Suppliers lacking an input are left out.
    """
    ranges = F.array(*[F.struct(F.lit(i).alias("range"), F.lit(float(end)).alias("quantity"))
                       for i, end in enumerate(ends)])
    risks = F.array(*map(F.lit, sorted({*WEATHER_RISK, DEFAULT_WEATHER_RISK})))
    return (suppliers.withColumn("transport_cost", F.col("distance_km") * F.col("transport_cost_per_km"))
            .select("*", F.inline(ranges)).withColumn("weather_risk", F.explode(risks)))


def delay_percentage(p_late: Column) -> Column:
    return round_half_even(100 * p_late, 1)


def lowest_delay(questions: DataFrame, scored: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` suppliers with the lowest delay percentage for each question's range and weather risk.

    The lists are as many as ranges times weather risks, ``k`` entries each, so they are broadcast.
    """
    place = Window.partitionBy("range", "weather_risk").orderBy("delay_pct", "supplier_id")
    best = (scored.select("range", "weather_risk", "supplier_id", "supplier_name",
                          delay_percentage(F.col("p_late")).alias("delay_pct"))
            .withColumn("risk_rank", F.row_number().over(place)).filter(F.col("risk_rank") <= k))
    return questions.join(F.broadcast(best), ["range", "weather_risk"])


def final_score(cost: Column, max_cost: Column) -> Column:
    """Up to 30 points for a low cost, 40 for punctuality and 30 for health."""
    return COST_POINTS * (1 - cost / max_cost) + _steady_points()


def _steady_points() -> Column:
    return DELAY_POINTS * (1 - F.col("p_late")) + HEALTH_POINTS * F.col("health") / 100


def cost_of(quantity: Column) -> Column:
    return quantity * F.col("price_per_unit") + F.col("transport_cost")


def recommend(questions: DataFrame, scored: DataFrame, dearest: list[tuple[float, float, float]],
              lows: list[float], k: int = 3) -> DataFrame:
    """The ``k`` suppliers with the highest final score for each question, best first.

    ``scored`` has the inputs of ``per_range`` with ``p_late`` and ``health``. Within a range
    the dearest supplier's cost is one line, so the order of two suppliers, final scores times that cost,
    changes at most once, and ``contenders`` applies.
    """
    starts = [start for start, _, _ in dearest]
    lines = [dearest[max(bisect_right(starts, low) - 1, 0)] for low in lows]
    ranges = F.array(*[F.struct(F.lit(float(low)).alias("low"), F.lit(price).alias("top_price"),
                                F.lit(fixed).alias("top_fixed")) for low, (_, price, fixed) in zip(lows, lines)])

    def top(quantity: Column) -> Column:
        return quantity * F.col("top_price") + F.col("top_fixed")

    rows = scored.select("*", F.get(ranges, F.col("range")).alias("_r")).select("*", "_r.*").drop("_r")
    rows = (rows.filter((top(F.col("low")) > 0) & (top(F.col("quantity")) > 0))
            .withColumn("at_low", final_score(cost_of(F.col("low")), top(F.col("low"))))
            .withColumn("at_high", final_score(cost_of(F.col("quantity")), top(F.col("quantity"))))
            .withColumn("cell", F.struct("range", "weather_risk")))
    left = contenders(rows, "cell", k).drop("cell", "quantity", "at_low", "at_high", "low")
    quantity = F.col("quantity")
    pairs = (questions.join(left, ["range", "weather_risk"]).withColumn("cost", cost_of(quantity))
             .withColumn("max_cost", top(quantity)).withColumn("final", final_score(F.col("cost"), F.col("max_cost"))))
    best_first = Window.partitionBy("scenario_id").orderBy(F.col("final").desc(), "supplier_id")
    ranked = pairs.withColumn("rec_rank", F.row_number().over(best_first)).filter(F.col("rec_rank") <= k)
    out = ranked.select(
        "scenario_id", "rec_rank", "material_id", "supplier_id", "supplier_name",
        round_half_even(F.col("cost")).alias("total_cost"),
        delay_percentage(F.col("p_late")).alias("delay_probability"),
        round_half_even(F.col("health"), 1).alias("health_score"),
        round_half_even(COST_POINTS * (1 - F.col("cost") / F.col("max_cost")), 1).alias("cost_score"),
        round_half_even(DELAY_POINTS * (1 - F.col("p_late")), 1).alias("delay_score"),
        round_half_even(HEALTH_POINTS * F.col("health") / 100, 1).alias("h_score"),
        round_half_even(F.col("final"), 2).alias("final_score"),
        F.coalesce(F.col("available_stock") >= quantity, F.lit(False)).alias("can_fulfill"))
    first = F.max("final_score").over(Window.partitionBy("scenario_id"))
    return out.withColumn("_first", first).withColumn(
        "tier", F.when(F.col("final_score") == F.col("_first"), "best")
        .when(F.col("delay_probability") > RISKY_DELAY, "risky").otherwise("ordinary")).drop("_first")


def quantity_class(quantity: Column) -> Column:
    """Which power of two a quantity reaches; at most 64 classes."""
    return F.floor(F.log2(F.greatest(quantity, F.lit(1)))).cast("int")


def maybe_cheapest(rows: DataFrame, group: str, k: int) -> DataFrame:
    """Suppliers that may be among the ``k`` cheapest of their group.

    A supplier's total is a line over the quantity plus an overrun known only within
    limits. ``least_low`` and ``most_low`` limit the total at the group's lowest quantity,
    ``least_high`` and ``most_high`` at its highest. One that ``k`` others surely undercut
    at both ends is undercut in between too. The ``k`` are those with the lowest upper limits.
    """
    place = Window.partitionBy(group).orderBy(F.col("most_low") + F.col("most_high"), "supplier_id")
    # One row per group.
    bars = (rows.withColumn("_place", F.row_number().over(place)).filter(F.col("_place") <= k).groupBy(group)
            .agg(F.max("most_low").alias("_low"), F.max("most_high").alias("_high"), F.count("*").alias("_n")))
    near = (F.col("least_low") <= F.col("_low") + SLACK) | (F.col("least_high") <= F.col("_high") + SLACK)
    return rows.join(F.broadcast(bars), group).filter((F.col("_n") < k) | near).drop("_low", "_high", "_n")


def _maybe_cheapest_in(batch: pd.DataFrame, groups: pd.DataFrame, leaves: Leaves, inputs: list[str], k: int) -> Iterator[pd.DataFrame]:
    """``maybe_cheapest`` among the suppliers of one batch, for some groups at a time."""
    own, asked = ([i for i, name in enumerate(inputs) if name in side.columns] for side in (batch, groups))
    values = batch[[inputs[i] for i in own]].to_numpy(float)
    met = reached(leaves, own, values, values)
    price, transport = batch.price_per_unit.to_numpy(), batch.transport.to_numpy()
    for start in range(0, len(groups), GROUPS_AT_ONCE):
        some = groups.iloc[start:start + GROUPS_AT_ONCE]
        values = some[[inputs[i] for i in asked]].to_numpy(float)
        overrun = np.maximum(answers(leaves, reached(leaves, asked, values, values), met), 0.0)
        low, high = (some[end].to_numpy(float)[:, None] * price + transport + overrun for end in ("low", "high"))
        # The sum over the trees may differ in the last digits from the model's own.
        rounding = SLACK * (1 + np.abs(low) + np.abs(high))
        near = np.ones(low.shape, bool)
        if len(batch) > k:
            first = np.argpartition(low + high, k - 1, axis=1)[:, :k]
            near = np.logical_or(*(at - rounding <= np.take_along_axis(at + rounding, first, 1).max(axis=1, keepdims=True)
                                   for at in (low, high)))
        group, supplier = np.nonzero(near)
        rounding = rounding[near]
        yield pd.DataFrame({"number": some.number.to_numpy()[group], "supplier_id": batch.supplier_id.to_numpy()[supplier],
                            "least_low": low[near] - rounding, "most_low": low[near] + rounding,
                            "least_high": high[near] - rounding, "most_high": high[near] + rounding})


def cheapest_per_group(suppliers: DataFrame, groups: DataFrame, leaves: Leaves, inputs: list[str], k: int) -> DataFrame:
    """``group, supplier_id`` of the suppliers that may be among the ``k`` cheapest of a group of questions.

    A group has its lowest and highest quantity, ``low`` and ``high``, and the overrun model's
    ``inputs`` that questions fix; suppliers have the others. The model answers all questions of
    a group alike, so a supplier's total is a line over the quantity. Each batch of suppliers is
    narrowed down by itself, then what is left of all batches.
    """
    spark = suppliers.sparkSession
    ship_package(spark)
    # As many rows as the model tells apart, however many questions there are.
    found = groups.toPandas()
    numbered = found.drop(columns="group").assign(number=np.arange(len(found)))
    shared = spark.sparkContext.broadcast((numbered, leaves))

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), SUPPLIERS_AT_ONCE):
                yield from _maybe_cheapest_in(batch.iloc[start:start + SUPPLIERS_AT_ONCE], *shared.value, inputs, k)

    limits = ", ".join(f"{limit}_{end} double" for limit in ("least", "most") for end in ("low", "high"))
    # Few bytes but much to compute, so the suppliers are spread over all cores.
    rows = suppliers.repartition(spark.sparkContext.defaultParallelism).mapInPandas(run, f"number long, supplier_id string, {limits}")
    left = maybe_cheapest(checkpointed(rows), "number", k).select("number", "supplier_id")
    names = spark.createDataFrame([(i, group) for i, group in enumerate(found.group)],
                                  T.StructType([T.StructField("number", T.LongType()), groups.schema["group"]]))
    return left.join(F.broadcast(names), "number").select("group", "supplier_id")


def cheapest(totals: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` lowest totals of each question, with cost parts rounded to whole units."""
    place = Window.partitionBy("scenario_id").orderBy("total_cost", "supplier_id")
    return totals.withColumn("cost_rank", F.row_number().over(place)).filter(F.col("cost_rank") <= k).select(
        "scenario_id", "cost_rank", "supplier_id", "supplier_name",
        round_half_even(F.col("baseline_cost")).cast("long").alias("baseline"),
        round_half_even(F.col("predicted_overrun")).cast("long").alias("overrun"),
        round_half_even(F.col("total_cost")).cast("long").alias("total"))
