"""What-if sourcing: backups, alternatives after a supplier failure, order splits, costs.

The questions come from the ``sourcing_requests`` table. No job pairs every
question with every supplier: backups need only the global top k+1, viable
alternatives come from a prefix top-k over distinct stock levels, and the
greedy split from cumulative stock in health order, so the work grows with
questions plus suppliers, not with their product.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.functions.numeric import round_half_even
from supplyscope.operators.ranking import global_row_number, running_totals
from supplyscope.session import checkpointed

# Storage days assumed by a cost question that gives none.
DEFAULT_STORAGE_DAYS = 2.0


def requests_of(requests: DataFrame, kind: str) -> DataFrame:
    return requests.filter(F.col("request_type") == kind)


# --- cost breakdown ------------------------------------------------------------

def cost_breakdown(cost_requests: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Material, transport and storage cost of each cost question, with shares.

    Parts and total are rounded half-even to cents; shares are computed from
    the unrounded parts and rounded to one place.
    """
    s = suppliers.select("supplier_id", "price_per_unit", "distance_km", "transport_cost_per_km",
                         "storage_cost_per_day")
    j = cost_requests.select("scenario_id", "supplier_id", "quantity", "avg_delay_days").join(s, "supplier_id")
    days = F.coalesce(F.col("avg_delay_days"), F.lit(DEFAULT_STORAGE_DAYS))
    unit = F.col("quantity") * F.col("price_per_unit")
    transport = F.col("distance_km") * F.col("transport_cost_per_km")
    storage = days * F.col("storage_cost_per_day")
    j = j.withColumns({"_u": unit, "_t": transport, "_s": storage}).withColumn(
        "_total", F.col("_u") + F.col("_t") + F.col("_s"))

    def pct(c: str) -> Column:
        return round_half_even(F.try_divide(F.col(c) * 100.0, F.col("_total")), 1)

    out = j.select("scenario_id", "supplier_id", "quantity",
                   round_half_even(F.col("_u"), 2).alias("unit_cost"),
                   round_half_even(F.col("_t"), 2).alias("transport_cost"),
                   round_half_even(F.col("_s"), 2).alias("storage_cost"),
                   round_half_even(F.col("_total"), 2).alias("total"),
                   pct("_u").alias("unit_pct"), pct("_t").alias("transport_pct"), pct("_s").alias("storage_pct"))
    explanation = F.when(F.col("total").isNull(),
                         F.concat(F.lit("Total cost unknown for supplier "), F.col("supplier_id"),
                                  F.lit(": distance missing.")))
    explanation = explanation.otherwise(F.concat(
        F.lit("Buying "), F.col("quantity").cast("string"), F.lit(" units from "), F.col("supplier_id"),
        F.lit(" costs "), F.format_number(F.col("total"), 2), F.lit(": material "),
        F.format_number(F.col("unit_pct"), 1), F.lit("%, transport "), F.format_number(F.col("transport_pct"), 1),
        F.lit("%, storage "), F.format_number(F.col("storage_pct"), 1), F.lit("%.")))
    return out.withColumn("explanation", explanation)


# --- backups --------------------------------------------------------------------

def backup_suppliers(delay_requests: DataFrame, stats: DataFrame, k: int = 4) -> DataFrame:
    """For each question, the k healthiest scored suppliers other than the one asked about.

    Only the global top k+1 can ever be chosen, so they are packed into one
    row (a bounded broadcast) and each question filters its own supplier out.
    """
    top = (stats.filter(F.col("health_score").isNotNull())
           .select("supplier_id", "supplier_name", "health_score", "grade", "available_stock", "delay_rate")
           .orderBy(F.col("health_score").desc(), F.col("supplier_id").asc())
           .limit(k + 1))
    ranked = top.withColumn("_r", F.row_number().over(
        Window.orderBy(F.col("health_score").desc(), F.col("supplier_id").asc())))
    packed = ranked.agg(F.sort_array(F.collect_list(F.struct(
        "_r", "supplier_id", "supplier_name", "health_score", "grade", "available_stock", "delay_rate")))
        .alias("_top"))
    q = delay_requests.filter(F.col("supplier_id").isNotNull()).select(
        "scenario_id", F.col("supplier_id").alias("_asked"))
    picked = (q.join(F.broadcast(packed), how="inner")
              .select("scenario_id", F.slice(F.filter("_top", lambda s: ~s["supplier_id"].eqNullSafe(F.col("_asked"))), 1, k)
                      .alias("_picked")))
    return (picked.select("scenario_id", F.posexplode("_picked").alias("_pos", "_s"))
            .select("scenario_id", (F.col("_pos") + 1).cast("int").alias("backup_rank"),
                    "_s.supplier_id", "_s.supplier_name", "_s.health_score", "_s.grade", "_s.available_stock",
                    "_s.delay_rate"))


# --- alternatives after a supplier failure --------------------------------------

# Copies of each row that a few popular keys are spread over.
SPREAD = 16


def _join_spread(questions: DataFrame, looked_up: DataFrame, key: str) -> DataFrame:
    """Join questions with a table of unique keys of which most questions may want the same few.

    Each looked-up row is copied ``SPREAD`` times and a question takes the copy its id points to,
    so the questions of one key are dealt over as many tasks.
    """
    copies = looked_up.withColumn("_copy", F.explode(F.array(*[F.lit(i).cast("long") for i in range(SPREAD)])))
    dealt = questions.withColumn("_copy", F.pmod(F.xxhash64("scenario_id"), F.lit(SPREAD)))
    return dealt.join(copies, [key, "_copy"]).drop("_copy")


def _merge_top(a: Column, b: Column, k: int) -> Column:
    return F.slice(F.array_sort(F.concat(a, b)), 1, k)


def stock_level_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """For each distinct stock level v, the k best candidates holding at least v.

    ``candidates`` has ``_r`` (1 = healthiest) and ``available_stock``; the lists
    hold whole candidates, so no later join has to fetch the popular ones.
    Levels are numbered from the largest stock down (``_lvl`` = 1, 2, ...);
    the answer for level j is the best k of levels 1..j, built by prefix
    doubling: after round t each level holds the best of the 2**t levels
    ending at it, so the work is O(levels * k * log levels) in equi-joins on
    the level number, each round checkpointed so plans stay small. It all
    stays in the JVM.
    """
    # Keep the k best per level before collecting, so a stock level shared by
    # many suppliers collects k entries, not all of them (the window's group
    # limit also cuts each level map-side, before the shuffle).
    best_k = candidates.withColumn("_n", F.row_number().over(
        Window.partitionBy("available_stock").orderBy(F.col("_r").asc()))).filter(F.col("_n") <= k)
    level_rows = (best_k.groupBy("available_stock").agg(
        F.sort_array(F.collect_list(F.struct("_r", *[c for c in candidates.columns if c != "_r"]))).alias("_top")))
    levels = global_row_number(level_rows, [F.col("available_stock").desc()], "_lvl")
    levels = checkpointed(levels.select("_lvl", "available_stock", "_top"))
    n = levels.count()
    step = 1
    for _ in range(math.ceil(math.log2(n)) if n > 1 else 0):
        prev = levels.select((F.col("_lvl") + step).alias("_lvl"), F.col("_top").alias("_prev"))
        levels = (levels.join(prev, "_lvl", "left")
                  .select("_lvl", "available_stock",
                          F.when(F.col("_prev").isNull(), F.col("_top"))
                          .otherwise(_merge_top(F.col("_top"), F.col("_prev"), k)).alias("_top")))
        levels = checkpointed(levels)
        step *= 2
    return levels


def viable_alternatives(failure_requests: DataFrame, stats: DataFrame, suppliers: DataFrame,
                        k: int = 3) -> DataFrame:
    """Up to k healthiest other scored suppliers that alone hold the whole quantity.

    A question for q units is answered by the stock level that is the
    smallest level >= q; its prefix top-(k+1) holds every candidate, since at
    most one of them is the failed supplier.
    """
    attrs = suppliers.select("supplier_id", "supplier_name", "available_stock")
    cand = (stats.filter(F.col("health_score").isNotNull())
            .select("supplier_id", "health_score", "grade", "delay_rate")
            .join(attrs, "supplier_id").filter(F.col("available_stock").isNotNull()))
    cand = checkpointed(global_row_number(cand, [F.col("health_score").desc(), F.col("supplier_id").asc()], "_r"))
    levels = stock_level_top_k(cand, k + 1)

    # Number of levels >= q per question: merge levels and questions in one
    # descending order (a level before a question at equal value) and count
    # the levels seen so far.
    req = failure_requests.select("scenario_id", F.col("supplier_id").alias("_failed"), "quantity")
    merged = (levels.select(F.col("available_stock").alias("_v"), F.lit(0).alias("_kind"),
                            F.lit(None).cast("long").alias("scenario_id"), F.lit(1).alias("_is_level"))
              .unionByName(req.select(F.col("quantity").alias("_v"), F.lit(1).alias("_kind"), "scenario_id",
                                      F.lit(0).alias("_is_level"))))
    counted = running_totals(merged, [F.col("_v").desc(), F.col("_kind").asc(), F.col("scenario_id").asc()],
                             {"_levels_before": F.col("_is_level")})
    at_level = counted.filter(F.col("_kind") == 1).select("scenario_id", F.col("_levels_before").alias("_lvl"))
    answered = (_join_spread(req.join(at_level, "scenario_id"), levels.select("_lvl", "_top"), "_lvl")
                .select("scenario_id", F.slice(F.filter("_top", lambda s: ~s["supplier_id"].eqNullSafe(F.col("_failed"))),
                                               1, k).alias("_picked")))
    return (answered.select("scenario_id", F.posexplode("_picked").alias("_pos", "_s"))
            .select("scenario_id", (F.col("_pos") + 1).cast("int").alias("alt_rank"), "_s.supplier_id",
                    "_s.supplier_name", "_s.health_score", "_s.grade", "_s.available_stock", "_s.delay_rate"))


def _by_health(stats: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Scored suppliers ranked by health (nulls last, then id) with the stock of all before them."""
    attrs = suppliers.select("supplier_id", "supplier_name", "available_stock")
    scored = stats.select("supplier_id", "health_score").join(attrs, "supplier_id")
    ranked = running_totals(
        scored.withColumn("_stock", F.coalesce(F.col("available_stock"), F.lit(0))),
        [F.col("health_score").desc_nulls_last(), F.col("supplier_id").asc()],
        {"_rank0": F.lit(1), "_prior": F.col("_stock")})
    return checkpointed(ranked.withColumn("_r", (F.col("_rank0") + 1).cast("long")).drop("_rank0"))


def _split_ends(failure_requests: DataFrame, ranked: DataFrame) -> DataFrame:
    """The last rank that each question's greedy split reaches, and how many stocked suppliers it holds.

    C_r is the stock of all suppliers before rank r. Without the failed supplier f
    (rank r_f, stock s_f) a supplier is listed while the stock before it is below the
    quantity q, which makes the list ranks 1..A when A < r_f and ranks 1..B except r_f
    otherwise, where A = #{C_r < q} and B = #{C_r < q + s_f}. A and B come from one sorted
    merge of the C values with the thresholds. The merge also counts suppliers with stock.
    """
    req = failure_requests.select("scenario_id", "supplier_id", "quantity")
    failed = ranked.select("supplier_id", F.col("_r").alias("_rf"), F.col("_stock").alias("_sf"))
    req = req.join(failed, "supplier_id", "left").withColumn("_sf", F.coalesce(F.col("_sf"), F.lit(0)))
    thresholds = (req.select("scenario_id", F.lit("A").alias("_which"), F.col("quantity").alias("_v"))
                  .unionByName(req.select("scenario_id", F.lit("B").alias("_which"),
                                          (F.col("quantity") + F.col("_sf")).alias("_v"))))
    merged = (ranked.select(F.col("_prior").alias("_v"), F.lit(1).alias("_kind"),
                            F.lit(None).cast("long").alias("scenario_id"), F.lit(None).cast("string").alias("_which"),
                            (F.col("_stock") > 0).cast("int").alias("_has_stock"), F.col("_r").alias("_tie"))
              .unionByName(thresholds.select("_v", F.lit(0).alias("_kind"), "scenario_id", "_which",
                                             F.lit(0).alias("_has_stock"), F.lit(0).cast("long").alias("_tie"))))
    counted = running_totals(merged, [F.col("_v").asc(), F.col("_kind").asc(), F.col("scenario_id").asc(),
                                      F.col("_which").asc(), F.col("_tie").asc()],
                             {"_below": F.col("_kind"), "_stocked": F.col("_has_stock")})
    reach = F.struct("_below", "_stocked")
    counts = (counted.filter(F.col("_kind") == 0).groupBy("scenario_id")
              .agg(F.max(F.when(F.col("_which") == "A", reach)).alias("_a"),
                   F.max(F.when(F.col("_which") == "B", reach)).alias("_b")))
    before_failed = F.col("_rf").isNull() | (F.col("_a._below") < F.col("_rf"))
    own = F.when(~before_failed & (F.col("_sf") > 0), 1).otherwise(0)
    end = F.when(before_failed, F.col("_a")).otherwise(F.col("_b"))
    return req.join(counts, "scenario_id").select(
        "scenario_id", "quantity", "_rf", "_sf", end["_below"].alias("_end"), (end["_stocked"] - own).alias("_stocked"))


def order_split(failure_requests: DataFrame, stats: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Greedy split of each failed order over the other scored suppliers by health.

    The listed ranks are generated per question and joined to the ranked suppliers,
    so the work follows the size of the answer.
    """
    ranked = _by_health(stats, suppliers)
    listed = (_split_ends(failure_requests, ranked).filter(F.col("_end") >= 1)
              .select("scenario_id", "quantity", "_rf", "_sf",
                      F.explode(F.sequence(F.lit(1).cast("long"), F.col("_end").cast("long"))).alias("_r"))
              .filter(F.col("_rf").isNull() | (F.col("_r") != F.col("_rf"))))
    after_failed = F.col("_rf").isNotNull() & (F.col("_r") > F.col("_rf"))
    prior = F.col("_prior") - F.when(after_failed, F.col("_sf")).otherwise(F.lit(0))
    suppliers_by_rank = ranked.select("_r", "supplier_id", "supplier_name", "available_stock", "_stock", "_prior")
    return (_join_spread(listed, suppliers_by_rank, "_r")
            .select("scenario_id",
                    F.when(after_failed, F.col("_r") - 1).otherwise(F.col("_r")).cast("int").alias("split_rank"),
                    "supplier_id", "supplier_name", "available_stock",
                    F.least(F.col("_stock"), F.col("quantity") - prior).cast("long").alias("take")))


def split_summary(failure_requests: DataFrame, stats: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Units that the greedy split of each question covers and how many suppliers give some.

    The split takes stock until the quantity is reached, so it covers the quantity or all
    stock but the failed supplier's, whichever is less; nothing is listed to be added up.
    """
    ranked = _by_health(stats, suppliers)
    stock = ranked.agg(F.coalesce(F.sum("_stock"), F.lit(0)).alias("_all"))
    covered = F.greatest(F.least(F.col("quantity"), F.col("_all") - F.col("_sf")), F.lit(0)).cast("long")
    # One row.
    return _split_ends(failure_requests, ranked).join(F.broadcast(stock)).select(
        "scenario_id", "quantity", covered.alias("covered_units"), (covered == F.col("quantity")).alias("fully_covered"),
        F.col("_stocked").cast("int").alias("split_suppliers"))


def supplier_failure_plan(failure_requests: DataFrame, viable: DataFrame, summary: DataFrame) -> DataFrame:
    """One row per failure question: best alternative, how many qualify, split coverage."""
    v = viable.groupBy("scenario_id").agg(
        F.count(F.lit(1)).cast("int").alias("viable_count"),
        F.min_by("supplier_id", "alt_rank").alias("best_alternative_id"))
    return (failure_requests.select("scenario_id", F.col("supplier_id").alias("failed_supplier_id"))
            .join(summary, "scenario_id").join(v, "scenario_id", "left")
            .select("scenario_id", "failed_supplier_id", "quantity", "best_alternative_id",
                    F.coalesce(F.col("viable_count"), F.lit(0)).alias("viable_count"),
                    "split_suppliers", "covered_units", "fully_covered"))


# --- resolving references ---------------------------------------------------------

def resolve_references(questions: DataFrame, dim: DataFrame, ref: str, id_col: str, name_col: str,
                       out: str) -> DataFrame:
    """Resolve ``ref`` (an id or a name) of each question to a dimension id in column ``out``.

    An exact id match wins; otherwise the smallest id whose name equals the
    reference exactly. Unresolved references give a null ``out``; list them
    with a ``left_anti`` join or ``filter(out IS NULL)`` rather than failing
    the whole batch. Names held by several ids are reduced to one row per
    name first, so the name join never multiplies questions.
    """
    by_id = dim.select(F.col(id_col).alias("_ref"), F.col(id_col).alias("_by_id"))
    by_name = (dim.groupBy(F.col(name_col).alias("_ref"))
               .agg(F.min(id_col).alias("_by_name")))
    return (questions.join(by_id, questions[ref] == by_id["_ref"], "left").drop("_ref")
            .join(by_name, questions[ref] == by_name["_ref"], "left").drop("_ref")
            .withColumn(out, F.coalesce(F.col("_by_id"), F.col("_by_name")))
            .drop("_by_id", "_by_name"))


# --- request key checks ---------------------------------------------------------

SUPPLIER_REQUEST_TYPES = ("delay", "overrun", "failure", "cost")


def unresolved_request_keys(requests: DataFrame, suppliers: DataFrame, materials: DataFrame) -> DataFrame:
    """Questions whose supplier or material id is unknown, or missing where required."""
    r = requests.select("scenario_id", "request_type", "supplier_id", "material_id")
    bad_sup = (r.filter(F.col("supplier_id").isNotNull())
               .join(suppliers.select("supplier_id"), "supplier_id", "left_anti")
               .select("scenario_id", F.lit("supplier").alias("key_kind"), F.col("supplier_id").alias("key_value"),
                       "request_type"))
    bad_mat = (r.filter(F.col("material_id").isNotNull())
               .join(materials.select("material_id"), "material_id", "left_anti")
               .select("scenario_id", F.lit("material").alias("key_kind"), F.col("material_id").alias("key_value"),
                       "request_type"))
    missing_sup = (r.filter(F.col("supplier_id").isNull() & F.col("request_type").isin(*SUPPLIER_REQUEST_TYPES))
                   .select("scenario_id", F.lit("supplier").alias("key_kind"),
                           F.lit(None).cast("string").alias("key_value"), "request_type"))
    missing_mat = (r.filter(F.col("material_id").isNull() & (F.col("request_type") == "recommend"))
                   .select("scenario_id", F.lit("material").alias("key_kind"),
                           F.lit(None).cast("string").alias("key_value"), "request_type"))
    return bad_sup.unionByName(bad_mat).unionByName(missing_sup).unionByName(missing_mat)
