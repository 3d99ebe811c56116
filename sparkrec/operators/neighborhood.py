"""Neighbourhood collaborative filtering on Spark joins and aggregates.

Two item-based methods score a request (u, i) from the user's own ratings of other
businesses j, weighted by a similarity between i and j computed over their common
raters, with ratings centred on each business's *overall* mean in R (so Spark's
``corr``, which centres on the co-rated subset, is not the right function):

* weighted average (``item_cf_*``): positive weights folded into (0, 1], the 60
  strongest, ``sum r*w / sum w`` clamped to [1, 5];
* damped residual (``residual_*``): only businesses with enough raters take part,
  weights keep their sign, and the residual average is damped by the share of the
  catalogue that contributed.

The user-based method is the weighted average with the roles of users and businesses
swapped; every helper here is written over a ``target`` column (whose entities are
compared) and a ``via`` column (the entities a similarity is computed over).

Scale notes.  The expensive step is the co-rating sums.  Two ratings of one rater meet once,
at the business with fewer ratings, so the work is the sum of squared user histories and the
most rated businesses gather no more than others.  What is shuffled are the histories, not the
pairs.  The pairs that requests need travel to the same place, and only their sums are kept,
zeros where no rater is shared.  For raters with very
long histories only the needed pairs are looked up.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.functions.expressions import clamp, round9
from sparkrec.operators.rater_blocks import strongest_raters, user_histories
from sparkrec.operators.ratings import EFFECTIVE_RATINGS_SQL, RatingTables, as_tables
from sparkrec.operators.requests import REQUESTS_WITH_MEANS_SQL, cold_start_score, requests_with_means
from sparkrec.operators.similarity import dense_rank_within
from sparkrec.session import materialize

ITEM, USER = "business_id", "user_id"

# Defaults of the two item-based methods.
ITEM_CF_NEIGHBORS = 60
# Raters of a business that the user-based method looks at first, and by what factor it goes on.
FIRST_RATERS = 256
RATER_STEP = 8
RESIDUAL_MIN_SUPPORT = 23
RESIDUAL_NEIGHBORS = 65536
RESIDUAL_ALPHA = 0.995
# A rater with more ratings has a long history; its ratings are not all paired in one task.
LONG_HISTORY = 16384
# Pairs of ratings that one task makes or sums.
MEETINGS_PER_TASK = 2_000_000


def _other(col: str) -> str:
    return USER if col == ITEM else ITEM


def _of(value: str, entity: str) -> str:
    """Column of R, or of a request, with the number (``n``) or mean (``m``) of an entity's ratings."""
    return f"{value}_business" if entity == ITEM else f"{value}_user"


def _by_rater(t: RatingTables, entity: str, key: str | None = None) -> DataFrame:
    """Every R row as ``rater``, ``n_rater``, ``id`` (or what ``key`` names it by), ``n`` (its
    number of ratings) and ``c``."""
    other = _other(entity)
    return t.rated.select(
        F.col(other).alias("rater"),
        F.col(_of("n", other)).alias("n_rater"),
        F.col(key or entity).alias("id"),
        F.col(_of("n", entity)).alias("n"),
        (F.col("stars") - F.col(_of("m", entity))).alias("c"),
    )


def _ordered(left: str, right: str, n_left: str, n_right: str) -> list[Column]:
    """The pair as ``fewer`` and ``more``: the member with fewer ratings first, then by id."""
    first = (F.col(n_left) < F.col(n_right)) | ((F.col(n_left) == F.col(n_right)) & (F.col(left) <= F.col(right)))
    return [
        F.when(first, F.col(left)).otherwise(F.col(right)).alias("fewer"),
        F.when(first, F.col(right)).otherwise(F.col(left)).alias("more"),
    ]


def _meetings(a: DataFrame, b: DataFrame, on: list[str]) -> DataFrame:
    """Each pair of ratings by one rater once: ``fewer``, ``more``, ``c_fewer``, ``c_more``."""
    a = a.select(*on, F.col("id").alias("fewer"), F.col("n").alias("n_fewer"), F.col("c").alias("c_fewer"))
    b = b.select(*on, F.col("id").alias("more"), F.col("n").alias("n_more"), F.col("c").alias("c_more"))
    first = (F.col("n_fewer") < F.col("n_more")) | ((F.col("n_fewer") == F.col("n_more")) & (F.col("fewer") <= F.col("more")))
    return a.join(b, on).where(first).select("fewer", "more", "c_fewer", "c_more")


def _place(id_: str, tasks: int) -> Column:
    """The task that sums the pairs whose member with fewer ratings is ``id_``."""
    return F.pmod(F.xxhash64(id_), F.lit(tasks)).cast("int").alias("place")


def _sent_histories(rows: DataFrame, tasks: int) -> DataFrame:
    """Each rater's ratings (``ids``, ``cs``), once for every task that sums pairs of them, from
    the first that belongs to the task; businesses with fewer ratings come first."""
    placed = rows.select("rater", F.struct("n", "id", "c", _place("id", tasks)).alias("rating"))
    lists = placed.groupBy("rater").agg(F.sort_array(F.collect_list("rating")).alias("h"))
    lists = lists.select(*[F.col(f"h.{c}").alias(f"{c}s") for c in ("id", "c", "place")])
    sent = lists.select("ids", "cs", "places", F.explode(F.array_distinct("places")).alias("place"))
    first = F.array_position("places", F.col("place")).cast("int")
    return sent.select("place", *[F.slice(c, first, F.size(c)).alias(c) for c in ("ids", "cs")], F.lit(False).alias("single"))


def _sent_pairs(pairs: DataFrame, tasks: int, c_fewer: Column, c_more: Column) -> DataFrame:
    """Single pairs in the form of ``_sent_histories``."""
    return pairs.select(_place("fewer", tasks), F.array("fewer", "more").alias("ids"), F.array(c_fewer, c_more).alias("cs"), F.lit(True).alias("single"))


def _short_histories(rows: DataFrame, others: Callable[[int, bool], list[DataFrame]] = lambda tasks, any_long: []) -> tuple[DataFrame, int, bool]:
    """The meetings of raters with up to LONG_HISTORY ratings, the number of tasks that pairs
    are dealt to, and whether any rater has more.

    All meetings of a pair are in one task (``place``), that of its member with fewer ratings,
    so that the most rated businesses gather no more of them than others.  Histories travel
    there, and the pairs, of which there are many more, are made on arrival.  ``others`` gives
    single pairs that travel with them.
    """
    short = F.col("n_rater") <= LONG_HISTORY
    met, longest = rows.agg(F.sum(F.when(short, F.col("n_rater"))), F.max("n_rater")).first()
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, (met or 0) // 2 // MEETINGS_PER_TASK + 1)
    any_long = (longest or 0) > LONG_HISTORY
    sent = reduce(DataFrame.unionByName, others(tasks, any_long), _sent_histories(rows.where(short), tasks))
    here = sent.repartitionById(tasks, F.col("place")).select("*", F.posexplode("ids").alias("i", "fewer"))
    here = here.where(F.when(F.col("single"), F.col("i") == 0).otherwise(_place("fewer", tasks) == F.col("place")))
    last = F.size("ids") - 1
    partners = here.select("*", F.explode(F.sequence(F.when(F.col("single"), last).otherwise(F.col("i")), last)).alias("j"))
    return partners.select("place", "fewer", F.get("ids", "j").alias("more"), F.get("cs", "i").alias("c_fewer"), F.get("cs", "j").alias("c_more")), tasks, any_long


def _summed(met: DataFrame, *more: Column) -> DataFrame:
    """Co-rating sums of each pair, in the task where its meetings are."""
    x, y = F.col("c_fewer"), F.col("c_more")
    return met.groupBy("place", "fewer", "more").agg(
        F.count(x).alias("n_common"), F.sum(x * y).alias("sxy"), F.sum(x * x).alias("s_fewer"), F.sum(y * y).alias("s_more"), *more
    ).drop("place")


def _common_sums(pairs: DataFrame, t: RatingTables, entity: str, key: str) -> DataFrame:
    """Co-rating sums of the given pairs (``fewer``, ``more``; repeats allowed).

    The asked pairs travel with the histories, so neither is matched with the other in a join.
    Raters with very long histories would meet the square of their ratings; of these only the
    asked pairs are looked up.
    """
    rows = _by_rater(t, entity, key)

    def others(tasks: int, any_long: bool) -> list[DataFrame]:
        none = F.lit(None).cast("double")
        sent = [_sent_pairs(pairs, tasks, none, none)]
        if any_long:
            long = rows.where(F.col("n_rater") > LONG_HISTORY)
            at_fewer = pairs.distinct().join(long.select(F.col("id").alias("fewer"), "rater", F.col("c").alias("c_fewer")), "fewer")
            found = at_fewer.join(long.select(F.col("id").alias("more"), "rater", F.col("c").alias("c_more")), ["more", "rater"])
            sent.append(_sent_pairs(found, tasks, F.col("c_fewer"), F.col("c_more")))
        return sent

    met, _, _ = _short_histories(rows, others)
    return _summed(met, F.count_if(F.col("c_fewer").isNull()).alias("asked")).where("asked > 0").drop("asked")


def _with_sums(rows: DataFrame, t: RatingTables, entity: str, left: str, right: str, n_left: str, n_right: str) -> DataFrame:
    """``rows`` with the co-rating sums of their (left, right) pair, 0 without a common rater.

    Pairs go by the numbers of their members (``number_<column>``) if the rows have them.
    """
    numbered = {f"number_{left}", f"number_{right}"} <= set(rows.columns)
    key_left, key_right = (f"number_{left}", f"number_{right}") if numbered else (left, right)
    ordered = _ordered(key_left, key_right, n_left, n_right)
    sums = _common_sums(rows.select(*ordered), t, entity, f"number_{entity}" if numbered else entity)
    # Fresh key names: the sums derive from the rows, so their key columns would otherwise be
    # the same attributes and the join condition ambiguous.
    keyed = sums.withColumnsRenamed({"fewer": "_pair_fewer", "more": "_pair_more"})
    found = rows.select("*", *ordered).join(keyed, (F.col("fewer") == F.col("_pair_fewer")) & (F.col("more") == F.col("_pair_more")), "left")
    at_left = F.col("fewer") == F.col(key_left)
    return found.select(
        *rows.columns,
        F.coalesce("n_common", F.lit(0)).cast("bigint").alias("n_common"),
        F.coalesce("sxy", F.lit(0.0)).alias("sxy"),
        F.coalesce(F.when(at_left, F.col("s_fewer")).otherwise(F.col("s_more")), F.lit(0.0)).alias("sxx"),
        F.coalesce(F.when(at_left, F.col("s_more")).otherwise(F.col("s_fewer")), F.lit(0.0)).alias("syy"),
    )


def pair_co_sums(pairs: DataFrame, r: DataFrame | RatingTables, entity: str, left: str, right: str) -> DataFrame:
    """Co-rating count and centred sums for the given (left, right) entity pairs.

    Over the raters v of both: ``n_common``, ``sxy = sum c_left*c_right``,
    ``sxx = sum c_left^2``, ``syy = sum c_right^2``.  Pairs with no common rater get 0s.
    A pair of an entity with itself is allowed.
    """
    t = as_tables(r)
    means = t.means(entity)
    n_left, n_right = (
        means.select(F.col("id").alias(c), F.col("n").alias(f"n_{side}"), *[F.col(x).alias(f"number_{c}") for x in means.columns if x == "number"])
        for c, side in ((left, "left"), (right, "right"))
    )
    sized = pairs.select(left, right).join(n_left, left, "left").join(n_right, right, "left")
    return _with_sums(sized, t, entity, left, right, "n_left", "n_right").select(left, right, "n_common", "sxy", "sxx", "syy")


def co_rating_stats(r: DataFrame | RatingTables) -> DataFrame:
    """Co-rating sums of every business pair with a common rater (id_1 < id_2).

    The output is by definition every co-rated pair, so the work is the sum of squared user
    degrees; the ratings of a user with a very long history meet in several tasks.
    """
    rows = _by_rater(as_tables(r), ITEM)

    def others(tasks: int, any_long: bool) -> list[DataFrame]:
        if not any_long:
            return []
        parts = F.ceil(F.col("n_rater") / LONG_HISTORY).cast("int")
        long = rows.where(F.col("n_rater") > LONG_HISTORY)
        one = long.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
        each = long.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
        return [_sent_pairs(_meetings(one, each, ["rater", "part"]), tasks, F.col("c_fewer"), F.col("c_more"))]

    met, _, _ = _short_histories(rows, others)
    first = F.col("fewer") < F.col("more")
    return _summed(met.where("fewer != more")).select(
        F.least("fewer", "more").alias("business_id_1"),
        F.greatest("fewer", "more").alias("business_id_2"),
        "n_common",
        "sxy",
        F.when(first, F.col("s_fewer")).otherwise(F.col("s_more")).alias("sxx"),
        F.when(first, F.col("s_more")).otherwise(F.col("s_fewer")).alias("syy"),
    )


def item_pearson_similarity(stats: DataFrame) -> DataFrame:
    """Pearson weights from co-rating sums under both zero-variance conventions."""
    denom = F.col("sxx") * F.col("syy")
    pearson = round9(F.col("sxy") / F.sqrt(denom))
    return stats.select(
        "business_id_1",
        "business_id_2",
        "n_common",
        F.when(denom > 0, pearson).otherwise(F.lit(1.0)).alias("weight_zero_one"),
        F.when(denom > 0, pearson).otherwise(F.lit(0.0)).alias("weight_zero_zero"),
    )


# ---------------------------------------------------------------- weighted average


def neighbor_candidates(q: DataFrame, r: DataFrame | RatingTables, target: str = ITEM) -> DataFrame:
    """Expand requests to every R row sharing the request's ``via`` id.

    Item-based (target = business): every business the request's user rated.
    User-based (target = user): every user who rated the requested business.
    Each neighbour comes with the number and mean of its ratings, and with the order of the
    rating if R's tables have it.
    """
    via = _other(target)
    rated = as_tables(r).rated
    nb = rated.select(
        via,
        F.col(target).alias("neighbor_id"),
        F.col("stars").alias("neighbor_rating"),
        F.col(_of("n", target)).alias("n_neighbor"),
        F.col(_of("m", target)).alias("m_neighbor"),
        *[F.col(c).alias("number_neighbor_id") for c in rated.columns if c == f"number_{target}"],
        *[F.col(c).alias("neighbor_written") for c in rated.columns if c == "written"],
    )
    return q.join(nb, via)


def request_pairs(cands: DataFrame, target: str = ITEM) -> DataFrame:
    """Distinct (target id, neighbor id) pairs of known-target candidates, with the number
    of ratings of each."""
    return cands.select(F.col(target).alias("target_id"), "neighbor_id", F.col(_of("n", target)).alias("n_target"), "n_neighbor").distinct()


def _with_pair_stats(cands: DataFrame, r: DataFrame | RatingTables, target: str) -> DataFrame:
    """Candidates joined to their pair sums."""
    return _with_sums(cands, as_tables(r), target, target, "neighbor_id", _of("n", target), "n_neighbor")


def positive_weights(cands: DataFrame, r: DataFrame | RatingTables, target: str = ITEM) -> DataFrame:
    """Weights of the weighted-average method, folded into (0, 1].

    ``m_t / m_n`` without common raters, 1 for zero variance, else Pearson; rounded to
    9 decimals; non-positive weights are dropped and weights above 1 inverted.
    """
    m_t = F.col(_of("m", target))
    denom = F.col("sxx") * F.col("syy")
    raw = round9(
        F.when(F.col("n_common") == 0, m_t / F.col("m_neighbor"))
        .when(denom == 0, F.lit(1.0))
        .otherwise(F.col("sxy") / F.sqrt(denom))
    )
    return (
        _with_pair_stats(cands, r, target)
        .withColumn("raw", raw)
        .where(F.col("raw") > 0)
        .withColumn("weight", F.when(F.col("raw") > 1, F.lit(1.0) / F.col("raw")).otherwise(F.col("raw")))
    )


def top_k(weights: DataFrame, k: int, order: F.Column) -> DataFrame:
    """Keep the first ``k`` rows per request by ``order`` then neighbour id; adds ``rank``.

    For small ``k`` Spark plans a per-partition group limit before the shuffle, so at
    most ``k`` rows per request and map task cross the network.
    """
    w = Window.partitionBy("request_seq").orderBy(order, F.col("neighbor_id").asc())
    return weights.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))


def _drop_self(cands: DataFrame, target: str, exclude_self: bool) -> DataFrame:
    """Optionally drop the requested entity itself from its own neighbour list."""
    return cands.where(F.col("neighbor_id") != F.col(target)) if exclude_self else cands


def _first_best_raters(known: DataFrame, t: RatingTables, k: int, exclude_self: bool) -> DataFrame:
    """The ``k`` strongest neighbours among the raters of each requested business.

    No weight is above 1, and of equal weights the smaller ids count.  So the raters are looked
    at in order of their ids, and once ``k`` of them have weight 1, none of the others can
    enter.  Requests that are not settled by then go on with RATER_STEP times as many raters.
    Most pairs of users share few businesses, where weight 1 is common: a business with a
    million raters costs a request hundreds of pairs, not a million.
    """
    ranked = materialize(dense_rank_within(t.rated, [ITEM], USER), "ranked-raters")
    histories = user_histories(t)
    found, best, seen, upto = [], None, 0, FIRST_RATERS
    while True:
        top = strongest_raters(known, ranked, histories, k, seen, upto, FIRST_RATERS, exclude_self)
        if best is not None:
            top = top_k(top.unionByName(best), k, F.col("weight").desc()).drop("rank")
        top = materialize(top, "top-raters")
        open_ = known.where(F.col("n_business") > upto)
        settled = top.where(F.col("weight") == 1).groupBy("request_seq").agg(F.count(F.lit(1)).alias("ones")).where(F.col("ones") >= k)
        rest = materialize(open_.join(settled, "request_seq", "left_anti"), "open-requests")
        found.append(top.join(rest.select("request_seq"), "request_seq", "left_anti"))
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, found)
        best = top.join(rest.select("request_seq"), "request_seq", "left_semi")
        known, seen, upto = rest, upto, upto * RATER_STEP


def weighted_average_cf(
    requests: DataFrame,
    r: DataFrame | RatingTables,
    target: str = ITEM,
    k: int = ITEM_CF_NEIGHBORS,
    exclude_self: bool = False,
    by: str = "weight",
) -> DataFrame:
    """Predictions of the weighted-average method (item- or user-based) per request.

    By default a request whose pair is already rated uses that rating as a neighbour;
    ``exclude_self=True`` leaves it out.  Of the neighbours with a positive weight, the ``k``
    with the largest weights count, or with ``by='order'`` the ``k`` that were rated first
    (this needs ``rating_tables(..., ordered=True)``).
    """
    order = {"weight": F.col("weight").desc(), "order": F.col("neighbor_written").asc()}[by]
    t = as_tables(r)
    q = materialize(requests_with_means(requests, t), "requests")
    known = q.where(F.col("case") == F.lit("both_known"))
    if target == USER and by == "weight":
        top = _first_best_raters(known, t, k, exclude_self)
    else:
        cands = _drop_self(neighbor_candidates(known, t, target), target, exclude_self)
        if "number_neighbor_id" in cands.columns:
            # Numbers are in the order of the ids, so they settle ties alike and take less room.
            cands = cands.withColumn("neighbor_id", F.col("number_neighbor_id"))
        top = top_k(positive_weights(cands, t, target), k, order)
    scores = top.groupBy("request_seq").agg(
        (F.sum(F.col("neighbor_rating") * F.col("weight")) / F.sum("weight")).alias("cf")
    )
    m_t = F.col(_of("m", target))
    prediction = F.when(
        F.col("case") == F.lit("both_known"), F.coalesce(clamp(F.col("cf")), m_t)
    ).otherwise(cold_start_score())
    return q.join(scores, "request_seq", "left").select(
        "request_seq", "user_id", "business_id", prediction.alias("prediction")
    )


# ---------------------------------------------------------------- damped residual


def support_gated_weights(
    requests: DataFrame,
    r: DataFrame | RatingTables,
    min_support: int = RESIDUAL_MIN_SUPPORT,
    min_common: int = RESIDUAL_MIN_SUPPORT,
    exclude_self: bool = False,
) -> DataFrame:
    """Neighbour rows of the residual method with their signed weights and residuals.

    Both the requested business and the neighbour must be supported, and the user must
    be in R.  Weight: ratio of means below ``min_common`` co-raters, else Pearson (0 for
    zero variance), rounded to 9 decimals.
    """
    t = as_tables(r)
    return _gated_weights(requests_with_means(requests, t), t, min_support, min_common, exclude_self)


def _gated_weights(q: DataFrame, t: RatingTables, min_support: int, min_common: int, exclude_self: bool) -> DataFrame:
    """``support_gated_weights`` for requests that already have their means."""
    q = q.where((F.col("n_business") >= F.lit(min_support)) & F.col("m_user").isNotNull())
    cands = _drop_self(neighbor_candidates(q, t, ITEM), ITEM, exclude_self).where(F.col("n_neighbor") >= F.lit(min_support))
    denom = F.col("sxx") * F.col("syy")
    weight = round9(
        F.when(F.col("n_common") < F.lit(min_common), F.col("m_business") / F.col("m_neighbor"))
        .when(denom == 0, F.lit(0.0))
        .otherwise(F.col("sxy") / F.sqrt(denom))
    )
    return (
        _with_pair_stats(cands, t, ITEM)
        .withColumn("weight", weight)
        .withColumn("residual", F.col("neighbor_rating") - F.col("m_neighbor"))
    )


def _most_neighbors(q: DataFrame) -> int:
    """No request has more neighbours than this: its user's ratings, for every row that it has."""
    return q.groupBy("request_seq").agg(F.sum("n_user").alias("n")).agg(F.max("n")).first()[0] or 0


def limited_residual_sums(weights: DataFrame, k: int, most: int | None = None) -> DataFrame:
    """Per request: kept count ``c``, ``sw = sum |w|`` and ``s = sum residual*w`` over its
    ``k`` largest ``|w|`` (ties: smaller neighbour id).

    The limit is large (65,536 by default), so almost every request keeps all its
    neighbours: their sums come from one hash aggregate with no sort.  Only requests
    with more than ``k`` neighbours go through the ranked window.  If it is known that no
    request has more than ``most``, and that is within the limit, nothing is shuffled for it.
    """
    sums = [F.count(F.lit(1)).alias("c"), F.sum(F.abs("weight")).alias("sw"), F.sum(F.col("residual") * F.col("weight")).alias("s")]
    full = weights.groupBy("request_seq").agg(*sums)
    if most is not None and most <= k:
        return full
    small = full.where(F.col("c") <= F.lit(k))
    big_ids = full.where(F.col("c") > F.lit(k)).select("request_seq")
    ranked = top_k(weights.join(big_ids, "request_seq", "left_semi"), k, F.abs("weight").desc())
    return small.unionByName(ranked.groupBy("request_seq").agg(*sums))


def residual_cf(
    requests: DataFrame,
    r: DataFrame | RatingTables,
    min_support: int = RESIDUAL_MIN_SUPPORT,
    min_common: int = RESIDUAL_MIN_SUPPORT,
    k: int = RESIDUAL_NEIGHBORS,
    alpha: float = RESIDUAL_ALPHA,
    exclude_self: bool = False,
) -> DataFrame:
    """Damped residual predictions with the damping factor per request.

    ``K`` (the number of supported businesses) is a scalar subquery, computed once.
    """
    t = as_tables(r)
    n_supported = t.businesses.where(F.col("n") >= F.lit(min_support)).select(F.count(F.lit(1))).scalar()
    known = materialize(requests_with_means(requests, t), "requests")
    agg = limited_residual_sums(_gated_weights(known, t, min_support, min_common, exclude_self), k, _most_neighbors(known))
    q = known.join(agg, "request_seq", "left")
    supported_item = F.coalesce(F.col("n_business") >= F.lit(min_support), F.lit(False))
    user_known = F.col("m_user").isNotNull()
    damping = F.lit(alpha) * F.coalesce(F.col("c"), F.lit(0)) / n_supported
    p = F.col("m_business") + damping * F.col("s") / F.col("sw")
    mid = (F.col("m_user") + F.col("m_business")) / 2
    neighbour_score = F.when(
        F.col("sw").isNull() | (F.col("sw") == 0) | (p <= 0) | (p > 5), mid
    ).otherwise(p)
    prediction = (
        F.when(~supported_item, F.coalesce(F.col("m_user"), F.lit(2.5)))
        .when(~user_known, F.col("m_business"))
        .otherwise(neighbour_score)
    )
    damping_out = F.when(~supported_item | ~user_known, F.lit(alpha)).otherwise(damping)
    return q.select(
        "request_seq", "user_id", "business_id", prediction.alias("prediction"), damping_out.alias("damping")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CF_BASE_SQL = f"""
r AS ({EFFECTIVE_RATINGS_SQL}),
bm AS (SELECT business_id, count(*) AS n, avg(stars) AS m FROM r GROUP BY business_id),
um AS (SELECT user_id, count(*) AS n, avg(stars) AS m FROM r GROUP BY user_id),
cb AS (SELECT r.user_id, r.business_id, r.stars - bm.m AS c FROM r JOIN bm USING (business_id)),
q AS ({REQUESTS_WITH_MEANS_SQL}),
nc AS (SELECT q.request_seq, q.user_id, q.business_id, r.business_id AS neighbor_id,
              r.stars AS neighbor_rating, q."case", q.m_user, q.m_business
       FROM q JOIN r ON q.user_id = r.user_id),
pairs AS (SELECT DISTINCT business_id, neighbor_id FROM nc WHERE "case" = 'both_known'),
ps AS (SELECT p.business_id, p.neighbor_id, count(*) AS n, sum(a.c * b.c) AS sxy,
              sum(a.c * a.c) AS sxx, sum(b.c * b.c) AS syy
       FROM pairs p JOIN cb a ON a.business_id = p.business_id
       JOIN cb b ON b.business_id = p.neighbor_id AND b.user_id = a.user_id
       GROUP BY p.business_id, p.neighbor_id),
rcs AS (SELECT p.business_id, p.neighbor_id, coalesce(ps.n, 0) AS n_common,
               coalesce(ps.sxy, 0.0) AS sxy, coalesce(ps.sxx, 0.0) AS sxx, coalesce(ps.syy, 0.0) AS syy
        FROM pairs p LEFT JOIN ps ON p.business_id = ps.business_id AND p.neighbor_id = ps.neighbor_id),
pw AS (SELECT nc.request_seq, nc.neighbor_id, nc.neighbor_rating, rcs.n_common,
              round(CASE WHEN rcs.n_common = 0 THEN nc.m_business / nb.m
                         WHEN rcs.sxx * rcs.syy = 0 THEN 1.0
                         ELSE rcs.sxy / sqrt(rcs.sxx * rcs.syy) END, 9) AS raw
       FROM nc JOIN rcs ON nc.business_id = rcs.business_id AND nc.neighbor_id = rcs.neighbor_id
       JOIN bm nb ON nb.business_id = nc.neighbor_id
       WHERE nc."case" = 'both_known'),
pos AS (SELECT request_seq, neighbor_id, neighbor_rating, n_common,
               CASE WHEN raw > 1 THEN 1.0 / raw ELSE raw END AS weight FROM pw WHERE raw > 0),
topn AS (SELECT * FROM (SELECT request_seq, neighbor_id, neighbor_rating, weight,
                row_number() OVER (PARTITION BY request_seq ORDER BY weight DESC, neighbor_id ASC) AS rank
                FROM pos) t WHERE rank <= 60)
"""

NEIGHBOR_CANDIDATES_SQL = f"""
WITH {_CF_BASE_SQL}
SELECT request_seq, user_id, business_id, neighbor_id, neighbor_rating FROM nc
"""

REQUEST_CO_RATING_STATS_SQL = f"""
WITH {_CF_BASE_SQL}
SELECT business_id, neighbor_id, n_common, sxy, sxx, syy FROM rcs
"""

CO_RATING_STATS_SQL = f"""
WITH {_CF_BASE_SQL}
SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, count(*) AS n_common,
       sum(a.c * b.c) AS sxy, sum(a.c * a.c) AS sxx, sum(b.c * b.c) AS syy
FROM cb a JOIN cb b ON a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY a.business_id, b.business_id
"""

ITEM_PEARSON_SIMILARITY_SQL = f"""
SELECT business_id_1, business_id_2, n_common,
       CASE WHEN sxx * syy > 0 THEN round(sxy / sqrt(sxx * syy), 9) ELSE 1.0 END AS weight_zero_one,
       CASE WHEN sxx * syy > 0 THEN round(sxy / sqrt(sxx * syy), 9) ELSE 0.0 END AS weight_zero_zero
FROM ({CO_RATING_STATS_SQL}) s
"""

POSITIVE_NEIGHBOR_WEIGHTS_SQL = f"""
WITH {_CF_BASE_SQL}
SELECT request_seq, neighbor_id, neighbor_rating, n_common, weight FROM pos
"""

TOP_ITEM_CF_NEIGHBORS_SQL = f"""
WITH {_CF_BASE_SQL}
SELECT request_seq, neighbor_id, neighbor_rating, weight, rank FROM topn
"""

ITEM_CF_PREDICTIONS_SQL = f"""
WITH {_CF_BASE_SQL},
s AS (SELECT request_seq, sum(neighbor_rating * weight) / sum(weight) AS cf FROM topn GROUP BY request_seq)
SELECT q.request_seq, q.user_id, q.business_id,
       CASE q."case" WHEN 'both_new' THEN 2.5 WHEN 'new_business' THEN q.m_user WHEN 'new_user' THEN q.m_business
            ELSE CASE WHEN s.cf IS NULL THEN q.m_business ELSE least(greatest(s.cf, 1.0), 5.0) END END AS prediction
FROM q LEFT JOIN s USING (request_seq)
"""

_RESIDUAL_SQL = f"""
WITH {_CF_BASE_SQL},
sup AS (SELECT business_id FROM bm WHERE n >= 23),
sg AS (SELECT nc.request_seq, nc.neighbor_id, nc.neighbor_rating - nb.m AS residual, rcs.n_common,
              round(CASE WHEN rcs.n_common < 23 THEN nc.m_business / nb.m
                         WHEN rcs.sxx * rcs.syy = 0 THEN 0.0
                         ELSE rcs.sxy / sqrt(rcs.sxx * rcs.syy) END, 9) AS weight
       FROM nc JOIN rcs ON nc.business_id = rcs.business_id AND nc.neighbor_id = rcs.neighbor_id
       JOIN bm nb ON nb.business_id = nc.neighbor_id
       WHERE nc."case" = 'both_known' AND nc.business_id IN (SELECT business_id FROM sup)
         AND nc.neighbor_id IN (SELECT business_id FROM sup)),
tr AS (SELECT * FROM (SELECT request_seq, neighbor_id, residual, weight,
              row_number() OVER (PARTITION BY request_seq ORDER BY abs(weight) DESC, neighbor_id ASC) AS rank
              FROM sg) t WHERE rank <= 65536),
ag AS (SELECT request_seq, count(*) AS c, sum(abs(weight)) AS sw, sum(residual * weight) AS s
       FROM tr GROUP BY request_seq),
k AS (SELECT count(*) AS k FROM sup),
sc AS (SELECT q.request_seq, q.user_id, q.business_id, q.m_user, q.m_business,
              coalesce(bmq.n >= 23, false) AS supported, ag.c, ag.sw, ag.s,
              0.995 * coalesce(ag.c, 0) / (SELECT k FROM k) AS d
       FROM q LEFT JOIN ag USING (request_seq) LEFT JOIN bm bmq ON bmq.business_id = q.business_id),
pr AS (SELECT *, m_business + d * s / nullif(sw, 0) AS p FROM sc)
"""

SUPPORT_GATED_NEIGHBOR_WEIGHTS_SQL = f"""
{_RESIDUAL_SQL}
SELECT request_seq, neighbor_id, residual, n_common, weight FROM sg
"""

TOP_RESIDUAL_NEIGHBORS_SQL = f"""
{_RESIDUAL_SQL}
SELECT request_seq, neighbor_id, residual, weight, rank FROM tr
"""

RESIDUAL_CF_PREDICTIONS_SQL = f"""
{_RESIDUAL_SQL}
SELECT request_seq, user_id, business_id,
       CASE WHEN NOT supported THEN coalesce(m_user, 2.5)
            WHEN m_user IS NULL THEN m_business
            WHEN sw IS NULL OR sw = 0 OR p <= 0 OR p > 5 THEN (m_user + m_business) / 2
            ELSE p END AS prediction,
       CASE WHEN NOT supported OR m_user IS NULL THEN 0.995 ELSE d END AS damping
FROM pr
"""

USER_CF_PREDICTIONS_SQL = f"""
WITH r AS ({EFFECTIVE_RATINGS_SQL}),
um AS (SELECT user_id, count(*) AS n, avg(stars) AS m FROM r GROUP BY user_id),
cu AS (SELECT r.user_id, r.business_id, r.stars - um.m AS c FROM r JOIN um USING (user_id)),
q AS ({REQUESTS_WITH_MEANS_SQL}),
nc AS (SELECT q.request_seq, q.user_id, r.user_id AS neighbor_id, r.stars AS neighbor_rating, q.m_user
       FROM q JOIN r ON q.business_id = r.business_id WHERE q."case" = 'both_known'),
pairs AS (SELECT DISTINCT user_id, neighbor_id FROM nc),
ps AS (SELECT p.user_id, p.neighbor_id, count(*) AS n, sum(a.c * b.c) AS sxy,
              sum(a.c * a.c) AS sxx, sum(b.c * b.c) AS syy
       FROM pairs p JOIN cu a ON a.user_id = p.user_id
       JOIN cu b ON b.user_id = p.neighbor_id AND b.business_id = a.business_id
       GROUP BY p.user_id, p.neighbor_id),
pw AS (SELECT nc.request_seq, nc.neighbor_id, nc.neighbor_rating,
              round(CASE WHEN coalesce(ps.n, 0) = 0 THEN nc.m_user / nb.m
                         WHEN ps.sxx * ps.syy = 0 THEN 1.0
                         ELSE ps.sxy / sqrt(ps.sxx * ps.syy) END, 9) AS raw
       FROM nc LEFT JOIN ps ON nc.user_id = ps.user_id AND nc.neighbor_id = ps.neighbor_id
       JOIN um nb ON nb.user_id = nc.neighbor_id),
pos AS (SELECT request_seq, neighbor_id, neighbor_rating,
               CASE WHEN raw > 1 THEN 1.0 / raw ELSE raw END AS weight FROM pw WHERE raw > 0),
topn AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_seq
                ORDER BY weight DESC, neighbor_id ASC) AS rank FROM pos) t WHERE rank <= 60),
s AS (SELECT request_seq, sum(neighbor_rating * weight) / sum(weight) AS cf FROM topn GROUP BY request_seq)
SELECT q.request_seq, q.user_id, q.business_id,
       CASE q."case" WHEN 'both_new' THEN 2.5 WHEN 'new_business' THEN q.m_user WHEN 'new_user' THEN q.m_business
            ELSE CASE WHEN s.cf IS NULL THEN q.m_user ELSE least(greatest(s.cf, 1.0), 5.0) END END AS prediction
FROM q LEFT JOIN s USING (request_seq)
"""
