"""Games ranked by how many reviews they got in a date range."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelens.operators.reviews import review_counts, reviews_between, with_review_date
from gamelens.session import materialized


def popular_games(reviews: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Reviews per game posted from ``start`` to ``end``, most reviewed first.

    Every row counts (NULL text, repeats, re-fetched ids).  Ties are broken
    by name.  The count is a partial-then-final hash aggregate, so a title
    holding a large share of the rows is combined map-side before the shuffle.
    """
    kept = reviews_between(reviews.select("game_name", "date"), start, end)
    return review_counts(kept).orderBy(F.desc("count"), F.asc("game_name"))


def approx_popular_games(reviews: DataFrame, start: str | dt.date, end: str | dt.date,
                         k: int = 100, max_error: float = 0.001) -> DataFrame:
    """Approximate top ``k`` games by review count in a date range, in one bounded pass.

    A frequent-items sketch of bounded size per partition; every reported
    count is within ``max_error`` times the kept rows of the exact count.
    """
    tracked = max(k, math.ceil(8 / max_error))
    kept = reviews_between(reviews.select("game_name", "date"), start, end)
    top = kept.agg(F.expr(f"approx_top_k(game_name, {k}, {tracked})").alias("top")).select(F.explode("top").alias("t"))
    return (top.where("t.item is not null").select(F.col("t.item").alias("game_name"), F.col("t.count").alias("approx_count"))
            .orderBy(F.desc("approx_count"), F.asc("game_name")))


# Dyadic levels of day blocks: 2**22 days cover every valid calendar date.
LEVELS = 22
# Titles kept per day block as candidates for a request's top list.
CANDIDATE_DEPTH = 50
# Rows that a task adds up to day blocks: one for each title, day and level.
ROWS_PER_TASK = 500_000
_EPOCH = "0001-01-01"


def _day(col) -> Column:
    return F.datediff(col, F.lit(_EPOCH).cast("date"))


def _request_blocks(requests: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Each request's day range split into maximal dyadic blocks (level, block).

    At every level at most two blocks of the canonical split are fully inside
    the range while their parent is not, so four candidates per level suffice.
    """
    s, e = F.col("s_day"), F.col("e_day")
    rows = requests.select("request_id", "s_day", "e_day",
                           F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level"))
    size = F.expr("shiftleft(1L, level)")
    psize = F.expr("shiftleft(1L, level + 1)")
    lo = -F.floor(-s / size)
    hi = F.floor((e + 1) / size) - 1
    plo = -F.floor(-s / psize)
    phi = F.floor((e + 1) / psize) - 1
    rows = rows.select("request_id", "level", lo.alias("lo"), hi.alias("hi"), plo.alias("plo"),
                       phi.alias("phi"))
    cands = F.array_distinct(F.array(F.col("lo"), F.col("lo") + 1, F.col("hi") - 1, F.col("hi")))
    kept = F.filter(cands, lambda b: (b >= F.col("lo")) & (b <= F.col("hi"))
                    & ~((F.floor(b / 2) >= F.col("plo")) & (F.floor(b / 2) <= F.col("phi"))))
    return rows.select("request_id", "level", F.explode(kept).alias("block"))


def _block_counts(daily: DataFrame, levels: int, parts: int) -> DataFrame:
    """Reviews per (title, level, block) from reviews per (title, day).

    The days are dealt out by title, into ``parts`` parts, before they are
    repeated for every level.  So the many block rows are added up where they
    arise instead of being shuffled, and each task holds few of them.  A title
    has at most one row a day, so none is too large for a task.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(levels)))
    per_level = daily.repartition(parts, "game_name").select("game_name", "day", "n", levels.alias("level"))
    return (per_level.withColumn("block", F.expr("shiftright(CAST(day AS BIGINT), level)"))
            .groupBy("game_name", "level", "block").agg(F.sum("n").alias("n")))


def _block_lists(block_counts: DataFrame, depth: int) -> DataFrame:
    """The ``depth`` most reviewed titles of each block, with the most that a title not listed can have (``bound``)."""
    block = Window.partitionBy("level", "block")
    ranked = block_counts.withColumn("r", F.row_number().over(block.orderBy(F.desc("n"), F.asc("game_name"))))
    full = F.count(F.lit(1)).over(block) >= depth
    return (ranked.where(F.col("r") <= depth)
            .select("level", "block", "game_name", "n", F.when(full, F.min("n").over(block)).otherwise(0).alias("bound")))


def _candidates(req_blocks: DataFrame, lists: DataFrame, unlisted: DataFrame, top: int) -> DataFrame:
    """The listed titles that can be among a request's ``top``: (request_id, game_name).

    The lists give a title's reviews in the blocks that list it; in each other
    block it has at most the bound.  A title is left out when even so it stays
    below the ``top``-th of the listed counts.  Titles meet by request, which
    serves both the sums and the comparison.
    """
    listed = (req_blocks.join(lists, ["level", "block"]).where(F.col("game_name").isNotNull())
              .repartition("request_id").groupBy("request_id", "game_name")
              .agg(F.sum("n").alias("least"), F.sum("bound").alias("replaced")))
    by_count = (Window.partitionBy("request_id").orderBy(F.desc("least"))
                .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    needed = F.coalesce(F.nth_value("least", top).over(by_count), F.lit(0))
    return (listed.withColumn("needed", needed).join(unlisted, "request_id")
            .where(F.col("least") + F.col("tau") - F.col("replaced") >= F.col("needed"))
            .select("request_id", "game_name"))


def _top_by_request(counts: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("request_id").orderBy(F.desc("count"), F.asc("game_name"))
    return (counts.withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= top)
            .select("request_id", F.col("position").cast("int"), "game_name",
                    F.col("count").cast("bigint")))


def popular_for_requests(requests: DataFrame, reviews: DataFrame, top: int = 10,
                         depth: int = CANDIDATE_DEPTH) -> DataFrame:
    """The ``top`` most reviewed games in each request's date range, exactly.

    ``requests`` has ``request_id``, ``start`` and ``end`` dates (valid,
    start <= end).  Review counts are rolled up into dyadic day blocks, so any
    range is a union of at most two blocks per level.  Candidates for a
    request are the ``depth`` most reviewed titles of each of its blocks; a
    title outside every list has at most the sum of the blocks' ``depth``-th
    counts, so when the request's ``top``-th candidate count is above that
    bound its list is exact.  Only candidates that the same counts leave a
    chance are added up over all blocks.  Requests failing the bound are
    answered over all titles of their blocks.  No request is paired with every
    title up front, and no limit is placed on the titles a failing request
    considers.  The daily counts, the block counts, the blocks' lists, the
    requests' blocks and the candidates' top lists are written as tables in the
    shared folder because several later steps read them.
    """
    dated = with_review_date(reviews.select("game_name", "date")).where(F.col("review_date").isNotNull())
    daily = materialized(dated.groupBy("game_name", _day("review_date").alias("day"))
                         .agg(F.count(F.lit(1)).alias("n")), "daily-counts")
    # Days are counted from the first day holding a review, and only as many
    # levels as the reviewed days span are built; request ranges are clipped
    # to that span, which leaves every count unchanged.
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"), F.count(F.lit(1)).alias("rows")).first()
    first_day = span["lo"] if span["lo"] is not None else 0
    last_day = span["hi"] if span["hi"] is not None else 0
    levels = max(1, (last_day - first_day + 1).bit_length())
    daily = daily.withColumn("day", F.col("day") - F.lit(first_day))
    parts = math.ceil((span["rows"] + 1) * (levels + 1) / ROWS_PER_TASK)
    blocks_counts = materialized(_block_counts(daily, levels, parts), "block-counts")
    req = requests.select(
        "request_id",
        (F.greatest(_day("start"), F.lit(first_day)) - F.lit(first_day)).alias("s_day"),
        (F.least(_day("end"), F.lit(last_day)) - F.lit(first_day)).alias("e_day"))
    req_blocks = materialized(_request_blocks(req.where(F.col("s_day") <= F.col("e_day")), levels),
                              "request-blocks")
    lists = materialized(_block_lists(blocks_counts, depth), "block-lists")
    bounds = lists.select("level", "block", "bound").distinct()
    tau = (req_blocks.join(bounds, ["level", "block"], "left")
           .groupBy("request_id").agg(F.sum(F.coalesce("bound", F.lit(0))).alias("tau")))
    cands = _candidates(req_blocks, lists, tau, top)
    cand_counts = (cands.join(req_blocks, "request_id")
                   .join(blocks_counts, ["game_name", "level", "block"])
                   .groupBy("request_id", "game_name").agg(F.sum("n").alias("count")))
    top_cands = materialized(_top_by_request(cand_counts, top), "candidate-tops")
    status = (top_cands.groupBy("request_id")
              .agg(F.count(F.lit(1)).alias("listed"), F.min("count").alias("last"))
              .join(tau, "request_id", "right")
              .select("request_id",
                      F.coalesce((F.col("tau") == 0)
                                 | ((F.col("listed") >= top) & (F.col("last") > F.col("tau"))),
                                 F.lit(False)).alias("exact")))
    exact_ids = status.where(F.col("exact")).select("request_id")
    open_ids = status.where(~F.col("exact")).select("request_id")
    settled = top_cands.join(exact_ids, "request_id", "left_semi")
    rest_counts = (req_blocks.join(open_ids, "request_id", "left_semi")
                   .join(blocks_counts, ["level", "block"])
                   .groupBy("request_id", "game_name").agg(F.sum("n").alias("count")))
    return settled.unionByName(_top_by_request(rest_counts, top))
