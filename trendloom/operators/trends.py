"""Recent growth: rolling baselines and trending term-region series.

The recent window is a filter on ``week`` applied before the window function,
so it prunes week partitions of a stored panel and bounds each window
partition to the rows of one series in the last few weeks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.columns import days_before, ladder, ratio
from trendloom.functions.joins import join_lookup

# Growth category of a growth rate (strict comparisons, tested in order).
GROWTH_CATEGORIES = [(0.5, "RAPID_GROWTH"), (0.2, "MODERATE_GROWTH"), (0, "SLOW_GROWTH")]
GROWTH_DEFAULT = "DECLINING"

# Copies of one row that are generated together.
COPIES_PER_CHUNK = 10_000

TREND_COLUMNS = [
    "term",
    "dma_name",
    "latest_week",
    "latest_score",
    "previous_avg_score",
    "growth_rate",
    "growth_category",
]


def _series_order() -> Window:
    return Window.partitionBy("term", "dma_name").orderBy(
        F.col("week").asc(), F.col("score").asc_nulls_first()
    )


def rolling_baseline(panel: DataFrame, as_of: str | date, days: int = 56, rows: int = 4) -> DataFrame:
    """Rows since ``as_of - days`` with ``prev_avg_score`` over the ``rows`` rows before.

    Within each (term, region), rows are ordered by week, then score with
    nulls first; the baseline is the mean of the non-null scores of the
    ``rows`` rows before, null on a series' first row. Copies of one
    (term, region, week, score) are interchangeable in that order, so the
    rows are generated from the collapsed runs of ``run_baselines``: the first
    ``rows`` copies of a run have baselines of their own, and every later copy
    sees only copies of its run. Those are generated in chunks of
    ``COPIES_PER_CHUNK`` that are spread over the tasks, however many copies
    one run has.
    """
    key = ["term", "dma_name", "week", "score"]
    runs = run_baselines(panel, as_of, days, rows)
    first = F.slice("heads", 1, F.least(F.col("c"), F.lit(rows)).cast("int"))
    heads = runs.select(*key, F.explode(first).alias("prev_avg_score"))
    later = F.col("c") - rows
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((later - 1) / COPIES_PER_CHUNK))
    tasks = int(panel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = (
        runs.where(later > 0)
        .select(*key, "bulk", later.alias("later"), F.explode(chunks).alias("chunk"))
        .repartition(tasks, *key, "chunk")
    )
    size = F.least(F.col("later") - F.col("chunk") * COPIES_PER_CHUNK, F.lit(COPIES_PER_CHUNK)).cast("int")
    copies = spread.select(*key, F.explode(F.array_repeat("bulk", size)).alias("prev_avg_score"))
    return heads.unionByName(copies)


def growth_category(rate) -> "F.Column":
    return ladder(rate, GROWTH_CATEGORIES, GROWTH_DEFAULT)


def _keep_growing(df: DataFrame, min_previous: float, min_latest: float, min_growth: float) -> DataFrame:
    kept = df.where(
        (F.col("previous_avg_score") > min_previous)
        & (F.col("latest_score") > min_latest)
        & (F.col("growth_rate") > min_growth)
    )
    return kept.withColumn("growth_category", growth_category(F.col("growth_rate"))).select(
        *TREND_COLUMNS
    )


def _mean_of(arr: str) -> str:
    """SQL for the mean of the non-null elements of an array expression; null if none."""
    kept = f"filter({arr}, x -> x IS NOT NULL)"
    return f"try_divide(aggregate({kept}, CAST(0 AS DOUBLE), (acc, x) -> acc + x), size({kept}))"


def run_baselines(panel: DataFrame, as_of: str | date, days: int = 56, rows: int = 4) -> DataFrame:
    """Baselines of the recent rows with exact copies collapsed into counts.

    Copies of one (term, region, week, score) are interchangeable in the
    series order, so they are first reduced to one row with its count ``c``
    by a partial-then-final aggregate. The window then runs over distinct
    (week, score) values, whose number per series is bounded by the weeks in
    the window, however many copies a value has. For each run, ``heads``
    holds the baselines of its first ``rows`` copies (built from the last
    ``rows`` rows of the runs before it) and ``bulk`` the baseline of any
    later copy, which sees only copies of the run itself.
    """
    recent = panel.where(F.col("week") >= days_before(as_of, days))
    runs = recent.groupBy("term", "dma_name", "week", "score").agg(F.count(F.lit(1)).alias("c"))
    before = F.collect_list(F.struct("score", "c")).over(_series_order().rowsBetween(-rows, -1))
    runs = with_copy_baselines(runs.withColumn("before", before), rows)
    return runs.select("term", "dma_name", "week", "score", "c", "heads", "bulk")


def with_copy_baselines(runs: DataFrame, rows: int = 4) -> DataFrame:
    """Add ``heads`` and ``bulk`` to runs that hold the runs ``before`` them, oldest first."""
    tail = f"flatten(transform(before, x -> array_repeat(x.score, CAST(least(x.c, {rows}) AS INT))))"
    runs = runs.withColumn("tail", F.expr(f"slice({tail}, greatest(size({tail}) - {rows - 1}, 1), {rows})"))
    heads = []
    for j in range(rows):
        keep = rows - j
        window = f"concat(slice(tail, greatest(size(tail) - {keep - 1}, 1), {keep}), array_repeat(score, {j}))"
        heads.append(F.when(F.col("c") > j, F.expr(_mean_of(window))))
    bulk = F.when(F.col("c") > rows, F.col("score").cast("double"))
    return runs.withColumns({"heads": F.array(*heads), "bulk": bulk}).drop("tail")


def best_baseline(rows: int = 4) -> Column:
    """The greatest baseline among the copies of a run."""
    return F.greatest(*[F.col("heads")[j] for j in range(rows)], F.col("bulk"))


def trending_terms(
    panel: DataFrame,
    as_of: str | date,
    days: int = 56,
    min_previous: float = 10,
    min_latest: float = 20,
    min_growth: float = 0.2,
) -> DataFrame:
    """Series whose recent peak beats their recent baseline by more than ``min_growth``.

    ``latest_week``, ``latest_score`` and ``previous_avg_score`` are independent
    maxima over the recent rows, so a past spike counts as growth.
    """
    runs = run_baselines(panel, as_of, days)
    per_pair = runs.groupBy("term", "dma_name").agg(
        F.max("week").alias("latest_week"),
        F.max("score").alias("latest_score"),
        F.max(best_baseline()).alias("previous_avg_score"),
    )
    rated = per_pair.withColumn(
        "growth_rate",
        ratio(F.col("latest_score") - F.col("previous_avg_score"), F.col("previous_avg_score")),
    )
    return _keep_growing(rated, min_previous, min_latest, min_growth).orderBy(
        F.col("growth_rate").desc(), "term", "dma_name"
    )


def trending_terms_last(
    panel: DataFrame,
    as_of: str | date,
    days: int = 56,
    min_previous: float = 10,
    min_latest: float = 20,
    min_growth: float = 0.2,
) -> DataFrame:
    """Growth of each series' last row over that row's own baseline.

    The last row is the last copy of the last (week, score) run, picked with
    ``max_by``, a plain aggregate that combines map-side; its baseline is the
    run's bulk baseline when the run has more copies than the frame.
    """
    runs = run_baselines(panel, as_of, days)
    last_copy = F.coalesce(F.col("bulk"), F.element_at("heads", F.least(F.col("c"), F.lit(4)).cast("int")))
    runs = runs.withColumn("prev_avg_score", F.when(F.col("c") > 4, F.col("bulk")).otherwise(last_copy))
    per_pair = runs.groupBy("term", "dma_name").agg(
        F.max_by(F.struct("week", "score", "prev_avg_score"), F.struct("week", "score")).alias("last")
    )
    rated = per_pair.select(
        "term",
        "dma_name",
        F.col("last.week").alias("latest_week"),
        F.col("last.score").alias("latest_score"),
        F.col("last.prev_avg_score").alias("previous_avg_score"),
    ).withColumn(
        "growth_rate",
        ratio(F.col("latest_score") - F.col("previous_avg_score"), F.col("previous_avg_score")),
    )
    return _keep_growing(rated, min_previous, min_latest, min_growth)


def _baselines_by_reach(runs: DataFrame, rows: int) -> DataFrame:
    """Add to each run the weeks of the ``rows`` runs before it, and its greatest baseline over the nearest of them.

    ``week_i`` is the week of the i-th run before, ``best_i`` the greatest baseline
    among the run's copies when only the i nearest runs count. It equals
    ``best_baseline`` but needs no arrays: of the ``room`` rows before a copy that
    are not copies of its own run, each run gives those that nearer ones leave.
    """
    order = _series_order()
    for i in range(1, rows + 1):
        runs = runs.withColumns({f"{name}_{i}": F.lag(source, i).over(order) for name, source in (("week", "week"), ("score", "score"), ("c", "c"))})
    reached = F.lit(0).cast("long")
    for i in range(1, rows + 1):
        reached = reached + F.coalesce(F.col(f"c_{i}"), F.lit(0))
        runs = runs.withColumn(f"reached_{i}", reached)
    own, scored = F.coalesce("score", F.lit(0)), F.col("score").isNotNull().cast("int")
    best = {}
    for reach in range(rows + 1):
        means = [F.when(F.col("c") > rows, F.col("score").cast("double"))]
        for copies in range(rows):
            room, total, count, taken = rows - copies, own * copies, scored * copies, F.lit(0)
            for i in range(1, min(reach, room) + 1):
                upto = F.least(F.col(f"reached_{i}"), F.lit(room))
                total = total + F.coalesce(F.col(f"score_{i}"), F.lit(0)) * (upto - taken)
                count = count + F.col(f"score_{i}").isNotNull().cast("int") * (upto - taken)
                taken = upto
            means.append(F.when(F.col("c") > copies, ratio(total.cast("double"), count)))
        best[f"best_{reach}"] = F.greatest(*means)
    weeks = [f"week_{i}" for i in range(1, rows + 1)]
    return runs.select("term", "dma_name", "week", "score", "c", *weeks, *[column.alias(name) for name, column in best.items()])


def trend_alert_history(
    panel: DataFrame,
    days: int = 56,
    judged_days: int = 28,
    rows: int = 4,
    min_previous: float = 10,
    min_latest: float = 20,
    min_growth: float = 0.2,
) -> DataFrame:
    """``trending_terms`` for every past week, and how often the growth it flagged lasted.

    One row per week with alerts: ``alerts``; ``judged``, those whose series has
    a score in the ``judged_days`` after; ``lasted``, those whose mean score
    there stays above the baseline they beat; and ``lasting_share``.

    All weeks are replayed in one pass. A row counts for the weeks up to
    ``days`` after it and judges the alerts of up to ``judged_days`` before it.
    Rows before the window of a week are left out of the baselines of that week.
    Everything about a series follows from one shuffle by series, and copies of
    a row are counted, not repeated. Weeks are seven days apart.
    """
    runs = panel.groupBy("term", "dma_name", "week", "score").agg(F.count(F.lit(1)).alias("c"))
    runs = _baselines_by_reach(runs, rows)
    steps = F.sequence(F.lit(-(judged_days // 7)), F.lit(days // 7))
    seen = runs.withColumn("step", F.explode(steps)).withColumn("as_of", F.date_add("week", F.col("step") * 7))
    # The runs before a row are in order, so those inside the window of the week are the nearest ones.
    since, previous = F.date_sub("as_of", days), F.col("best_0")
    for reach in range(1, rows + 1):
        previous = F.when(F.col(f"week_{reach}") >= since, F.col(f"best_{reach}")).otherwise(previous)
    now, later = F.col("step") >= 0, (F.col("step") < 0) & F.col("score").isNotNull()
    per_pair = seen.groupBy("term", "dma_name", "as_of").agg(
        F.max(F.when(now, F.col("score"))).alias("latest_score"),
        F.max(F.when(now, previous)).alias("previous"),
        F.sum(F.when(later, F.col("score") * F.col("c"))).alias("later_sum"),
        F.sum(F.when(later, F.col("c"))).alias("later_rows"),
    )
    growth = ratio(F.col("latest_score") - F.col("previous"), F.col("previous"))
    alerts = per_pair.where((F.col("previous") > min_previous) & (F.col("latest_score") > min_latest) & (growth > min_growth))
    weeks = panel.select(F.col("week").alias("as_of")).distinct()
    counted = join_lookup(alerts, weeks, "as_of", "left_semi").groupBy("as_of").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count("later_rows").alias("judged"),
        F.count_if(F.col("later_sum") / F.col("later_rows") > F.col("previous")).alias("lasted"),
    )
    return counted.withColumn("lasting_share", ratio(F.col("lasted"), F.col("judged")))
