"""Past weekly reports as they were published, beside what is known today.

A delivery counts from the day on which it was known. What it changes in its
term's totals is dated to that day, so running sums give the totals of every past
report at once and no report is drawn up by itself.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.columns import as_date, ratio
from trendloom.streaming.interest import KEY


def _entry(version: str, day: str, **values) -> F.Column:
    return F.struct(F.lit(version).alias("version"), F.col(day).alias("day"), *[v.alias(n) for n, v in values.items()])


def restated_reports(
    raw: DataFrame, since: str | date = "2022-01-01", days: int = 10, min_rows: int = 52, min_avg: float = 10
) -> DataFrame:
    """Terms, regions and mean score of each week's report, as published and as restated.

    The published report on a week knows what was delivered less than ``days`` days
    after the week began (UTC); the restated one knows all deliveries. Neither looks
    at later weeks. Of the known deliveries of a term, region and week the latest
    counts. A term is reported once it has more than ``min_rows`` such rows with a
    mean score above ``min_avg``.
    """
    delivered = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    known = raw.withColumn("known", F.greatest("week", F.date_sub(delivered, days - 1)))
    latest = known.groupBy(*KEY, "known").agg(F.max(F.struct("loaded_at", "score", "rank")).alias("latest"))
    # Copies are gone, so a term has a few rows per region and week. All that follows up
    # to the sums by region is by term and needs no further shuffle.
    by_term = latest.select(*KEY, "known", "latest.score").where("term is not null").repartition("term")
    order = Window.partitionBy(*KEY).orderBy("known")
    scored, score = F.col("score").isNotNull().cast("int"), F.coalesce("score", F.lit(0))
    versions = by_term.select(
        *KEY,
        "known",
        "score",
        F.lead("known").over(order).isNull().alias("stands"),
        F.lag("known").over(order).isNull().cast("int").alias("new"),
        (scored - F.coalesce(F.lag(scored).over(order), F.lit(0))).alias("scored_change"),
        (score - F.coalesce(F.lag(score).over(order), F.lit(0))).alias("score_change"),
    )
    published = _entry("published", "known", rows=F.col("new"), scored=F.col("scored_change"), total=F.col("score_change"))
    restated = _entry("restated", "week", rows=F.lit(1), scored=scored, total=score)
    both = F.when(F.col("stands"), F.array(published, restated)).otherwise(F.array(published))
    entries = versions.select("term", "dma_name", "week", "score", F.inline(both))

    # Ordered by day alone, the frame ends with all entries of that day.
    so_far = Window.partitionBy("version", "term").orderBy("day")
    rows, scored, total = (F.sum(c).over(so_far) for c in ("rows", "scored", "total"))
    reported = F.coalesce((rows > min_rows) & (ratio(total, scored) > min_avg), F.lit(False))
    on_time = (F.col("day") == F.col("week")) & (F.col("week") >= as_date(since))
    shown = entries.withColumn("reported", reported).where(on_time)
    place = F.row_number().over(Window.partitionBy("version", "term", "week").orderBy("dma_name"))
    shown = shown.withColumn("first", place == 1)

    score = F.when(F.col("reported"), F.col("score"))
    by_region = shown.groupBy("week", "version", "dma_name").agg(
        F.count_if(F.col("reported") & F.col("first")).alias("terms"),
        F.max("reported").alias("reported"),
        F.sum(score).alias("total"),
        F.count(score).alias("scored"),
    )

    def of(version: str, name: str) -> F.Column:
        def own(column: str) -> F.Column:
            return F.when(F.col("version") == version, F.col(column))

        values = {
            "terms": F.coalesce(F.sum(own("terms")), F.lit(0)),
            "dmas": F.count_if(own("reported") & F.col("dma_name").isNotNull()),
            "avg_score": ratio(F.sum(own("total")), F.sum(own("scored"))),
        }
        return values[name].alias(f"{version}_{name}")

    return by_region.groupBy("week").agg(
        *[of(v, name) for name in ("terms", "dmas", "avg_score") for v in ("published", "restated")]
    )
