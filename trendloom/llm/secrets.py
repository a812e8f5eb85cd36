"""Find credentials in texts.

Three patterns find credentials by their form: an assignment to a telling name,
an access key with a fixed prefix, and a long run of hexadecimal digits. A
battery of randomness tests then adds strings that no pattern names. For every
long token the encoding is inferred (hexadecimal, base32 or base64), and the
token must look like a random string of that encoding in three tests: a
chi-squared test of how evenly it uses the alphabet, a runs test of how often
letters, capitals and digits alternate, and a test of serial correlation.

Short ordinary words can pass such tests by chance, so each token also gets the
chance that an ordinary word of its length would alternate that often. That
bound falls exponentially with length. Over all tokens of all texts it is
compared with the Benjamini-Hochberg line, which keeps the expected share of
ordinary words among the added findings below ``false_discoveries``.

Defined results for odd rows: null and empty texts have no findings; repeated
rows are searched each for themselves; digits alone are a number and never
count as random. Offsets are code points, with an exclusive end.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.llm.tables import UPPER, saved, walked

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
LONG_TOKEN = r"[A-Za-z0-9+/_-]{20,}"
#: Kinds in the order in which findings at the same place are listed.
KINDS = ("assign", "access", "hex", "random")

#: A shorter value is no credential.
SHORTEST_VALUE = 6
#: Standard deviations from the random expectation at which a test fails.
TEST_LIMIT = 3.3
#: How often an ordinary word changes between small letters, capitals and digits, per character.
ORDINARY_CHANGES = 0.1
#: Surprise is counted in tenths of a power of ten; beyond this many powers all tokens count alike.
MOST_SURPRISE = 300


def _matches(text: Column, pattern: str) -> Column:
    """Non-overlapping matches from the left, as structs of start, end and match.

    The text between two matches comes from splitting at the pattern; adding up
    the lengths gives the offsets.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(found.alias("match"), F.split(text, pattern, -1).alias("gap"))
    spans = "array<struct<start:int,end:int,match:string>>"

    def step(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.char_length(part["gap"])
        end = start + F.char_length(part["match"])
        return end, F.array(F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match")))

    located = walked(F.filter(parts, lambda part: part["match"].isNotNull()), spans, step)
    return F.when(text.rlike(pattern), located).otherwise(F.array().cast(spans))


def _labelled(spans: Column, kind: str) -> Column:
    return F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end"))
    )


def _apart(found: DataFrame) -> DataFrame:
    """The long tokens (row, start, end, token) that overlap none of their text's base findings."""
    base = F.transform("base", lambda b: F.struct(b["start"].alias("start"), b["end"].alias("end"), F.lit(None).cast("string").alias("match")))
    spans = found.where(F.size("tokens") > 0).select("row", F.inline(F.concat(base, "tokens")).alias("start", "end", "token"))
    earlier, later = (Window.partitionBy("row").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow) for order in (F.asc("start"), F.desc("start")))
    of_base = lambda place: F.when(F.col("token").isNull(), F.col(place))
    reached = F.max(of_base("end")).over(earlier)
    following = F.min(of_base("start")).over(later)
    placed = spans.withColumns({"reached": F.coalesce(reached, F.lit(0)), "following": F.coalesce(following, F.col("end"))})
    return placed.where("token is not null and reached <= start and following >= end").select("row", "start", "end", "token")


def _with_tests(tokens: DataFrame) -> DataFrame:
    """Add ``random``, whether a token passes every test, and ``surprise``, minus the log10 of its chance."""
    token, n = F.col("token"), F.col("n")
    hexadecimal, base32 = token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), token.rlike("^[A-Z2-7]+$")
    small = UPPER.lower()
    classes = F.translate(token, UPPER + small + "0123456789+/_-", "A" * 26 + "a" * 26 + "0" * 10 + "+" * 4)
    per_symbol = F.transform(
        F.array_distinct("symbols"), lambda c: F.pow(F.size(F.filter(F.col("symbols"), lambda x: x == c)).cast("double"), 2.0)
    )
    add = lambda total, x: total + x
    chi = F.col("alphabet") / n * F.aggregate(per_symbol, F.lit(0.0), add) - n
    # Expected share of neighbours in different classes, for random strings of each encoding.
    change = F.when(hexadecimal, 2 * 10 * 6 / 16**2).when(base32, 2 * 26 * 6 / 32**2).otherwise(1 - (26**2 * 2 + 10**2 + 2**2) / 64**2)
    measured = (
        tokens.withColumn("n", F.char_length("token"))
        .withColumns(
            {
                "symbols": F.split("token", ""),
                "alphabet": F.when(hexadecimal, 16).when(base32, 32).otherwise(64),
                "expected": change,
                "changes": F.regexp_count(classes, F.lit(r"(.)\1*")) - 1,
            }
        )
        .withColumn("codes", F.transform("symbols", lambda c: F.ascii(c).cast("double")))
        .withColumn("mean", F.aggregate("codes", F.lit(0.0), add) / n)
        .withColumn("offsets", F.transform("codes", lambda x: x - F.col("mean")))
    )
    products = F.zip_with("offsets", F.slice("offsets", F.lit(2), n), lambda x, y: F.coalesce(x * y, F.lit(0.0)))
    squares = F.aggregate(F.transform("offsets", lambda x: x * x), F.lit(0.0), add)
    steps = n - 1
    rate = F.col("changes") / steps
    uniform = (chi - (F.col("alphabet") - 1)) / F.sqrt(2.0 * (F.col("alphabet") - 1))
    runs = (F.col("changes") - steps * F.col("expected")) / F.sqrt(steps * F.col("expected") * (1 - F.col("expected")))
    serial = F.aggregate(products, F.lit(0.0), add) / F.greatest(squares, F.lit(1e-9)) * F.sqrt(n)
    q = ORDINARY_CHANGES
    distance = F.when(rate >= 1, -math.log(q)).otherwise(rate * F.ln(rate / q) + (1 - rate) * F.ln((1 - rate) / (1 - q)))
    surprise = F.when(rate > q, steps * distance / math.log(10)).otherwise(0.0)
    return measured.select(
        "row",
        "start",
        "end",
        (~token.rlike("^[0-9]+$") & (uniform < TEST_LIMIT) & (F.abs(runs) < TEST_LIMIT) & (F.abs(serial) < TEST_LIMIT)).alias("random"),
        F.floor(F.least(surprise, F.lit(float(MOST_SURPRISE))) * 10).alias("surprise"),
    )


def _least_surprise(tests: DataFrame, false_discoveries: float) -> float:
    """The Benjamini-Hochberg cut over all tokens: the least surprise that still counts."""
    passing = F.sum(F.col("random").cast("long"))
    steps = tests.groupBy("surprise").agg(F.count(F.lit(1)).alias("tokens"), passing.alias("passing"))
    above = Window.partitionBy().orderBy(F.col("surprise").desc())
    ranked = steps.select(
        "surprise", F.sum("passing").over(above).alias("rank"), F.sum("tokens").over(Window.partitionBy()).alias("tokens")
    )
    enough = F.pow(10.0, -F.col("surprise") / 10) <= false_discoveries * F.col("rank") / F.col("tokens")
    return ranked.where(enough).agg(F.min("surprise")).first()[0]


def find_secrets(docs: DataFrame, false_discoveries: float = 0.01) -> DataFrame:
    """One row per document: doc_id, ``base`` and ``added`` spans.

    Both are arrays of (start, kind, end), sorted; kind is an index into KINDS.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    long_value = lambda span: F.char_length(F.regexp_extract(span["match"], ASSIGNMENT, 1)) >= SHORTEST_VALUE
    found = saved(
        docs.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.array_sort(
                F.concat(
                    _labelled(F.filter(_matches(text, ASSIGNMENT), long_value), "assign"),
                    _labelled(_matches(text, ACCESS_KEY), "access"),
                    _labelled(_matches(text, HEX_RUN), "hex"),
                )
            ).alias("base"),
            _matches(text, LONG_TOKEN).alias("tokens"),
        ),
        "secret-candidates",
    )
    tests = saved(_with_tests(_apart(found)), "secret-tests")
    cut = _least_surprise(tests, false_discoveries)
    added = tests.where(F.col("random") & (F.col("surprise") >= F.lit(cut))).withColumn("kind", F.lit(KINDS.index("random")))
    by_row = added.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("added"))
    nothing = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return found.join(by_row, "row", "left").select("doc_id", "base", F.coalesce("added", nothing).alias("added"))


def span_list(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
