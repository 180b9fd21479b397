"""Find credentials by pattern, and random strings by statistical tests.

Three patterns find assignments to telling names, access key ids and long
hexadecimal strings.  Beyond these, long strings in an encoding (hexadecimal,
base32, base64) are tested for randomness: a chi-squared test for equally
frequent characters, a runs test and a serial correlation test.  A string is
dismissed as ordinary if the tests reject randomness.  Longer strings give the
tests more power and there are many strings, so rejections are controlled
within each length class (Benjamini-Hochberg): at most ``FALSE_DISMISSALS`` of
the dismissed strings are expected to be random after all.

Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.spans import pattern_spans
from jobsift.session import materialize
from jobsift.sources.tables import read_table

ASSIGNMENT = (
    r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
LEAST_VALUE = 12
# Shorter runs of these characters would be dropped afterwards anyway.
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEXADECIMAL = "[0-9a-f]{16,}"

# Runs of all characters that encodings use, and their parts between slashes and
# between any signs: a path can end in a secret.
ENCODED = ["[A-Za-z0-9+/_-]{20,}", "[A-Za-z0-9+_-]{20,}", "[A-Za-z0-9]{20,}"]
FALSE_DISMISSALS = 0.05

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Alphabet, and what a string must look like to be taken for that encoding.
# The first that fits counts.
ENCODINGS = {
    "hexadecimal": (_DIGITS + "abcdef", r"^(?=.*\d)(?=.*[a-f])[0-9a-f]+$"),
    "upper-case hexadecimal": (_DIGITS + "ABCDEF", r"^(?=.*\d)(?=.*[A-F])[0-9A-F]+$"),
    "base32": (_UPPER + "234567", r"^(?=.*\d)(?=.*[A-Z])[A-Z2-7]+$"),
    "base64": (_UPPER + _LOWER + _DIGITS + "+/", r"^(?=.*\d)(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/]+$"),
    "url-safe base64": (_UPPER + _LOWER + _DIGITS + "-_", r"^(?=.*\d)(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_-]+$"),
}
# Chances are compared in steps of a twentieth of a power of ten.
_STEPS, _LAST_STEP = 20, 600


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal variable exceeds ``z`` (error below 1e-7)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.31938153 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-z * z / 2) / 2.5066282746310002 * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _with_chance(strings: DataFrame) -> DataFrame:
    """Add ``chance``: that a random string over ``alphabet`` does as badly as
    ``value`` in the worst of the three tests, times three."""
    times = lambda text, part: F.length(text) - F.length(F.replace(F.col(text), part, F.lit("")))
    k, n, ones = F.col("k"), F.col("n"), F.col("ones")
    strings = strings.withColumns({"k": F.length("alphabet").cast("double"), "n": F.length("value").cast("double")})
    symbols = F.split("alphabet", "")
    squares = F.aggregate(symbols, F.lit(0.0), lambda a, c: a + F.pow(times("value", c), F.lit(2)))
    halves = F.expr("concat(repeat('0', int(k / 2)), repeat('1', int(k - int(k / 2))))")
    codes = F.transform(F.split("value", ""), lambda c: F.instr(F.col("alphabet"), c).cast("double"))
    strings = strings.withColumns({"squares": squares, "halves": halves, "codes": codes})
    strings = strings.withColumns({
        "half": F.expr("translate(value, alphabet, halves)"),
        "mean": F.aggregate("codes", F.lit(0.0), lambda a, x: a + x) / n,
    })
    strings = strings.withColumns({
        "ones": times("half", F.lit("1")).cast("double"),
        "runs": 1 + (times("half", F.lit("01")) + times("half", F.lit("10"))) / 2,
        "codes": F.transform("codes", lambda x: x - F.col("mean")),
    })
    # Products of neighbours, and of each code with itself.
    zero = F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("with_next"), F.lit(0.0).alias("own"))
    sums = F.aggregate(
        "codes",
        zero,
        lambda a, x: F.struct(
            x.alias("last"), (a["with_next"] + x * a["last"]).alias("with_next"), (a["own"] + x * x).alias("own")
        ),
    )
    strings = strings.withColumns({"expected": 1 + 2 * ones * (n - ones) / n, "sums": sums})
    spread = F.sqrt(F.greatest((F.col("expected") - 1) * (F.col("expected") - 2) / (n - 1), F.lit(1e-9)))
    correlation = F.col("sums.with_next") / F.greatest("sums.own", F.lit(1e-9)) + 1 / n
    strings = strings.withColumns({
        "frequency": (F.col("squares") * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n),
        "order": F.greatest(F.abs(F.col("runs") - F.col("expected")) / spread, F.abs(correlation) * F.sqrt(n)),
    })
    worst = F.least(_upper_tail(F.col("frequency")), 2 * _upper_tail(F.col("order")))
    return strings.withColumn("chance", F.least(F.lit(1.0), 3 * worst))


def random_strings(strings: DataFrame) -> DataFrame:
    """Rows of ``strings`` whose ``value`` is in an encoding and looks random.

    Adds ``encoding`` and ``chance``.  Repeated rows count each time.
    """
    encoding, alphabet = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, (symbols, shape) in reversed(ENCODINGS.items()):
        fits = F.col("value").rlike(shape)
        encoding, alphabet = F.when(fits, name).otherwise(encoding), F.when(fits, symbols).otherwise(alphabet)
    encoded = strings.withColumns({"encoding": encoding, "alphabet": alphabet}).filter("encoding IS NOT NULL")
    tested = _with_chance(encoded).select(*strings.columns, "encoding", "chance")
    step = F.least(F.lit(_LAST_STEP), F.floor(-F.log10(F.greatest("chance", F.lit(1e-300))) * _STEPS))
    tested = tested.withColumns({"step": step.cast("int"), "class": F.floor(2 * F.log2(F.length("value"))).cast("int")})
    # Per length class, the least step at which enough strings are as unlikely.
    steps = tested.groupBy("class", "step").agg(F.count(F.lit(1)).alias("n"))
    of_class = Window.partitionBy("class")
    steps = steps.withColumns({
        "all": F.sum("n").over(of_class),
        "beyond": F.sum("n").over(of_class.orderBy(F.desc("step"))),
    })
    within = F.pow(F.lit(10.0), -F.col("step") / _STEPS) * F.col("all") <= FALSE_DISMISSALS * F.col("beyond")
    # At most a few dozen classes.
    limits = F.broadcast(steps.filter(within).groupBy("class").agg(F.min("step").alias("limit")))
    kept = tested.join(limits, "class", "left").filter(F.col("limit").isNull() | (F.col("step") < F.col("limit")))
    return kept.drop("class", "step", "limit")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``start, rank, end, kind`` in that order.

    ``kind`` is assign, access, hex or, for random strings that overlap none of
    these, random; ``rank`` is its place in this list.  Offsets count code
    points.  NULL and empty texts have no spans; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = {
        "assign": F.filter(pattern_spans(text, ASSIGNMENT, 2), lambda s: F.length(s["value"]) >= LEAST_VALUE),
        "access": pattern_spans(text, ACCESS_KEY),
        "hex": pattern_spans(text, HEXADECIMAL),
    }

    def ranked(spans: Column, kind: str, rank: int) -> Column:
        return F.transform(
            spans, lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"], F.lit(kind).alias("kind"))
        )

    base = F.concat(*[ranked(spans, kind, i) for i, (kind, spans) in enumerate(kinds.items())])
    strings = F.array_distinct(F.concat(*[pattern_spans(text, pattern) for pattern in ENCODED]))
    found = docs.select("doc_id", base.alias("spans"), strings.alias("strings"))
    apart = lambda s: ~F.exists("spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    found = found.withColumn("strings", F.filter("strings", apart))
    found = materialize(found.withColumn("row", F.monotonically_increasing_id()), "secret-spans")
    random = random_strings(found.select("row", F.explode("strings").alias("string")).select("row", "string.*"))
    span = F.struct("start", F.lit(len(kinds)).alias("rank"), "end", F.lit("random").alias("kind"))
    more = random.groupBy("row").agg(F.collect_list(span).alias("more"))
    size = lambda s: s["end"] - s["start"]
    inside = lambda s: F.exists("more", lambda o: (o["start"] <= s["start"]) & (s["end"] <= o["end"]) & (size(o) > size(s)))
    more = more.select("row", F.filter("more", lambda s: ~inside(s)).alias("more"))
    spans = F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.concat("spans", "more"))
    return found.join(more, "row", "left").select("doc_id", F.array_sort(spans).alias("spans"))


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and all spans as text."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = listed(F.filter("spans", lambda s: s["kind"] != "random"))
    return found.select(
        "doc_id",
        of("assign").alias("n_assign"),
        of("access").alias("n_access"),
        of("hex").alias("n_hex"),
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
