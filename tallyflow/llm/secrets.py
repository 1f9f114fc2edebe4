"""Secrets in texts: known forms, and strings that pass tests of randomness.

Passwords in assignments, access keys and long hexadecimal runs are found by
their form. Any other long run of key characters is put to a battery of tests:
is every symbol of its encoding equally frequent (chi-squared), do high and low
symbols alternate as in random draws (runs), and does a symbol tell nothing of
the next one (serial correlation). Strings that fail are words, names or paths.
Failing is decided over all candidates together, so that only a fixed share of
the strings declared ordinary is random after all; strings shorter than the
mean, on which the tests can tell less, are given less of that share. The long
parts of paths and of names joined by hyphens or underscores are put to the
tests as well, so that words before a key do not hide it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.stages import stored
from tallyflow.tables import load_table

#: Known forms in the order of equal starts: pattern, its group to measure, and the characters it needs.
FORMS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 3, 12),
    "access": (r"AKIA[A-Z0-9]+", 2, 18),
    "hex": (r"[0-9a-f]{16,}", 2, 16),
}
#: Candidates for the tests of randomness.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: A hexadecimal number whose hyphens carry nothing.
UUID = r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
#: Parts of a candidate that are tested on their own: between slashes, where keys may hold - and _, and between all three.
PARTS = (r"[A-Za-z0-9+_-]{20,}", rf"(?<![A-Za-z0-9+]){UUID}(?![A-Za-z0-9+])|[A-Za-z0-9+]{{20,}}")
#: Symbols of each encoding, in order of their values.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base32-lower": "abcdefghijklmnopqrstuvwxyz234567",
    "base36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base36-lower": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Share of random strings among those declared ordinary.
FALSE_SHARE = 0.05
#: Steps of a factor of ten in which evidence is counted, and the most that is told apart.
STEPS, MOST_STEPS = 20, 600

SPANS = "array<struct<start:int,end:int,rank:int,kind:string,value:string>>"


def find_spans(text: Column, kind: str, rank: int, pattern: str, group: int = 2, least: int = 0, keep: bool = False) -> Column:
    """Matches of ``pattern``, leftmost and not overlapping, whose ``group`` has ``least`` characters.

    Group 2 is the whole match, 3 the first group inside. Each match is taken
    together with the text since the one before, so lengths add up to positions.
    """
    # Starting where the last match ended keeps the rest of the text from being tried again at each position.
    whole = rf"\G(?s)(.*?)({pattern})"
    parts = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(whole), F.lit(0)).alias("piece"),
        F.regexp_extract_all(text, F.lit(whole), F.lit(2)).alias("match"),
        F.regexp_extract_all(text, F.lit(whole), F.lit(group)).alias("value"),
    )
    nothing = F.array().cast(SPANS)
    found = F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), nothing.alias("spans")),
        lambda sofar, part: F.struct(
            (sofar["at"] + F.length(part["piece"])).alias("at"),
            F.when(F.length(part["value"]) < least, sofar["spans"]).otherwise(F.concat(sofar["spans"], F.array(F.struct(
                (sofar["at"] + F.length(part["piece"]) - F.length(part["match"])).alias("start"),
                (sofar["at"] + F.length(part["piece"])).alias("end"),
                F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                (part["match"] if keep else F.lit("")).alias("value"),
            )))).alias("spans"),
        ),
        lambda sofar: sofar["spans"],
    )
    return F.when(F.rlike(text, F.lit(pattern)), found).otherwise(nothing)


def _tail(z: Column) -> Column:
    """Chance that a normal variable lies beyond ``z`` standard deviations, on either side (7 digits)."""
    x = F.abs(z) / 2**0.5
    t = 1 / (1 + 0.3275911 * x)
    series = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return F.greatest(series * F.exp(-x * x), F.lit(1e-200))


def randomness(candidates: DataFrame) -> DataFrame:
    """``candidates`` with ``encoding`` and ``chance``, that of a random string to look as odd as ``value``."""
    value = F.when(F.col("value").rlike(f"^{UUID}$"), F.translate("value", "-", "")).otherwise(F.col("value"))
    bare = F.col("_bare")
    digits, upper, lower = (bare.rlike(symbols) for symbols in ("[0-9]", "[A-Z]", "[a-z]"))
    # The smallest encoding that has all classes of characters in the string. Letters of one case alone are
    # held against base64: against 26 letters, half of the long words would pass for random.
    encoding = (
        F.when(bare.rlike("^([0-9a-f]+|[0-9A-F]+)$") & digits & (upper | lower), "hex")
        .when(bare.rlike("[+/_-]"), "base64")
        .when(upper & lower, "base62")
        .when(upper & digits, F.when(bare.rlike("[0189]"), "base36").otherwise("base32"))
        .when(lower & digits, F.when(bare.rlike("[0189]"), "base36-lower").otherwise("base32-lower"))
        .otherwise("base64")
    )
    alphabet = F.element_at(F.create_map(*(F.lit(x) for item in ENCODINGS.items() for x in item)), F.col("encoding"))
    plain = F.when(F.col("encoding") == "hex", F.lower(bare)).otherwise(F.translate(bare, "-_", "+/"))
    symbols = F.transform(F.split("_plain", ""), lambda c: F.instr(F.col("_alphabet"), c).cast("double"))
    n, kinds = F.length("_plain").cast("double"), F.length("_alphabet").cast("double")
    squares = F.aggregate(
        F.split("_alphabet", ""), F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(F.col("_plain"), c)), F.lit(2.0)),
    )
    # Chi-squared, brought to a normal variable by its cube root.
    spread = 2 / (9 * (kinds - 1))
    uniform = (F.pow((squares * kinds / n - n) / (kinds - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread)
    pairs = F.zip_with(F.slice("_symbols", F.lit(1), F.size("_symbols") - 1), F.slice("_symbols", F.lit(2), F.size("_symbols") - 1),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    middle = (kinds + 1) / 2
    changes = F.size(F.filter("_pairs", lambda p: (p["a"] > middle) != (p["b"] > middle)))
    runs = (changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
    # Symbols of a random string have a known mean and variance, so their products have, too.
    products = F.aggregate("_pairs", F.lit(0.0), lambda total, p: total + (p["a"] - middle) * (p["b"] - middle))
    serial = products / (F.sqrt(n - 1) * (kinds * kinds - 1) / 12)
    # Three chances as one: twice the sum of their negative logarithms is chi-squared with six degrees.
    chances = [F.when(F.col("_uniform") > 0, F.col("_uniform_tail") / 2).otherwise(1 - F.col("_uniform_tail") / 2),
               F.col("_runs_tail"), F.col("_serial_tail")]
    tests = ("_uniform", "_runs", "_serial")
    return (
        candidates.withColumn("_bare", value).withColumn("encoding", encoding).withColumns({"_alphabet": alphabet, "_plain": plain})
        .withColumn("_symbols", symbols).withColumn("_pairs", pairs)
        .withColumns(dict(zip(tests, (uniform, runs, serial), strict=True)))
        .withColumns({f"{test}_tail": _tail(F.col(test)) for test in tests})
        .withColumn("_x", -sum(map(F.log, chances), F.lit(0.0)))
        .withColumn("chance", F.exp(-F.col("_x")) * (1 + F.col("_x") + F.col("_x") * F.col("_x") / 2))
        .drop("_bare", "_alphabet", "_plain", "_symbols", "_pairs", "_x", *tests, *(f"{test}_tail" for test in tests))
    )


def random_strings(candidates: DataFrame) -> DataFrame:
    """The rows of a table of candidates (``value``) that are not shown to be ordinary.

    A candidate is ordinary if its chance, divided by its length over the mean
    length or by 1 if it is longer, is so small that of all candidates as
    unlikely at most ``FALSE_SHARE`` can be random. The cut is found from counts of rounded
    chances over all candidates.
    """
    tested = stored(randomness(candidates), "tested-strings")
    count, mean = tested.agg(F.count(F.lit(1)), F.avg(F.length("value"))).first()
    weight = F.least(F.length("value") / F.lit(mean), F.lit(1.0))
    weighed = -F.log10(F.greatest(F.col("chance") / weight, F.lit(1e-300)))
    steps = F.greatest(F.lit(0), F.least(F.lit(MOST_STEPS), F.floor(weighed * STEPS))).cast("int")
    tested = tested.withColumn("_steps", steps)
    more = Window.orderBy(F.desc("_steps")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = tested.groupBy("_steps").agg(F.count(F.lit(1)).alias("n")).withColumn("n", F.sum("n").over(more))
    cut = found.where(F.pow(F.lit(10.0), -F.col("_steps") / STEPS) <= FALSE_SHARE * F.col("n") / F.lit(count)).agg(F.min("_steps")).first()[0]
    return tested.where(F.col("_steps") < (MOST_STEPS + 1 if cut is None else cut)).drop("_steps")


def _with_parts(span: Column) -> Column:
    """A candidate's span and those of its parts, each once."""
    parts = F.concat(*(find_spans(span["value"], "random", len(FORMS), part, keep=True) for part in PARTS))
    placed = F.transform(parts, lambda p: F.struct(
        (span["start"] + p["start"]).alias("start"), (span["start"] + p["end"]).alias("end"), p["rank"].alias("rank"),
        p["kind"].alias("kind"), p["value"].alias("value")))
    return F.array_distinct(F.concat(F.array(span), placed))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``known`` and ``spans``.

    Both are arrays of ``start``, ``end`` (characters, end exclusive), ``rank``
    and ``kind``, in order; ``known`` has the spans found by form, ``spans``
    adds those of kind ``random``, unless they lie within a known one or within
    another random one. Missing and empty texts have none. Repeated rows each
    get their own row.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    forms = [find_spans(body, kind, k, *form) for k, (kind, form) in enumerate(FORMS.items())]
    scanned = stored(
        docs.select(
            doc_id, F.monotonically_increasing_id().alias("_row"), F.array_sort(F.concat(*forms)).alias("known"),
            find_spans(body, "random", len(FORMS), CANDIDATE, keep=True).alias("_candidates"),
        ),
        "secret-candidates",
    )
    whole = scanned.where(F.size("_candidates") > 0).select("_row", "known", F.explode("_candidates").alias("_whole"))
    candidates = whole.select("_row", "known", F.explode(_with_parts(F.col("_whole"))).alias("_span")).where(
        ~F.exists("known", lambda k: (k["start"] <= F.col("_span.start")) & (k["end"] >= F.col("_span.end")))
    ).select("_row", "_span", F.col("_span.value").alias("value"))
    # Parts lie within their candidate, so one that ends no later than a span before it is inside that span.
    before = Window.partitionBy("_row").orderBy("_span.start", F.desc("_span.end")).rowsBetween(Window.unboundedPreceding, -1)
    outer = random_strings(candidates).withColumn("_reached", F.coalesce(F.max("_span.end").over(before), F.lit(0))).where(
        F.col("_span.end") > F.col("_reached"))
    found = outer.groupBy("_row").agg(F.collect_list(
        F.struct("_span.start", "_span.end", "_span.rank", "_span.kind", F.lit("").alias("value"))).alias("_random"))
    return scanned.join(found, "_row", "left").select(
        doc_id, "known", F.array_sort(F.concat("known", F.coalesce("_random", F.array().cast(SPANS)))).alias("spans")
    )


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end`` between commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, with counts by form."""
    found = find_secrets(load_table(spark, tables_dir, "documents"))
    counts = [_count("known", kind).alias(f"n_{kind}") for kind in FORMS]
    return found.select("doc_id", *counts, F.sha2(as_text(F.col("known")), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))
