"""Secrets in texts: known key formats, and strings too random to be language.

Candidates for the second kind are long runs of encoding characters. Three tests compare each
with what its inferred encoding (hexadecimal, base 32 or base 64) would look like if it held
ordinary words or numbers: a chi-squared test of how evenly characters are used, a test of the
number of runs of one character class, and one of the correlation between neighbours. The first
two are nearly independent on ordinary strings, so their evidence is added up. Ordinary strings are
as little correlated as random ones, so the third only speaks against a candidate. The share of false
discoveries is then limited by Benjamini and Hochberg's rule within each class of length, as
short strings are seldom conclusive. All of it is done by DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.documents import read_documents
from strata.session import materialize

#: Known formats: name, pattern, group that must have a least length, that length.
FORMATS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 3, 12),
    ("access", r"(AKIA[A-Z0-9]+)", 2, 18),
    ("hex", r"([0-9a-f]{16,})", 2, 16),
]
CANDIDATE = r"([A-Za-z0-9+/_=-]{20,})"
HEX, BASE32, BASE64 = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
#: Chance that two characters are equal in numbers written as hexadecimal, and in words and identifiers.
_EQUAL = {16: 0.1, 64: 0.06}
#: Share of false discoveries that is accepted.
FALSE = 0.01
_STEPS = 200


def _spans(text: Column, kind: str, pattern: str, group: int = 2, least: int = 0) -> Column:
    """All leftmost matches of ``pattern`` with their places: start, end (exclusive) and the match itself."""
    every = F.lit(rf"(?s)(.*?)(?:{pattern}|\z)")
    part = lambda k: F.regexp_extract_all(text, every, F.lit(k))
    pieces = F.arrays_zip(part(1).alias("gap"), part(2).alias("hit"), part(group).alias("core"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,kind:string,hit:string>>")
                     .alias("found"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["hit"])
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), piece["hit"].alias("hit"))
        good = (F.length(piece["hit"]) > 0) & (F.length(piece["core"]) >= least)
        return F.struct(end.alias("at"), F.when(good, F.concat(done["found"], F.array(span))).otherwise(done["found"])
                        .alias("found"))

    none = F.array().cast("array<struct<start:int,end:int,kind:string,hit:string>>")
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda done: done["found"])).otherwise(none)


def _below(z: Column) -> Column:
    """Chance that a standard normal value is below ``z``."""
    return 1 / (1 + F.exp(F.greatest(F.least(-1.5976 * z - 0.070566 * z * z * z, F.lit(700.0)), F.lit(-700.0))))


def randomness(text: Column) -> Column:
    """P-value of a string that holds words or numbers looking as random as ``text`` does."""
    hexadecimal, base32 = text.rlike("^([0-9a-f]+|[0-9A-F]+)$"), text.rlike("^[A-Z2-7]+=*$")
    size = F.when(hexadecimal, 16).when(base32, 32).otherwise(64)
    alphabet = F.when(hexadecimal, HEX).when(base32, BASE32).otherwise(BASE64)
    body = F.when(hexadecimal, F.lower(text)).otherwise(F.translate(F.rtrim(text, F.lit("=")), "-_", "+/"))
    n = F.greatest(F.length(body).cast("double"), F.lit(2.0))
    letters = F.split(body, "")
    count = lambda c: (n - F.length(F.replace(body, c))).cast("double")
    equal = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda s, c: s + count(c) * (count(c) - 1))
    chance = F.when(size == 16, _EQUAL[16]).otherwise(_EQUAL[64])
    # The chi-squared statistic against even use is size / n * (equal + n) - n, so it grows with ``equal``.
    spread = F.sqrt(2 * chance * (1 - chance) / (n * n) + F.when(size == 16, 0.0).otherwise(0.025 ** 2))
    even = (chance - equal / (n * (n - 1))) / spread

    classes = F.translate(body, BASE64, "A" * 26 + "a" * 26 + "0" * 10 + "++")
    runs = F.length(F.regexp_replace(classes, r"(.)\1*", "x")).cast("double")
    # Identifiers join words by capitals, digits and signs, which the smaller alphabets lack.
    usual = F.when(size == 64, 0.265).otherwise(0.1)
    changes = ((runs - 1) / (n - 1) - usual) / F.when(
        size == 64, F.greatest(0.38 / F.sqrt(n), F.lit(0.055))).otherwise(0.3 / F.sqrt(n))

    values = F.transform(letters, lambda c: F.instr(alphabet, c).cast("double"))
    mean = F.aggregate(values, F.lit(0.0), lambda s, v: s + v) / n
    spread2 = F.aggregate(values, F.lit(0.0), lambda s, v: s + (v - mean) * (v - mean))
    product = F.aggregate(F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values)),
                                     lambda a, b: (a - mean) * (b - mean)), F.lit(0.0), lambda s, v: s + v)
    related = F.abs(product / F.greatest(spread2, F.lit(1e-9)))
    against = F.greatest((related - 0.15) * F.sqrt(n) / 0.6 - 2, F.lit(0.0))
    return _below(against - (even + changes) / 2 ** 0.5)


def _cuts(found: DataFrame) -> dict[int, float]:
    """The largest accepted p-value for each class of length, from counts in fixed steps of its logarithm.

    Each step counts with its upper edge, which can only make the rule stricter.
    """
    counts = (found.select(F.explode("candidates").alias("c"))
              .groupBy(F.col("c.length").alias("length"), F.floor(F.greatest(F.log10("c.p") * 10, F.lit(-_STEPS)))
                       .alias("step")).count().orderBy("length", "step").collect())
    total: dict[int, int] = {}
    for row in counts:
        total[row["length"]] = total.get(row["length"], 0) + row["count"]
    cuts, seen = {}, {}
    for row in counts:
        seen[row["length"]] = seen.get(row["length"], 0) + row["count"]
        edge = 10 ** ((row["step"] + 1) / 10)
        if edge <= FALSE * seen[row["length"]] / total[row["length"]]:
            cuts[row["length"]] = edge
    return cuts


def find_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find secrets in every text: ``key`` and ``spans`` (start, end, kind), one row per input row.

    Kinds are those of FORMATS and ``random``; random strings that overlap a known format are left
    to it. Places count code points. Null and empty texts have no spans; repeated rows have equal
    ones. Other columns are not read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(*(_spans(F.col("body"), *f) for f in FORMATS))
    drafts = documents.select(F.col(key).alias("key"), body.alias("body")).select(
        "key", known.alias("known"), _spans(F.col("body"), "random", CANDIDATE).alias("drafts"))
    free = F.filter("drafts", lambda d: ~F.exists("known", lambda k: (k["start"] < d["end"]) & (d["start"] < k["end"])))
    length = lambda d: F.floor(F.log2((d["end"] - d["start"]).cast("double"))).cast("int")
    found = materialize(drafts.select(
        "key", F.transform("known", lambda k: k.dropFields("hit")).alias("known"),
        F.transform(free, lambda d: F.struct(d["start"], d["end"], d["kind"], length(d).alias("length"),
                                             randomness(d["hit"]).alias("p"))).alias("candidates")))
    limits = _cuts(found)
    accepted = lambda c: F.coalesce(*(F.when(c["length"] == size, c["p"] <= most) for size, most in limits.items()),
                                    F.lit(False))
    random = F.transform(F.filter("candidates", accepted), lambda c: c.dropFields("length", "p"))
    order = {name: i for i, name in enumerate([f[0] for f in FORMATS] + ["random"])}
    rank = lambda s: F.element_at(F.create_map(*(F.lit(x) for pair in order.items() for x in pair)), s["kind"])
    ranked = F.transform(F.concat("known", random), lambda s: F.struct(
        s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select(F.col("key").alias(key), F.transform(F.array_sort(ranked), lambda s: s.dropFields("rank"))
                        .alias("spans"))


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of the whole ``documents`` table: counts by known format, their digest, and all spans."""
    found = find_secrets(read_documents(spark, sf_dir))
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *(count(f[0]).alias(f"n_{f[0]}") for f in FORMATS),
                        F.sha2(joined(known), 256).alias("base_sha256"), joined("spans").alias("spans"))
