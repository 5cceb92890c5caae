"""Secrets in texts: fixed rules, and character Markov models that tell random strings from ordinary identifiers."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: What each rule looks for, its fewest characters, and the group that they are counted in.
RULES = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""", 6, 1),
    "access": (r"AKIA[A-Z0-9]+", 20, 0),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 24, 0),
}
#: Kinds in the order in which spans with the same start are listed; ``random`` is what the models find.
KINDS = [*RULES, "random"]
#: Strings that the models judge: runs of identifier and base64 characters, with padding.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}"
#: Characters that candidates are made of.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
#: Log-likelihood ratio from which a string counts as random. Ordinary strings are taken to be e^6 times as common.
THRESHOLD = 6.0
#: Words that ordinary identifiers are made of; letters within a digest are none.
WORD = r"(?<![A-Za-z0-9])[A-Za-z]{2,}+(?![0-9])"
#: Documents whose words the ordinary identifiers are made of, and random strings of each form.
SAMPLE_DOCUMENTS, RANDOM_STRINGS = 500, 2000


def labelled_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Examples to train on: ``string`` and ``random`` (boolean).

    Random strings are digests in the usual notations. Ordinary ones are three
    successive words of up to ``SAMPLE_DOCUMENTS`` documents (the first by the hash of their ids),
    joined as in variable names, paths and file names, and plain numbers.
    """
    spark = docs.sparkSession
    digest = F.sha2(F.col("id").cast("string").cast("binary"), 256)
    packed = F.base64(F.unhex(digest))
    letters = F.regexp_replace(packed, "[+/=]", "")
    forms = F.array(F.substring(digest, 1, 32), F.upper(F.substring(digest, 1, 32)), packed, F.translate(packed, "+/=", "-_"),
                    letters, F.upper(letters))
    noise = spark.range(RANDOM_STRINGS).select(F.explode(forms).alias("string"), F.lit(True).alias("random"))
    numbers = spark.range(RANDOM_STRINGS).select(
        F.lpad(F.pmod(F.xxhash64("id"), F.lit(10**16)).cast("string"), 16, "7").alias("string"), F.lit(False).alias("random"))

    chosen = docs.select(F.col(id_column).alias("id")).dropna().orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen.distinct()), "id", "left_semi")
    words = texts.select(F.regexp_extract_all("text", F.lit(WORD), 0).alias("words")).where(F.size("words") >= 3)
    threes = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - 2, F.lit(3)),
                                                lambda k: F.slice("words", k, 3))).alias("w"))
    joined = F.array(F.array_join("w", "_"), F.array_join("w", "-"), F.array_join("w", "/"), F.array_join(F.transform("w", F.initcap), ""),
                     F.lower(F.array_join("w", "")), F.upper(F.array_join("w", "_")))
    names = threes.select(F.element_at(joined, F.pmod(F.xxhash64("w"), F.lit(6)).cast("int") + 1).alias("string"), F.lit(False).alias("random"))
    return noise.unionByName(numbers).unionByName(names)


def _characters(string: Column) -> Column:
    return F.filter(F.split(string, ""), lambda c: c != "")


def fit_markov(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character after each other one, by first-order Markov models of either class.

    ``labelled`` has ``string`` and ``random``. The ratio of character ``c``
    after ``b`` stands at ``128 * b + c``, by their ASCII codes; ``b`` is 0 at
    the start of a string. What reaches the driver are the counts of pairs of
    characters of ``ALPHABET``; other characters and nulls are left out.
    """
    chars = labelled.dropna(subset=["string", "random"]).select("random", _characters(F.col("string")).alias("c"))
    pairs = chars.select("random", F.explode(F.arrays_zip(F.concat(F.array(F.lit("")), "c").alias("before"), F.col("c").alias("after"))).alias("p"))
    known = pairs.select("random", "p.before", "p.after").where(F.col("after").isin(*ALPHABET) & F.col("before").isin("", *ALPHABET))
    counts = {(r.random, r.before, r.after): r["n"] for r in known.groupBy("random", "before", "after").agg(F.count("*").alias("n")).collect()}
    ratios = [0.0] * 128 * 128
    for before in ["", *ALPHABET]:
        seen = {kind: sum(counts.get((kind, before, c), 0) for c in ALPHABET) for kind in (True, False)}
        for after in ALPHABET:
            chance = {kind: (counts.get((kind, before, after), 0) + 0.5) / (seen[kind] + 0.5 * len(ALPHABET)) for kind in seen}
            ratios[128 * (ord(before) if before else 0) + ord(after)] = log(chance[True] / chance[False])
    return ratios


def randomness(string: Column, ratios: list[float]) -> Column:
    """How much likelier ``string`` is as a random one than as an ordinary one, as a logarithm."""
    table = F.split(F.lit(",".join(f"{r:.3f}" for r in ratios)), ",").cast("array<double>")
    start = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("before"))
    step = lambda seen, c: F.struct((seen.total + F.get(table, seen.before * 128 + c)).alias("total"), c.alias("before"))
    return F.aggregate(F.transform(_characters(string), F.ascii), start, step, lambda seen: seen.total)


def find_secrets(docs: DataFrame, ratios: list[float], text_column: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``secrets``: all spans in each whole text that a rule or the models take for a secret.

    A span has ``start`` and ``end`` in code points (end exclusive) and
    ``kind``, one of ``KINDS``; spans are in the order of start and kind. A
    string can be there under several kinds. A null or empty text has an empty list. ``carry`` names
    the columns to return beside it (default: all but an old ``secrets``).
    Repeated rows stay apart. Only the places of matches are shuffled.
    """
    names = [c for c in (docs.columns if carry is None else carry) if c != "secrets"]
    source = docs.select(F.struct(*[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(names)]).alias("row"), F.col(f"`{text_column}`").alias("text"))
    patterns = {kind: rule[0] for kind, rule in RULES.items()} | {"random": CANDIDATE}
    found = source.select("row", "text", *[F.regexp_extract_all("text", F.lit(p), 0).alias(kind) for kind, p in patterns.items()])

    def places(number: int, kind: str) -> Column:
        """Each match with the text skipped before it, both as lengths, and whether it counts."""
        skipped = F.split("text", patterns[kind], -1)
        if kind == "random":
            counts = F.transform(kind, lambda s: randomness(s, ratios) >= THRESHOLD)
        else:
            _, least, group = RULES[kind]
            counts = F.transform(F.regexp_extract_all("text", F.lit(patterns[kind]), group), lambda s: F.length(s) >= least)
        zipped = F.arrays_zip(F.slice(skipped, 1, F.size(kind)).alias("skipped"), F.col(kind).alias("match"), counts.alias("counts"))
        steps = F.transform(zipped, lambda z, k: F.struct(
            F.lit(number).alias("kind"), k.alias("k"), F.length(z.skipped).alias("skipped"), F.length(z.match).alias("length"),
            z.counts.alias("counts")))
        return F.when(F.size(kind) > 0, steps).otherwise(F.array().cast("array<struct<kind:int,k:int,skipped:int,length:int,counts:boolean>>"))

    steps = found.select(F.monotonically_increasing_id().alias("id"), "row", F.concat(*[places(n, kind) for n, kind in enumerate(KINDS)]).alias("steps"))
    rows = steps.select("id", "row", F.explode_outer("steps").alias("s"))
    # The columns carried along go with one match of each text only.
    rows = rows.select("id", F.when(F.row_number().over(Window.partitionBy("id").orderBy("s")) == 1, F.col("row")).alias("row"), "s")
    so_far = Window.partitionBy("id", "s.kind").orderBy("s.k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = rows.withColumn("end", F.sum(F.col("s.skipped") + F.col("s.length")).over(so_far).cast("int"))
    span = F.when(F.col("s.counts"), F.struct((F.col("end") - F.col("s.length")).alias("start"), F.col("s.kind").alias("kind"), "end"))
    whole = ends.groupBy("id").agg(F.first("row", ignorenulls=True).alias("row"), F.sort_array(F.collect_list(span)).alias("spans"))
    kinds = F.array(*map(F.lit, KINDS))
    named = F.transform("spans", lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), F.get(kinds, s.kind).alias("kind")))
    return whole.select(*[F.col(f"row.c{k}").alias(c) for k, c in enumerate(names)], named.alias("secrets"))
