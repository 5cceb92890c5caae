"""Line de-duplication by a join of deletion neighbourhoods, over words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.llm.shared import ScratchTables, checkpointed, join_hot, slot, slots_of

#: Lines with fewer words only match when they are equal: in a short line one word makes another sentence.
MIN_WORDS = 10


def within_one_word(a: Column, b: Column) -> Column:
    """Whether two arrays of words are equal but for one word put in, left out or replaced."""
    differ = F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y))
    replaced = F.size(F.filter(differ, lambda d: d)) <= 1
    long, short = F.when(F.size(a) > F.size(b), a).otherwise(b), F.when(F.size(a) > F.size(b), b).otherwise(a)
    at = F.array_position(F.zip_with(long, short, lambda x, y: ~x.eqNullSafe(y)), True).cast("int")
    without = F.concat(F.slice(long, F.lit(1), at - 1), F.slice(long, at + 1, F.size(long)))
    return (F.when(F.size(a) == F.size(b), replaced)
            .when(F.abs(F.size(a) - F.size(b)) == 1, without == short)
            .otherwise(False))


def _halves(line: Column, words: Column) -> Column:
    """Hashes of the first and the last half of a line.

    Two lines within one word of each other agree in the words before or in
    the words after that word, so in one of these. Both ways of halving are
    taken, as their lengths may differ by one.
    """
    sizes = [F.floor(words / 2).cast("int"), F.floor((words - 1) / 2).cast("int")]
    first = [F.xxhash64(F.lit(1), n, F.call_function("substring_index", line, F.lit(" "), n)) for n in sizes]
    last = [F.xxhash64(F.lit(2), n, F.call_function("substring_index", line, F.lit(" "), -n)) for n in sizes]
    return F.array_distinct(F.array(*first, *last))


def _near_repeats(lines: DataFrame, firsts: DataFrame, docs_lines: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Keys of the distinct lines that an earlier line comes within one word of.

    ``docs_lines`` has the texts of the lines, ``lines`` their keys and
    halves, ``firsts`` the first place of each. On the way a line is known by
    ``line_id``, a 64-bit hash of its key; the texts are compared at the end.
    """
    line_id = F.xxhash64("line_key").alias("line_id")
    halves = lines.select(line_id, F.explode("halves").alias("half"))
    crowded = checkpointed(halves.groupBy("half").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high"))
                           .where("low < high").select("half"))
    alike = scratch.keep(halves.join(crowded, "half").select("line_id").distinct())
    texts = scratch.keep(
        docs_lines.where(F.col("n_words") >= MIN_WORDS).select("line_key", line_id, "line")
        .withColumn("_slot", slot(F.col("line_id"))).join(slots_of(alike, "line_id"), "_slot", "left_semi")
        .groupBy("line_key", "line_id").agg(F.any_value("line").alias("line"))
        .join(alike, "line_id", "left_semi").join(firsts, "line_key"))

    # A variant's key is the xor of a hash of each remaining word with its new place, so that two running
    # xors give all variants of a line of any length.
    words = texts.select("line_id", F.posexplode(F.split("line", " ")).alias("at", "word")).select(
        "line_id", "at", F.xxhash64("word", "at").alias("here"), F.xxhash64("word", F.col("at") - 1).alias("moved"))
    so_far = Window.partitionBy("line_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("line_id")
    running = words.select(
        "line_id", "at", "here",
        F.bit_xor("here").over(so_far).alias("here_to"), F.bit_xor("moved").over(so_far).alias("moved_to"),
        F.bit_xor("here").over(whole).alias("line_hash"), F.bit_xor("moved").over(whole).alias("moved_all"))
    before = F.col("here_to").bitwiseXOR(F.col("here"))
    after = F.col("moved_all").bitwiseXOR(F.col("moved_to"))
    left_out = F.struct(before.bitwiseXOR(after).alias("rest"), F.col("at").alias("at"))
    unchanged = F.struct(F.col("line_hash").alias("rest"), F.lit(-1).alias("at"))
    variants = scratch.keep(running.select(
        "line_id", F.inline(F.when(F.col("at") == 0, F.array(left_out, unchanged)).otherwise(F.array(left_out)))))

    # Few variants are shared by two lines; only those go on.
    met = variants.groupBy("rest").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high")).where("low < high")
    shared = scratch.keep(variants.withColumn("_slot", slot(F.col("rest"))).join(slots_of(met, "rest"), "_slot", "left_semi")
                          .drop("_slot").join(texts.select("line_id", "first"), "line_id"))

    # Lines that leave out the word at the same place are within one word of each other, and of the line
    # that is equal to the rest. So the earliest of them speaks for all, and no pairs are listed.
    by_place = shared.groupBy("rest", "at").agg(F.min(F.struct("first", "line_id")).alias("early"), F.count("*").alias("n"))
    rest = Window.partitionBy("rest")
    same_line = F.min(F.when(F.col("at") == -1, F.col("early"))).over(rest)
    earliest = by_place.select(
        "rest", "at", F.sum("n").over(rest).alias("lines"),
        F.when(F.col("at") == -1, F.min("early").over(rest)).otherwise(F.least("early", same_line)).alias("early"),
    ).where("lines > 1").select("rest", "at", "early")
    links = (join_hot(shared, earliest, ["rest", "at"]).where(F.col("early.first") < F.col("first"))
             .select("line_id", F.col("early.line_id").alias("early_id")).distinct())
    line = texts.select("line_id", "line_key", F.split("line", " ").alias("words"))
    early = texts.select(F.col("line_id").alias("early_id"), F.split("line", " ").alias("early_words"))
    checked = join_hot(links.join(line, "line_id"), early, ["early_id"])
    return checked.where(within_one_word(F.col("words"), F.col("early_words"))).select("line_key").distinct()


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every line that an earlier line equals or comes within one word of.

    Lines are what stands between line feeds; words are what stands between
    single spaces. The order of lines is that of the ids, then of the lines in
    a text. Lines of ``MIN_WORDS`` words or more also match with one word put
    in, left out or replaced, found by joining all their variants that lack
    one word. A line goes whenever an earlier line matches it, even if that
    one goes too. Blank lines stay.

    Returns ``docs`` with the remaining lines in ``text_column`` and two more
    columns, ``n_lines`` and ``n_dropped`` (0 for a null text, which stays
    null). A text may become empty; its row stays. Rows with the same id and
    text are one document and stay alike. A null id comes first. Columns that
    ``docs`` already has under the new names are replaced.
    """
    spark = docs.sparkSession
    scratch = ScratchTables(spark, "line-dedup")
    doc = docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("body")).alias("doc"),
                      F.split(text_column, "\n").alias("lines"))
    line = doc.select("doc", F.posexplode("lines").alias("line_no", "line")).where(F.trim("line") != "")
    line = line.withColumn("line_key", F.unhex(F.md5("line"))).withColumn(
        "n_words", F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1)
    lines = scratch.keep(line.select(
        "doc", "line_no", "line_key",
        F.when(F.col("n_words") >= MIN_WORDS, _halves(F.col("line"), F.col("n_words"))).alias("halves")))
    firsts = scratch.keep(lines.groupBy("line_key").agg(F.min(F.struct("doc", "line_no")).alias("first")))
    near = scratch.keep(_near_repeats(lines, firsts, line, scratch).withColumn("near", F.lit(True)))
    verdicts = firsts.join(near, "line_key", "left")
    gone = (join_hot(lines.select("doc", "line_no", "line_key"), verdicts, ["line_key"])
            .where(F.col("near") | (F.col("first") < F.struct("doc", "line_no")))
            .groupBy("doc").agg(F.collect_set("line_no").alias("gone"))
            .select(F.col("doc.id").alias("gone_id"), F.col("doc.body").alias("gone_body"), "gone"))
    gone = checkpointed(gone)
    scratch.close()

    # The input row travels as one struct, so that none of its columns can clash with a name used here.
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    row = docs.select(F.struct(*names).alias("row"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("body"))
    joined = row.join(gone, F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("body") == F.col("gone_body")), "left")
    parts = joined.select("row", "gone", F.split(F.col("row")[text_column], "\n").alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    kept = F.array_join(F.transform(left, lambda i: F.get(F.col("lines"), i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("row")[text_column]).otherwise(kept)
    return parts.select(
        *[(text if c == text_column else F.col("row")[c]).alias(c) for c in names],
        F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_dropped"))
