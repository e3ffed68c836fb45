"""Quality rules whose cutoffs come with a bound on how many good texts they reject.

A few shares are measured on every text: symbols, capitals, repeated lines, repeated words. Half of
the texts that are labelled good lay out a path of cutoffs for all shares at once, from far above what
good texts show down to what few of them reach. The other half tests the path step by step: a step
stands only if an exact binomial test shows that it rejects at most the permitted share of good texts,
and the first step that fails ends the path. As the order is fixed before, the steps need no correction
for their number, only the classes of text lengths do, each of which is tested by itself. Classes with
too few labels to prove anything are tested together.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubops.session import cut_lineage

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Texts from so many words on form a class of their own.
CLASSES = (0, 200, 1000)
#: The path of cutoffs: (quantile of good texts, times this), ever stricter.
PATH = ((1.0, 3.0), (1.0, 2.0), (1.0, 1.5), (1.0, 1.2), (1.0, 1.0), (0.999, 1.0), (0.998, 1.0), (0.996, 1.0), (0.994, 1.0), (0.992, 1.0))
SHARES = ("symbol_share", "capital_share", "repeated_line_share", "repeated_word_share")


def _let(value: Column, use) -> Column:
    """`use(value)` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column, size: int = 3) -> Column:
    """Words that lie in a run of `size` words which the text holds twice or more.

    Each run becomes one number, its hash above its place, so that sorting brings equal runs
    together; the longer the text, the more bits the place takes.
    """
    runs = F.size(words) - (size - 1)

    def count(bits: Column) -> Column:
        def numbered(i: Column) -> Column:
            digest = F.xxhash64(*[F.get(words, i + k) for k in range(size)])
            return F.call_function("shiftleft", digest, bits).bitwiseOR(i.cast("long"))

        def covered(found: Column) -> Column:
            same = lambda a, b: F.call_function("shiftright", a, bits) == F.call_function("shiftright", b, bits)
            again = F.filter(
                found,
                lambda x, i: F.coalesce(same(x, F.get(found, i - 1)), F.lit(False))
                | F.coalesce(same(x, F.get(found, i + 1)), F.lit(False)),
            )
            places = F.array_sort(
                F.transform(again, lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1))
            )
            # Each run adds the words that the run before it has not covered.
            added = lambda at: F.transform(
                at, lambda p, i: F.least(F.lit(size).cast("long"), F.coalesce(p - F.get(at, i - 1), F.lit(size).cast("long")))
            )
            return _let(places, lambda at: F.aggregate(added(at), F.lit(0).cast("long"), lambda a, b: a + b))

        return _let(F.sort_array(F.transform(F.sequence(F.lit(0), runs - 1), numbered)), covered)

    bits = (F.floor(F.log2(F.greatest(runs, F.lit(1)))) + 1).cast("int")
    return F.when(runs > 1, _let(bits, count)).otherwise(F.lit(0).cast("long"))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts for every row's whole text; a null text has none. Other columns are not read."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    without = lambda chars: F.length(F.translate("text", chars, ""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lines = F.filter(F.split("text", "\n", -1), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+", -1), lambda w: w != "")
    counted = docs.select(F.col(id_col), text.alias("text")).select(
        id_col,
        F.length("text").alias("chars"),
        without(SPACES).cast("long").alias("word_chars"),
        without(SYMBOLS).alias("others"),
        without(capitals).alias("uncapital"),
        _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("d"))).alias("lines"),
        _let(
            words, lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).alias("again"))
        ).alias("words"),
    )
    return counted.select(
        id_col,
        F.col("words.n").alias("n_words"),
        "word_chars",
        (F.col("chars") - F.col("others")).cast("long").alias("n_symbols"),
        (F.col("lines.n") - F.col("lines.d")).cast("long").alias("n_dup_lines"),
        F.col("words.again").alias("n_repeat_words"),
        (F.col("chars") - F.col("uncapital")).cast("long").alias("n_capitals"),
        F.col("lines.n").cast("long").alias("n_lines"),
    )


def with_shares(measured: DataFrame) -> DataFrame:
    """Add the shares that rules judge, and the length class that each rule holds for."""
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    length_class = F.greatest(*[F.when(F.col("n_words") >= n, F.lit(n)) for n in CLASSES], F.lit(0))
    return measured.withColumns(
        {
            "length_class": length_class,
            "symbol_share": share("n_symbols", "word_chars"),
            "capital_share": share("n_capitals", "word_chars"),
            "repeated_line_share": share("n_dup_lines", "n_lines"),
            "repeated_word_share": share("n_repeat_words", "n_words"),
        }
    )


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for n draws with chance p, summed exactly, as a logarithm."""
    odds = F.lit(p / (1 - p))
    first = n * F.log1p(F.lit(-p))

    def step(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i * odds)
        high = F.greatest(state["total"], term)
        total = high + F.log1p(F.exp(F.least(state["total"], term) - high))
        return F.struct(term.alias("term"), total.alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1)))).otherwise(F.array().cast("array<long>"))
    start = F.struct(first.alias("term"), first.alias("total"))
    return F.aggregate(steps, start, step, lambda state: state["total"])


def cutoffs(good: DataFrame, most_rejected: float = 0.01, doubt: float = 0.05, id_col: str = "doc_id") -> DataFrame:
    """(length_class, one cutoff per share): the strictest that the good texts allow.

    At most `most_rejected` of the good texts of a length class have a share above its cutoff, with a
    chance of error of `doubt` over all classes. A class without any proven cutoff is missing.
    """
    error = doubt / len(CLASSES)
    # So many good texts without a rejection prove a step.
    enough = math.ceil(math.log(error) / math.log1p(-most_rejected))
    tests = F.crc32(F.col(id_col).cast("string")) % 2 == 1
    sizes = good.groupBy("length_class").agg(F.count_if(tests).alias("size"))
    group = F.when(F.col("size") >= enough, F.col("length_class")).otherwise(F.lit(-1)).alias("group")
    # One row for each length class.
    groups = F.broadcast(sizes.select("length_class", group))
    grouped = good.select("length_class", tests.alias("tests"), *SHARES).join(groups, "length_class")

    levels = [quantile for quantile, _ in PATH]
    quantiles = [F.percentile_approx(s, levels, 10_000).alias(s) for s in SHARES]
    steps = F.posexplode(F.array(*(F.lit(times) for _, times in PATH))).alias("step", "times")
    path = grouped.where(~F.col("tests")).groupBy("group").agg(*quantiles).select("*", steps)
    path = path.select("group", "step", F.struct(*((F.get(s, F.col("step")) * F.col("times")).alias(s) for s in SHARES)).alias("most"))
    broken = reduce(Column.__or__, (F.col(s) > F.col(f"most.{s}") for s in SHARES))
    tested = grouped.where("tests").join(F.broadcast(path), "group").groupBy("group", "step", "most")
    tested = tested.agg(F.count("*").alias("n"), F.count_if(broken).alias("rejected"))
    proven = (F.col("rejected") < F.col("n") * most_rejected) & (
        binomial_tail(F.col("rejected"), F.col("n"), most_rejected) <= math.log(error)
    )
    so_far = Window.partitionBy("group").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stands = tested.withColumn("stands", F.min(proven).over(so_far)).where("stands")
    strictest = stands.groupBy("group").agg(F.max_by("most", "step").alias("most"))
    return groups.join(strictest, "group").select("length_class", "most.*")


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every row of `docs` with its counts, whether it fails the base rule, and whether it is kept.

    The base rule wants 50 words, of which at most half lie in repeated runs of three words. Labels
    of unknown texts or without a value count for nothing; a text labelled more than once counts as
    good if every label says so. Repeated rows and rows without an id are judged like any other.
    """
    measured = with_shares(cut_lineage(measure(docs, id_col), "measures"))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    good = labels.groupBy(id_col).agg(F.min("quality").alias("quality")).where("quality = 1")
    rules = cutoffs(measured.where(~base).join(good.select(id_col), id_col, "left_semi"), id_col=id_col)
    rules = rules.select("length_class", *[F.col(s).alias(f"most_{s}") for s in SHARES])
    broken = F.lit(False)
    for s in SHARES:
        broken = broken | F.coalesce(F.col(s) > F.col(f"most_{s}"), F.lit(False))
    return measured.join(F.broadcast(rules), "length_class", "left").select(
        id_col,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base.alias("base_failed"),
        (~base & ~broken).alias("kept"),
        *SHARES,
    )
