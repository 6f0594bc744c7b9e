"""Quality rules for documents and for the hosts they come from.

Rules on word and line counts fail single documents.  A host's failure rate
under each rule is pulled towards the rate that hosts have in general, by a
beta prior fitted to all hosts, so that a few bad pages do not condemn a small
host.  Hosts whose shrunken rate is still too high lose all their documents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.tables import saved

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Conditions on the counts under which a document fails a rule; the first two reject it by themselves.
DOCUMENT_RULES = {
    "few_words": "n_words < 10",
    "repetition": "100 * n_repeat_words > 20 * n_words",
}
HOST_RULES = {
    **DOCUMENT_RULES,
    "symbols": "2 * n_symbols > n_words",
    "repeated_lines": "20 * n_dup_lines > n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}


def bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, also where ``then`` uses it inside a lambda."""
    return F.transform(F.array(value), then)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(words: Column) -> Column:
    """Words inside five-word windows that the text holds at least twice."""

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        repeated = bound(placed, lambda p: F.array_sort(F.transform(
            F.filter(p, lambda x, i: F.get(p, i - 1)["w"].eqNullSafe(x["w"]) | F.get(p, i + 1)["w"].eqNullSafe(x["w"])),
            lambda x: x["i"])))
        return bound(repeated, lambda r: F.aggregate(
            F.transform(r, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(x - F.get(r, i - 1), F.lit(WINDOW)))),
            F.lit(0), lambda a, b: a + b))

    def in_hashes(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        windows = F.transform(starts, lambda i: F.xxhash64(*[hashes[i + k] for k in range(WINDOW)]))
        return bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(bound(hashes, in_hashes))


def count_words_and_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns in COUNTS; columns of these names are replaced.

    Words are separated by ASCII white space.  A null text has no words, and
    all its counts are 0.  Repeated lines are those equal to an earlier line,
    lines without a word aside.  Windows are compared by 64-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measures = bound(words_of(text), lambda words: F.struct(
        F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
        repeated_words(words).alias("n_repeat_words")))
    counted = docs.drop(*COUNTS).withColumns({
        "_words": measures, "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")})
    return counted.withColumns({c: F.col(f"_words.{c}").cast("long")
                                for c in ("n_words", "word_chars", "n_repeat_words")}).drop("_words")


def host_failure_rates(counted: DataFrame, rules: Mapping[str, str] = HOST_RULES, host: str = "source") -> DataFrame:
    """One row per host and rule: documents, failures, and the failure rate shrunk towards that of other hosts.

    The prior of each rule is the beta distribution with the mean and variance
    of the hosts' own rates.  Documents without a host are left out.
    """
    failed = [F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items()]
    hosts = (counted.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(F.count("*").alias("documents"), *failed)
             .unpivot(["host", "documents"], list(rules), "rule", "failures"))
    rate = F.col("failures") / F.col("documents")
    spread = F.greatest(F.coalesce(F.var_samp(rate), F.lit(0.0)), F.lit(1e-6))
    mean = F.avg(rate)
    priors = hosts.groupBy("rule").agg(mean.alias("mean"), F.greatest(mean * (1 - mean) / spread - 1, F.lit(1.0)).alias("weight"))
    shrunk = (F.col("failures") + F.col("mean") * F.col("weight")) / (F.col("documents") + F.col("weight"))
    return hosts.join(priors, "rule").select("host", "rule", "documents", "failures", shrunk.alias("rate"))


def judge(counted: DataFrame, most: float = 0.75, host: str = "source") -> DataFrame:
    """``counted`` with ``base_failed`` and ``kept``; columns of these names are replaced.

    A document is kept if it passes the document rules itself and its host
    fails no host rule at a shrunken rate above ``most``.  Documents without
    a host only face their own rules.  ``counted`` is read twice: pass a saved table.
    """
    # Written first, so that Spark knows how few there are and sends them to the documents instead of shuffling those by host.
    rejected = saved(host_failure_rates(counted, host=host).where(F.col("rate") > most)
                     .select(F.col("host").alias("_host")).distinct(), "rejected_hosts").withColumn("_rejected", F.lit(True))
    base_failed = F.expr(" OR ".join(f"({rule})" for rule in DOCUMENT_RULES.values()))
    return (counted.drop("base_failed", "kept").join(rejected, F.col(host) == F.col("_host"), "left")
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & F.col("_rejected").isNull()).drop("_host", "_rejected"))
