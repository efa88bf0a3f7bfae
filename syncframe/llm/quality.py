"""Quality rules kept in a bitmask ledger.

Every rule is evaluated once per document.  The ledger stores what was measured and one failure bit per
rule.  A policy is a set of rules, that is a mask: applying a version of it, or asking what a single rule
costs, reads the ledger and never a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.llm.columns import let, text_words
from syncframe.sources.tables import read_table

WINDOW = 8

#: Rules in the order of their bits: what a failing document looks like.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 25 * n_words",
}
#: Versions of the policy; each names the rules that reject a document.
POLICIES = {
    1: ["few_words", "repeated_windows"],
    2: ["few_words", "repeated_windows", "many_symbols", "repeated_lines", "short_words", "long_words"],
}


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of eight that occur at least twice."""
    runs = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda k: F.xxhash64(F.slice(words, k, WINDOW)))

    def starts(runs: Column) -> Column:
        """First words of the runs that have an equal one, in order."""
        ordered = F.array_sort(F.transform(runs, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        marked = lambda s: F.transform(
            s, lambda x, k: F.when((F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]), x["k"])
        )
        return F.array_sort(F.array_compact(let(ordered, marked)))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda total, x: total + x)

    counted = let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(let(starts(r), covered)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(counted)


def measurements(text: Column) -> Column:
    """All that the rules look at, in one pass over a text; a null text counts as empty."""

    def measure(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        return let(text_words(text), lambda w: let(lines, lambda x: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        )))

    return let(F.coalesce(text.cast("string"), F.lit("")), measure)


def mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(name) for name in rules)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, every measurement and `failures`, whose bit k is set if the document fails rule k."""
    measured = docs.select("doc_id", measurements(F.col("text")).alias("m")).select("doc_id", "m.*")
    failures = sum((F.expr(rule).cast("long") * F.lit(1 << bit) for bit, rule in enumerate(RULES.values())), F.lit(0).cast("long"))
    return measured.withColumn("failures", failures)


def apply_policy(ledger: DataFrame, version: int) -> DataFrame:
    """The ledger with `kept`: no rule of that version of the policy fails."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(mask(POLICIES[version]))) == 0)


def ablation(ledger: DataFrame, version: int) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects."""
    bits = {name: mask([name]) for name in POLICIES[version]}
    own = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[version])))
    sums = [F.struct(F.lit(n).alias("rule"), F.count_if(own.bitwiseAND(F.lit(b)) != 0).alias("failed"), F.count_if(own == b).alias("failed_alone")) for n, b in bits.items()]
    return ledger.agg(F.array(*sums).alias("r")).select(F.explode("r").alias("r")).select("r.*")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdict of the current quality policy for every document."""
    judged = apply_policy(rule_ledger(read_table(spark, folder, "documents")), version=max(POLICIES))
    base = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[1]))) != 0
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), "kept", "failures")
