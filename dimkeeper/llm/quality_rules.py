"""Quality rules as a ledger of failure bits, judged afterwards by versioned policies.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit
per failed rule, so that a new policy, or the effect of leaving a rule out, needs no second
look at the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text_statistics import text_statistics


@dataclass(frozen=True)
class Rule:
    """``failed`` is SQL over the measurements. ``bit`` stays with the rule for good."""

    bit: int
    name: str
    failed: str


#: Shares are written as products, so that empty documents divide by nothing.
RULES = (
    Rule(0, "few_words", "n_words < 10"),
    Rule(1, "repeated_words", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > n_words"),
    Rule(3, "repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule(4, "capitals", "2 * n_upper > n_upper + n_lower"),
    Rule(5, "exclamations", "4 * n_marks > n_words"),
    Rule(6, "word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    Rule(7, "digits", "10 * n_digits > 6 * word_chars"),
    Rule(8, "overlong_words", "10 * n_long_words > n_words"),
    Rule(9, "stutters", "4 * n_stutters > n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        bits = {rule.name: rule.bit for rule in rules}
        return sum(1 << bits[name] for name in self.rules)


BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("standard-1", tuple(rule.name for rule in RULES if rule.name != "repeated_lines"))


def rule_ledger(documents: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """Replace ``text`` by its measurements and ``failed_rules``, the bits of the rules it fails.

    Other columns stay. A null text is measured as an empty one. A measurement replaces a
    column of the same name.
    """
    measured = documents.withColumn("_measured", text_statistics(F.col(text))).drop(text)
    names = [f.name for f in measured.schema["_measured"].dataType]
    measured = measured.withColumns({n: F.col(f"_measured.{n}") for n in names}).drop("_measured")
    bits = [F.when(F.expr(rule.failed), F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("long") for rule in rules]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed)


def fails(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """True where a ledger row fails any rule of ``policy``."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask(rules))) != 0


def ablation(ledger: DataFrame, policy: Policy, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per rule of ``policy``: documents it rejects, and those it alone rejects.

    The second number is what the corpus would gain without the rule. The ledger is counted
    by its bits first, so at most one row for each set of failed rules moves.
    """
    mask = policy.mask(rules)
    counts = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count("*").alias("n"))
    own = [F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit"))
           for r in rules if mask >> r.bit & 1]
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (counts.select("failed", "n", F.explode(F.array(*own)).alias("r"))
            .groupBy(F.lit(policy.version).alias("policy"), F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_rejected"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdict of every document: ``kept`` unless it fails the standard policy."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return rule_ledger(documents).withColumns({"base_failed": fails(BASE), "kept": ~fails(STANDARD)})
