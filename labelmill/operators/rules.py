"""Load, validate and apply user-defined regex rewrite rules."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.functions.expressions import column_named, evaluate_once
from labelmill.functions.rules import RegexRule, rewrite
from labelmill.runtime import checkpoint_dataframe

RULES_PER_PROJECTION = 40
RULES_PER_PLAN = 25 * RULES_PER_PROJECTION


def load_rules(rules_df: DataFrame) -> tuple[RegexRule, ...]:
    """Load and validate a table of ``rule_no``, ``regex`` and ``replacement``, in rule order."""
    rows = rules_df.select("rule_no", "regex", "replacement").collect()
    rules = tuple(RegexRule(row.regex, row.replacement) for row in sorted(rows))
    check_rules(rules_df.sparkSession, rules)
    return rules


def check_rules(spark: SparkSession, rules: Sequence[RegexRule]) -> None:
    """Fail fast on an invalid pattern or group reference, rather than on the first matching text."""
    for start in range(0, len(rules), RULES_PER_PLAN):
        batch = rules[start : start + RULES_PER_PLAN]
        if not _all_rules_valid(spark, batch):
            invalid_rule = next(
                rule for rule in batch if not _all_rules_valid(spark, [rule])
            )
            raise ValueError(
                f"Invalid rule: {invalid_rule.regex!r} -> {invalid_rule.replacement!r}"
            )


def _all_rules_valid(spark: SparkSession, rules: Sequence[RegexRule]) -> bool:
    # Prepend an empty alternative so every pattern matches and its replacement is validated too.
    probe_exprs = [
        RegexRule("|" + rule.regex, rule.replacement).apply(F.col("text"))
        for rule in rules
    ]
    try:
        spark.sql("VALUES ('') AS probe(text)").select(
            F.array(*probe_exprs).alias("trials")
        ).first()
    except (PySparkException, Py4JJavaError):
        return False
    return True


def apply_rules(
    df: DataFrame, rules: Sequence[RegexRule], text: Column, output_col: str
) -> DataFrame:
    """Apply the rules to ``text`` in order and write the result to ``output_col``, without a shuffle.

    Long rule lists are split across projections to limit expression depth. Plan depth is also
    limited, so batch DataFrames are checkpointed after every ``RULES_PER_PLAN`` rules.
    """
    df = df.withColumn(output_col, text)
    for start in range(0, len(rules), RULES_PER_PROJECTION):
        if start and start % RULES_PER_PLAN == 0 and not df.isStreaming:
            df = checkpoint_dataframe(df)
        rewritten = rewrite(
            column_named(output_col), rules[start : start + RULES_PER_PROJECTION]
        )
        df = df.withColumn(output_col, evaluate_once(rewritten))
    return df
