"""Classify flows into modules and lessons by title, and add lesson display labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

from chalkline.functions.payloads import payload_fields
from chalkline.functions.text import wildcard_to_regex
from chalkline.operators.frames import join_skew_safe

# Modules and lessons with no rank in the curriculum map sort last.
UNRANKED_MODULE = 9
UNRANKED_LESSON = 999

_ANCHOR_LENGTH = 3


def is_post_test() -> Column:
    """Return whether the row's lesson is its module's post-test."""
    return col("mini_module").ilike("%post_test%")


def _build_rule_matchers(title_rules: DataFrame) -> DataFrame:
    """Build each rule's regex and ``anchor``, a short literal that every matching title contains."""
    pattern = lower("title_pattern")
    boundary = when(col("match_mode") == "word_start", "(?<![a-z0-9_])").otherwise("")
    return title_rules.select(
        "rule_order",
        "rule_kind",
        expr("module_name AS rule_module"),
        "mini_module",
        concat(boundary, wildcard_to_regex(pattern)).alias("regex"),
        regexp_extract(pattern, f"[^%_]{{1,{_ANCHOR_LENGTH}}}", 0).alias("anchor"),
    )


def _candidate_anchors(text_column: str) -> Column:
    """Return the distinct character n-grams up to ``_ANCHOR_LENGTH``, including the empty string."""
    ngrams_by_length = (
        regexp_extract_all(text_column, lit(f"(?s)(?=(.{{{length}}}))"), 1)
        for length in range(_ANCHOR_LENGTH + 1)
    )
    return array_distinct(concat(*ngrams_by_length))


def package_classification(packages: DataFrame, title_rules: DataFrame) -> DataFrame:
    """Classify the latest definition of each flow by matching its title against ordered rules.

    The first matching module rule sets the module, and that module's first matching lesson rule sets
    the lesson. Deny rules flag copies and trial flows, which are still classified. Titles are
    equi-joined to rules on the anchor substring, so neither table has to be small.
    """
    title_ngrams = (
        packages.filter("id IS NOT NULL")
        .select("id", payload_fields("attributes", "title"))
        .toDF("package_id", "package_title")
        .withColumn("title", lower("package_title"))
        .withColumn("fragment", explode(_candidate_anchors("title")))
    )
    matches = title_ngrams.join(
        _build_rule_matchers(title_rules),
        expr("fragment = anchor AND title RLIKE regex"),
        "left",
    )

    rule_kind = col("rule_kind")
    rule_order = col("rule_order")
    matched_module = min_by("rule_module", when(rule_kind == "module", rule_order))
    is_lesson_in_module = (rule_kind == "lesson") & (
        col("rule_module") == col("module_name")
    )
    return (
        matches.withColumn(
            "module_name", matched_module.over(Window.partitionBy("package_id"))
        )
        .groupBy("package_id", "package_title", "module_name")
        .agg(
            min_by("mini_module", when(is_lesson_in_module, rule_order)).alias(
                "mini_module"
            ),
            bool_or(rule_kind.eqNullSafe("deny")).alias("is_denied"),
        )
    )


def join_curriculum(df: DataFrame, classification: DataFrame) -> DataFrame:
    """Join curriculum labels on ``package_id``, dropping unknown, unclassified and denied flows."""
    curriculum_packages = classification.filter(
        "module_name IS NOT NULL AND NOT is_denied"
    ).drop("is_denied")
    return join_skew_safe(df, curriculum_packages, "package_id", how="inner")


def module_responses(answers: DataFrame, classification: DataFrame) -> DataFrame:
    """Return answers to curriculum flows. Historical answers also use the flow's latest title."""
    leading_columns = (
        "id",
        "mini_module",
        "module_name",
        "package_id",
        "package_title",
    )
    return join_curriculum(answers, classification).selectExpr(
        *leading_columns,
        *(name for name in answers.columns if name not in leading_columns),
    )


def _with_module_order(df: DataFrame, lesson_map: DataFrame) -> DataFrame:
    module_ranks = lesson_map.groupBy("module_name").agg(
        F.min("module_order").alias("module_order")
    )
    return join_skew_safe(df, module_ranks, "module_name").fillna(
        {"module_order": UNRANKED_MODULE}
    )


def dim_module(lessons: DataFrame, lesson_map: DataFrame) -> DataFrame:
    """Build the module dimension: each module that has learning data, with its display order."""
    return _with_module_order(lessons.select("module_name").distinct(), lesson_map)


def with_lesson_labels(df: DataFrame, lesson_map: DataFrame) -> DataFrame:
    """Add ``lesson_label``, ``lesson_order`` and ``lesson_sort``, with defaults for unmapped lessons."""
    joined = join_skew_safe(
        df, lesson_map.drop("module_order"), "module_name", "mini_module"
    )
    fallback_label = regexp_replace("mini_module", "^[a-z]+_", "")
    lesson_order = coalesce("lesson_order", lit(UNRANKED_LESSON))
    return _with_module_order(joined, lesson_map).withColumns(
        {
            "lesson_label": coalesce("lesson_title", fallback_label),
            "lesson_order": lesson_order,
            "lesson_sort": col("module_order") * 100 + lesson_order,
        }
    )
