"""Heuristic quality rules, applied as a cascade that short-circuits at the first rule to reject a text.

Rule order affects the cost but never the verdict. Rules are profiled on a sample and ordered greedily by how many
of the remaining texts they reject per nanosecond. All rules are native Spark expressions.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spatecast.functions.lists import evaluate_once
from spatecast.functions.naming import let, unique_column_name
from spatecast.llm.columns import null_to_empty

log = logging.getLogger(__name__)

_SPACE, _NOT_SPACE, _SYMBOL = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]", r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the standard rules.

    The last three are percentages of all characters. A text exactly at a threshold passes.
    """

    min_words: int = 50
    max_repeated_word_percent: int = 50
    max_repeated_line_percent: int = 50
    max_symbol_percent: int = 3
    max_upper_case_percent: int = 50
    max_non_letter_percent: int = 40


class RuleEstimate(NamedTuple):
    """A rule's rejection rate and mean time per text, measured on the sampled texts that reach it."""

    rule: str
    rejected_share: float
    nanoseconds: float


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{_NOT_SPACE}+"), 0)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(_NOT_SPACE))


def _count_characters(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose ``key`` is not unique. Sorting the entries must make equal keys adjacent."""

    def filter_to_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, idx: Column) -> Column:
            matches_prev, matches_next = (
                key(F.get(sorted_entries, idx + offset)) == key(entry)
                for offset in (-1, 1)
            )
            return matches_prev | matches_next

        return F.filter(sorted_entries, has_duplicate)

    return let(F.sort_array(entries), filter_to_duplicates)


def _count_repeated_words(words: Column, negligible_percent: int = 0) -> Column:
    """Count the words covered by a repeated trigram. May return 0 if their share is at most ``negligible_percent``.

    Only trigrams with a duplicate hash are built as strings and compared. Each duplicate hash accounts for at most
    six words, and this upper bound lets most texts skip sorting entirely.
    """

    def build_trigram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**32 - 1).cast("int")
        trigram = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(trigram.alias("text"), start.alias("start"))

    def count_covered_words(hashes: Column) -> Column:
        # Pack the hash and start index into one bigint, which sorts much faster than a struct.
        packed_keys = F.transform(
            hashes,
            lambda hash_code, start: F.shiftleft(hash_code.cast("bigint"), 32) + start,
        )
        candidates = F.transform(
            _find_duplicates(packed_keys, lambda key: F.shiftright(key, 32)),
            build_trigram,
        )
        starts = _find_duplicates(candidates, lambda trigram: trigram["text"])["start"]
        spans = F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
        may_exceed_threshold = _exceeds_percent(
            _count_duplicates(hashes).cast("bigint") * 6,
            negligible_percent,
            F.size(words),
        )
        return F.when(
            may_exceed_threshold, F.size(F.array_distinct(F.flatten(spans)))
        ).otherwise(0)

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return let(
        F.transform(
            first_words,
            lambda word, start: F.hash(word, words[start + 1], words[start + 2]),
        ),
        count_covered_words,
    )


def _exceeds_percent(count: Column, percent: int, total: Column) -> Column:
    return count.cast("bigint") * 100 > total.cast("bigint") * percent


def with_quality_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add five metrics over each whole text, all 0 for null or empty text. Words are split on ASCII whitespace.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated trigram).
    """
    text = null_to_empty(text_col)
    metrics_col = unique_column_name(docs, "counts")

    def compute_metrics(words: Column) -> Column:
        word_chars = F.length(F.array_join(words, ""))
        n_dup_lines = let(_non_blank_lines(text), _count_duplicates)
        return F.array(
            F.size(words),
            word_chars,
            _count_characters(text, _SYMBOL),
            n_dup_lines,
            _count_repeated_words(words),
        )

    metrics_df = docs.select(
        "*",
        evaluate_once(
            **{
                metrics_col: let(_extract_words(text), compute_metrics).cast(
                    "array<bigint>"
                )
            }
        ),
    )
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return metrics_df.withColumns(
        {name: F.col(metrics_col)[idx] for idx, name in enumerate(names)}
    ).drop(metrics_col)


def standard_rules(
    text_col: str = "text", thresholds: QualityThresholds = QualityThresholds()
) -> dict[str, Column]:
    """Return rejection predicates by rule name. Rules share no computation, so a skipped rule costs nothing."""
    text = null_to_empty(text_col)

    def exceeds_char_percent(pattern: str, percent: int) -> Column:
        return _exceeds_percent(
            _count_characters(text, pattern), percent, F.length(text)
        )

    def exceeds_repeated_word_percent(words: Column) -> Column:
        percent = thresholds.max_repeated_word_percent
        return _exceeds_percent(
            _count_repeated_words(words, percent), percent, F.size(words)
        )

    return {
        "few_words": ~text.rlike(
            rf"\A(?:{_SPACE}*+{_NOT_SPACE}++){{{thresholds.min_words}}}"
        ),
        "repeated_words": let(_extract_words(text), exceeds_repeated_word_percent),
        "repeated_lines": let(
            _non_blank_lines(text),
            lambda lines: _exceeds_percent(
                _count_duplicates(lines),
                thresholds.max_repeated_line_percent,
                F.size(lines),
            ),
        ),
        "symbols": exceeds_char_percent(_SYMBOL, thresholds.max_symbol_percent),
        "upper_case": exceeds_char_percent(
            r"\p{Lu}", thresholds.max_upper_case_percent
        ),
        "non_letters": exceeds_char_percent(
            r"[^\p{L}\p{M}\x20\x09-\x0D]", thresholds.max_non_letter_percent
        ),
    }


def metric_rules(
    thresholds: QualityThresholds = QualityThresholds(),
) -> dict[str, Column]:
    """Return the standard length and word repetition rules, using the columns from ``with_quality_metrics``."""
    return {
        "few_words": F.col("n_words") < thresholds.min_words,
        "repeated_words": _exceeds_percent(
            F.col("n_repeat_words"),
            thresholds.max_repeated_word_percent,
            F.col("n_words"),
        ),
    }


def sample_rows(docs: DataFrame, n_rows: int = 2000) -> DataFrame:
    """Return a uniform random sample of approximately ``n_rows`` rows."""
    return docs.sample(min(1.0, n_rows / max(docs.count(), 1)), seed=0)


def _profile_rules(sample_df: DataFrame, rules: Mapping[str, Column]) -> list[Row]:
    """Return the text count and total time per rule for each combination of rule outcomes in the sample."""
    nano_time = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast(
        "bigint"
    )
    timed_rules = (
        F.struct(
            nano_time.alias("began"),
            rule.eqNullSafe(True).alias("rejects"),
            nano_time.alias("ended"),
        )
        for rule in rules.values()
    )
    runs_df = sample_df.select(evaluate_once(runs=F.array(*timed_rules)))
    durations = (
        F.sum(runs_df.runs[idx]["ended"] - runs_df.runs[idx]["began"])
        for idx in range(len(rules))
    )
    grouped = runs_df.groupBy(F.col("runs.rejects").alias("rejects"))
    return grouped.agg(
        F.count("*").alias("texts"), F.array(*durations).alias("nanoseconds")
    ).collect()


def plan_cascade(
    sample_df: DataFrame, rules: Mapping[str, Column]
) -> list[RuleEstimate]:
    """Order the rules by descending rejection rate per unit cost. Rules that reject nothing go cheapest first.

    Each rule is estimated on the texts that pass all earlier rules, so overlapping rejections are not
    counted twice.
    """
    all_groups = remaining_groups = _profile_rules(sample_df, rules) if rules else []
    pending_rules = {name: idx for idx, name in enumerate(rules)}
    plan = []

    def estimate_rule(name: str) -> RuleEstimate:
        groups = remaining_groups or all_groups
        idx = pending_rules[name]
        n_texts = max(sum(group.texts for group in groups), 1)
        n_rejected = sum(group.texts for group in groups if group.rejects[idx])
        return RuleEstimate(
            name,
            n_rejected / n_texts,
            max(sum(group.nanoseconds[idx] for group in groups) / n_texts, 1.0),
        )

    while pending_rules:
        best = max(
            map(estimate_rule, pending_rules),
            key=lambda step: (
                step.rejected_share / step.nanoseconds,
                -step.nanoseconds,
            ),
        )
        best_idx = pending_rules.pop(best.rule)
        remaining_groups = [
            group for group in remaining_groups if not group.rejects[best_idx]
        ]
        plan.append(best)
    return plan


def _first_rejection(
    sample_df: DataFrame, rules: Mapping[str, Column] | None
) -> Column:
    rules = standard_rules() if rules is None else rules
    plan = plan_cascade(sample_df, rules)
    log.info("Quality rules in order: %s", plan)
    return F.coalesce(
        *(F.when(rules[step.rule], step.rule) for step in plan),
        F.lit(None).cast("string"),
    )


def with_quality_verdict(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    sample_df: DataFrame | None = None,
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the name of the first rule in the cascade to reject the row.

    ``rules`` are rejection predicates and default to the standard rules; a null result does not reject. They are
    ordered by profiling ``sample_df``, which defaults to ``sample_rows(docs)``. The order depends on timing, so
    ``rejected_by`` is non-deterministic for rows that fail several rules. Null or empty text fails the word count
    rule. Each text is evaluated in full and independently, including duplicates. Other columns are preserved, and
    empty input gives empty output.
    """
    reason_col = unique_column_name(docs, "reason")
    rejected_by = _first_rejection(
        sample_rows(docs) if sample_df is None else sample_df, rules
    )
    verdicts_df = docs.select("*", evaluate_once(**{reason_col: rejected_by}))
    return verdicts_df.withColumns(
        {"kept": F.isnull(reason_col), "rejected_by": F.col(reason_col)}
    ).drop(reason_col)


def drop_low_quality(
    docs: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Filter to the rows that ``with_quality_verdict`` would keep, leaving the schema unchanged."""
    return docs.filter(_first_rejection(sample_rows(docs), rules).isNull())
