"""Rule-based quality filtering as a cascade that short-circuits at a document's first failed rule.

Each rule's cost and rejection rate are profiled on a sample. Running rules in descending order of rejections per second
minimizes the expected cost, assuming independent rules. The order affects only runtime, never which documents are kept.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, posexplode

from nextbuy.llm.columns import expand_struct
from nextbuy.llm.measures import TextMetrics
from nextbuy.llm.workers import apply_text_udf, sample_documents


@dataclass(frozen=True)
class Rule:
    """A named predicate that returns true if a document should be rejected."""

    name: str
    rejects: Callable[[TextMetrics], bool]


DEFAULT_RULES = (
    Rule("too_short", lambda metrics: metrics.n_words < 20),
    Rule(
        "repeated_passages",
        lambda metrics: 100 * metrics.n_repeat_words > 30 * metrics.n_words,
    ),
    Rule("repeated_lines", lambda metrics: 2 * metrics.n_dup_lines > metrics.n_lines),
    Rule("repeated_words", lambda metrics: 4 * metrics.n_echoes > metrics.n_words),
    Rule("symbols", lambda metrics: 20 * metrics.n_symbols > metrics.word_chars),
    Rule("few_letters", lambda metrics: 2 * metrics.n_letters < metrics.word_chars),
    Rule("shouting", lambda metrics: 2 * metrics.n_capitals > metrics.n_letters),
    Rule(
        "odd_word_length",
        lambda metrics: not 2 * metrics.n_words
        <= metrics.word_chars
        <= 15 * metrics.n_words,
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """A rule's mean CPU seconds per document when run first (with no cached metrics), and its rejection rate."""

    rule: Rule
    seconds: float
    rejection_rate: float

    @property
    def rejections_per_second(self) -> float:
        """Expected number of documents rejected per second of CPU time."""
        return self.rejection_rate / max(self.seconds, 1e-9)


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 2000
) -> list[RuleProfile]:
    """Profile each rule on about ``sample_rows`` documents. An empty sample gives zero cost and rejection rate."""

    def time_rules(text: bytes) -> list[tuple[float, float]]:
        results = []
        for rule in rules:
            start_time = time.thread_time()
            rejected = rule.rejects(TextMetrics(text))
            results.append((time.thread_time() - start_time, float(rejected)))
        return results

    trials = sample_documents(docs, sample_rows).select(
        posexplode(
            apply_text_udf(
                time_rules, "array<struct<seconds: double, rejected: double>>"
            )
        ).alias("rule", "trial")
    )
    means = (
        trials.groupBy("rule")
        .agg(avg("trial.seconds"), avg("trial.rejected"))
        .collect()
    )
    stats_by_rule = {index: stats for index, *stats in means}
    return [
        RuleProfile(rule, *stats_by_rule.get(index, (0.0, 0.0)))
        for index, rule in enumerate(rules)
    ]


def order_rules_by_efficiency(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Sort rules by descending rejections per second, breaking ties by lower cost and then by input order."""
    ranked = sorted(
        profiles, key=lambda profile: (-profile.rejections_per_second, profile.seconds)
    )
    return [profile.rule for profile in ranked]


def run_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Evaluate the rules in order, adding ``kept`` and ``failed_rule``, the first rule that rejects the document.

    Remaining rules are skipped once a document is rejected. ``report`` lists ``TextMetrics`` attributes to add as
    columns for all documents. A metric that is both reported and used by a rule is computed only once.
    """

    def evaluate_rules(text: bytes) -> tuple:
        metrics = TextMetrics(text)
        failed_rule = next((rule.name for rule in rules if rule.rejects(metrics)), None)
        return (
            failed_rule is None,
            failed_rule,
            *(getattr(metrics, name) for name in report),
        )

    schema = ", ".join(
        ["kept boolean", "failed_rule string", *(f"{name} long" for name in report)]
    )
    return expand_struct(docs, apply_text_udf(evaluate_rules, schema))


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Order the rules by profiling a sample, then apply ``run_cascade`` to all documents without a shuffle.

    The default rules reject null or empty text as too short. Rows are evaluated independently, so duplicates get the
    same result. If a document fails several rules, ``failed_rule`` depends on measured timings and may vary by run.
    """
    return run_cascade(
        docs, order_rules_by_efficiency(profile_rules(docs, rules, sample_rows)), report
    )
