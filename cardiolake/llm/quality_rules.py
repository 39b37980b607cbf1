"""Quality filtering with weak supervision.

Each rule is a labeling function that votes good, votes bad or abstains. No labels are needed: expectation-maximisation
estimates each rule's accuracy from the agreement between rules across the corpus, and the votes then give each text a
posterior probability of being good. A single noisy vote therefore does not reject a text that the other rules accept.

Spark aggregates the distinct vote patterns, whose cardinality depends on the rules rather than on the corpus size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.llm.text_statistics import ratio, text_counts
from cardiolake.operators.layout import collect_bounded
from cardiolake.sources.scratch import checkpoint

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_VOTE_PATTERNS = 1_000_000

# The prior gives each rule 80% accuracy over ten pseudo-votes. Accuracies are clipped to at least chance and below 1,
# and the class prior is kept away from 0 and 1, to prevent label switching and class collapse.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10
_ACCURACY_RANGE = (0.5, 0.99)
_GOOD_SHARE_RANGE = (0.1, 0.9)
_ITERATIONS = 200


@dataclass(frozen=True)
class Rule:
    """Labeling function on one of the text ``RATIOS``: bad outside ``tolerated``, good inside ``good``, else abstain.

    Most rules have no ``good`` range, because the absence of one defect says little about the others.
    """

    ratio: str
    tolerated: tuple[float, float]
    good: tuple[float, float] | None = None

    def vote(self, counts: Column) -> Column:
        """Return the vote for a struct of text counts, abstaining if the ratio is undefined."""
        value = ratio(counts, self.ratio)
        vote = F.when(~value.between(*self.tolerated), BAD)
        return (
            vote.when(value.between(*self.good), GOOD) if self.good else vote
        ).otherwise(ABSTAIN)


# Expected ranges for prose in languages with space-delimited words.
PROSE_RULES = (
    Rule("plain_word_share", (0.6, 1), good=(0.85, 1)),
    Rule("letter_share", (0.78, 1), good=(0.9, 1)),
    Rule("short_word_share", (0.03, 0.9), good=(0.15, 0.65)),
    Rule("sentence_end_share", (0.002, 0.5), good=(0.02, 0.2)),
    Rule("word_length", (2.5, 12)),
    Rule("symbols_per_word", (0, 0.1)),
    Rule("doubled_marks_per_word", (0, 0.2)),
    Rule("capital_share", (0, 0.4)),
    Rule("digit_share", (0, 0.3)),
    Rule("long_word_share", (0, 0.1)),
    Rule("letterless_word_share", (0, 0.25)),
    Rule("stutter_share", (0, 0.15)),
    Rule("top_word_share", (0, 0.25)),
    Rule("repeat_word_share", (0, 0.4)),
    Rule("dup_line_share", (0, 0.5)),
)


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model: the rules, their accuracies when not abstaining, and the class prior for good texts."""

    rules: tuple[Rule, ...]
    accuracies: tuple[float, ...]
    good_share: float

    def posterior(self, counts: Column) -> Column:
        """Return the posterior probability that a text is good, given its counts."""
        weighted_votes = (
            rule.vote(counts) * float(_logit(accuracy))
            for rule, accuracy in zip(self.rules, self.accuracies)
        )
        return 1 / (
            1 + F.exp(-sum(weighted_votes, F.lit(float(_logit(self.good_share)))))
        )

    def keeps(self, counts: Column, min_posterior: float) -> Column:
        """Return whether a text passes the base filter and has a posterior of at least ``min_posterior``."""
        return ~fails_base_filter(counts) & (self.posterior(counts) >= min_posterior)


def fails_base_filter(counts: Column) -> Column:
    """Return whether a text is too short or too repetitive to keep, regardless of the rule votes."""
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def fit_label_model(
    counts_df: DataFrame, rules: Sequence[Rule] = PROSE_RULES
) -> LabelModel:
    """Estimate rule accuracies from all rows of ``counts_df``, which holds text counts in the struct ``counts``."""
    patterns_df = counts_df.groupBy(
        F.array(*(rule.vote(F.col("counts")) for rule in rules)).alias("votes")
    ).count()
    pattern_rows = sorted(
        collect_bounded(patterns_df, MAX_VOTE_PATTERNS, "patterns of votes")
    )
    votes = np.array([pattern for pattern, _ in pattern_rows]).reshape(
        len(pattern_rows), len(rules)
    )
    n_texts = np.array([count for _, count in pattern_rows], float)

    accuracies = np.full(len(rules), _PRIOR_ACCURACY)
    good_share = 0.5
    for _ in range(_ITERATIONS):
        n_good = n_texts / (
            1 + np.exp(-votes @ _logit(accuracies) - _logit(good_share))
        )
        n_correct = (
            n_good @ (votes == GOOD)
            + (n_texts - n_good) @ (votes == BAD)
            + _PRIOR_ACCURACY * _PRIOR_VOTES
        )
        accuracies = np.clip(
            n_correct / (n_texts @ (votes != ABSTAIN) + _PRIOR_VOTES), *_ACCURACY_RANGE
        )
        good_share = np.clip(
            (n_good.sum() + 1) / (n_texts.sum() + 2), *_GOOD_SHARE_RANGE
        )
    return LabelModel(tuple(rules), tuple(accuracies.tolist()), float(good_share))


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES, min_posterior: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, text ``counts``, ``base_failed``, ``kept``, ``posterior`` and ``objections`` for each row.

    ``objections`` lists the rules that voted bad. Null and empty texts have no words and fail the base filter. Null
    and duplicate ids are passed through, and each row counts once in the fit. Other columns are ignored, each text is
    read once without truncation, and empty input returns no rows.
    """
    counts_df = checkpoint(docs.select("doc_id", text_counts().alias("counts")))
    model = fit_label_model(counts_df, rules)
    counts = F.col("counts")
    return counts_df.withColumns(
        {
            "base_failed": fails_base_filter(counts),
            "kept": model.keeps(counts, min_posterior),
            "posterior": model.posterior(counts),
            "objections": F.array_compact(
                F.array(
                    *(F.when(rule.vote(counts) == BAD, rule.ratio) for rule in rules)
                )
            ),
        }
    )


def drop_low_quality_documents(
    docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES, min_posterior: float = 0.5
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns. Duplicate rows are kept or dropped together.

    Text counts are computed twice, once to fit and once to filter, to avoid shuffling the texts.
    """
    model = fit_label_model(docs.select(text_counts().alias("counts")), rules)
    return docs.filter(model.keeps(text_counts(), min_posterior))


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
