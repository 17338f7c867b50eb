"""Document quality scoring by weak supervision: rules vote or abstain, and a label model weights their votes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from landfall.llm.text_signals import compute_text_signals
from landfall.runtime import materialize


@dataclass(frozen=True)
class Rule:
    """A labelling function that votes on the ratio of two SQL expressions over `compute_text_signals` columns.

    It abstains when the ratio is between its two thresholds, or the denominator ``whole`` is below ``least_whole``.
    """

    part: str
    good_below: float
    bad_above: float
    whole: str = "n_words"
    least_whole: int = 20

    def vote(self) -> Column:
        denominator = F.expr(self.whole)
        ratio = F.when(
            denominator >= self.least_whole,
            F.try_divide(F.expr(self.part), denominator),
        )
        vote = (
            F.when(ratio > self.bad_above, BAD)
            .when(ratio < self.good_below, GOOD)
            .otherwise(ABSTAIN)
        )
        return vote.cast("tinyint")


PROSE_RULES = {
    "symbols": Rule("n_symbols", 0.03, 0.15),
    "letterless_words": Rule("n_letterless_words", 0.1, 0.3),
    "odd_words": Rule("n_words - n_plain_words", 0.15, 0.35),
    "noisy_words": Rule("n_noisy_words", 0.03, 0.15),
    "capitals": Rule("n_capital_words", 0.1, 0.35),
    "word_length": Rule("word_chars", 8, 12),
    "echoes": Rule("n_echo_words", 0.05, 0.2),
    "dominant_word": Rule("n_top_word", 0.12, 0.3),
    "repeated_phrases": Rule("n_repeat_words", 0.2, 0.7),
    "repeated_lines": Rule("n_dup_lines", 0.1, 0.6, whole="n_lines", least_whole=4),
}


def score_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = PROSE_RULES, threshold: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """Fit a label model on all of ``docs`` without labels, and return the scored rows and the model.

    Each row has the `compute_text_signals` columns, its ``votes`` in rule order, the posterior probability
    ``quality`` that it is good, and ``kept`` if that is at least ``threshold``. No rule is a hard filter:
    a bad vote is weighted by the estimated reliability of its rule.

    When all rules abstain, as on a null or empty text, the quality is the prior: the fraction of good
    documents in the corpus. Texts are never truncated. Null ids pass through, duplicate rows are each
    counted and returned, other columns are ignored, and empty input gives empty output.
    """
    votes = F.array(*(rule.vote() for rule in rules.values()))
    with_votes = materialize(compute_text_signals(docs)).withColumn("votes", votes)
    model = LabelModel.fit(with_votes, len(rules))
    scored = with_votes.withColumn("quality", model.posterior(F.col("votes")))
    return scored.withColumn("kept", F.col("quality") >= threshold), model
