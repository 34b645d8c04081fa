"""Filter documents with a fixed base rule, followed by a decision list learned from labels."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from songmart.llm.columns import let, text_or_empty, unwrap_rows, wrap_rows
from songmart.llm.decision_list import Rule, first_match, learn_rules
from songmart.llm.joins import bloom_prefilter
from songmart.llm.text_statistics import COUNT_FIELDS, ratio_features, text_counts
from songmart.storage.scratch import Scratch


@dataclass(frozen=True)
class QualityRules:
    """Rules for rejecting low-quality text, in evaluation order.

    The base rule runs first. It rejects texts with fewer than `min_words` words, or with more than
    `max_repeated_percent` of their words in repeats. The `learned` rules run next.

    Applying the rules reads each full text once and needs no shuffle. Null text has zero words.
    Duplicate rows each get the same verdict. Other columns pass through, unless an output column
    has the same name.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    learned: tuple[Rule, ...] = ()

    def learn(self, docs: DataFrame, labels: DataFrame) -> "QualityRules":
        """Return a copy with rules learned to reject `docs` of quality 0 that pass the base rule.

        Uses all `labels(doc_id, quality)` except rows containing nulls. If a document has several
        labels, the lowest is used. No rules are learned unless both classes are present.

        Counts for possibly labelled texts are computed before the join, so no text is shuffled.
        """
        counts = col("counts")
        quality = col("quality")
        with Scratch(docs.sparkSession) as scratch:
            candidates = bloom_prefilter(docs, labels, "doc_id")
            doc_counts = scratch.keep(
                candidates.select("doc_id", _text_counts_column().alias("counts"))
            )
            doc_labels = labels.groupBy("doc_id").agg(F.min(quality).alias("quality"))
            examples = doc_counts.filter(~self._base_fails(counts)).join(
                doc_labels, "doc_id"
            )
            rules = learn_rules(
                examples, ratio_features(counts), target=quality == 0, key=col("doc_id")
            )
        return replace(self, learned=tuple(rules))

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Add `COUNT_FIELDS`, `base_failed`, `kept` and `rejected_by` (the rule) to every row."""
        counts = col("counts")
        evaluated = wrap_rows(docs, counts=_text_counts_column()).select(
            "row",
            "counts.*",
            self._base_fails(counts).alias("base_failed"),
            self._rejected_by(counts).isNull().alias("kept"),
            self._rejected_by(counts).alias("rejected_by"),
        )
        return unwrap_rows(
            evaluated, *COUNT_FIELDS, "base_failed", "kept", "rejected_by"
        )

    def kept(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass all rules, unchanged."""
        return docs.filter(let(_text_counts_column(), self._rejected_by).isNull())

    def _base_fails(self, counts: Column) -> Column:
        num_words = counts["n_words"]
        num_repeated = counts["n_repeat_words"]
        return (num_words < self.min_words) | (
            100 * num_repeated > self.max_repeated_percent * num_words
        )

    def _rejected_by(self, counts: Column) -> Column:
        matched_rule = first_match(self.learned, ratio_features(counts))
        return when(self._base_fails(counts), "base rule").otherwise(matched_rule)


def _text_counts_column() -> Column:
    return text_counts(text_or_empty())
