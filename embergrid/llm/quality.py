"""Quality rules, run as a cascade in which each rule evaluates only the documents that passed the previous ones.

Each rule's cost and rejection rate are profiled on a sample. Running independent filters in descending order of
rejections per unit cost is cheapest; the order never affects which documents are kept.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from embergrid.llm.batches import (
    Words,
    with_arrow_columns,
    map_slices,
    to_python_list,
    mix64,
    segment_sums,
    sanitize_text,
)

_WINDOW_WORDS = 8


class Measured:
    """A batch of texts with lazy metrics: `measured[name]` computes and caches one of `METRICS` on first access."""

    def __init__(
        self,
        texts: pa.Array,
        words: Words | None = None,
        cached_metrics: dict[str, np.ndarray] | None = None,
    ):
        self.texts = texts
        self._words = words
        self._known = cached_metrics or {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = METRICS[name](self)
        return self._known[name]

    @property
    def words(self) -> Words:
        if self._words is None:
            self._words = Words.of(self.texts)
        return self._words

    def only(self, mask: np.ndarray) -> "Measured":
        """Return the texts selected by `mask`, preserving their cached words and metrics."""
        cached_metrics = {name: values[mask] for name, values in self._known.items()}
        return Measured(
            self.texts.filter(mask),
            self._words and self._words.only(mask),
            cached_metrics,
        )


def _make_char_counter(pattern: str) -> Callable[[Measured], np.ndarray]:
    return lambda texts: texts.words.total(
        pc.count_substring_regex(texts.words.vocabulary, pattern)
    )


def _iter_nonblank_lines(texts: Measured) -> Iterator[list[bytes]]:
    for text in to_python_list(texts.texts.cast(pa.large_binary())):
        yield [line for line in text.split(b"\n") if line and not line.isspace()]


def _count_repeated_window_words(texts: Measured) -> np.ndarray:
    words = texts.words
    window_hashes, starts = words.windows(
        _WINDOW_WORDS, mix64(np.arange(1, len(words.vocabulary) + 1, dtype=np.uint64))
    )
    codes = (
        pa.array(window_hashes + words.owners()[starts].astype(np.uint64))
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    covered = np.zeros(len(words.ids), bool)
    for offset in range(_WINDOW_WORDS):
        covered[repeated_starts + offset] = True
    return segment_sums(covered, words.bounds)


def _count_consecutive_repeats(texts: Measured) -> np.ndarray:
    words = texts.words
    return segment_sums(
        (np.diff(words.ids, prepend=-1) == 0)
        & (np.diff(words.owners(), prepend=-1) == 0),
        words.bounds,
    )


# Text metrics available to rules. Words are delimited by ASCII whitespace; blank lines are not counted.
METRICS: dict[str, Callable[[Measured], np.ndarray]] = {
    "n_words": lambda texts: texts.words.counts(),
    "word_chars": lambda texts: texts.words.total(
        pc.utf8_length(texts.words.vocabulary)
    ),
    "n_symbols": _make_char_counter(r"[#*$%&|<>]"),
    "n_capitals": _make_char_counter(r"\p{Lu}"),
    "n_letter_words": lambda texts: texts.words.total(
        pc.match_substring_regex(texts.words.vocabulary, r"\p{L}")
    ),
    "n_lines": lambda texts: np.fromiter(
        map(len, _iter_nonblank_lines(texts)), np.int64
    ),
    "n_dup_lines": lambda texts: np.fromiter(
        (len(lines) - len(set(lines)) for lines in _iter_nonblank_lines(texts)),
        np.int64,
    ),
    "n_repeat_words": _count_repeated_window_words,
    "n_echoed_words": _count_consecutive_repeats,
}


class QualityRule(NamedTuple):
    """A named predicate that flags the texts to reject."""

    name: str
    rejects: Callable[[Measured], np.ndarray]


MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

RULES = (
    QualityRule("few_words", lambda m: m["n_words"] < MIN_WORDS),
    QualityRule(
        "repeated_passages",
        lambda m: 100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"],
    ),
    QualityRule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    QualityRule(
        "echoed_words", lambda m: 100 * m["n_echoed_words"] > 25 * m["n_words"]
    ),
    QualityRule("symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    QualityRule("shouting", lambda m: 100 * m["n_capitals"] > 30 * m["word_chars"]),
    QualityRule("few_letters", lambda m: 100 * m["n_letter_words"] < 70 * m["n_words"]),
    QualityRule(
        "word_length",
        lambda m: (m["word_chars"] < 2 * m["n_words"])
        | (m["word_chars"] > 15 * m["n_words"]),
    ),
)


class RuleProfile(NamedTuple):
    """Rejection count and CPU time of a rule run in isolation on a sample."""

    rule: QualityRule
    rejected: int
    seconds: float

    def rejections_per_second(self) -> float:
        """Return the rate smoothed by half a rejection, so rules with no sampled rejections are ordered by cost."""
        return (self.rejected + 0.5) / max(self.seconds, 1e-9)


def profile_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_fraction: float = 0.05,
    max_batches: int = 16,
) -> list[RuleProfile]:
    """Profile each rule on the executors against the same random sample and return the profiles in cascade order.

    Reading stops after `max_batches` batches of the sample, regardless of the table size.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rejected, seconds = [], []
            for rule in rules:
                start = time.thread_time()
                rejected.append(int(rule.rejects(Measured(batch["text"])).sum()))
                seconds.append(time.thread_time() - start)
            yield pa.record_batch({"rejected": [rejected], "seconds": [seconds]})

    sample = documents.sample(sample_fraction, seed=0).select(sanitize_text())
    batch_stats = map_slices(
        sample, profile_batches, "rejected array<bigint>, seconds array<double>"
    ).take(max_batches)
    profiles = [
        RuleProfile(
            rule,
            sum(stats.rejected[i] for stats in batch_stats),
            sum(stats.seconds[i] for stats in batch_stats),
        )
        for i, rule in enumerate(rules)
    ]
    return sorted(profiles, key=RuleProfile.rejections_per_second, reverse=True)


def run_cascade(
    documents: DataFrame, rules: Sequence[QualityRule], report: Sequence[str] = ()
) -> DataFrame:
    """Add `kept`, `rejected_by` (the first of `rules` to reject the text) and the metrics listed in `report`.

    Reported metrics are computed for every document and reused by the rules. Other metrics are computed only for
    documents that reach a rule that needs them.
    """
    rule_names = pa.array([rule.name for rule in rules] + [None], pa.string())

    def apply_rules(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            metrics, remaining_rows = Measured(texts), np.arange(len(texts))
            reported = [metrics[name] for name in report]
            first_failed_rule = np.full(len(texts), len(rules))
            for rule_index, rule in enumerate(rules):
                if len(remaining_rows) and (rejected := rule.rejects(metrics)).any():
                    first_failed_rule[remaining_rows[rejected]] = rule_index
                    metrics, remaining_rows = (
                        metrics.only(~rejected),
                        remaining_rows[~rejected],
                    )
            yield [
                *reported,
                first_failed_rule == len(rules),
                rule_names.take(first_failed_rule),
            ]

    result_schema = ", ".join(
        [*(f"{name} bigint" for name in report), "kept boolean", "rejected_by string"]
    )
    return with_arrow_columns(documents, sanitize_text(), result_schema, apply_rules)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
) -> DataFrame:
    """Apply `run_cascade` to the full `text` of every row, using the rule order from `profile_rules`.

    A null or empty text has no words, so its metrics are 0 and it is rejected. No other column is read, duplicate
    rows get the same result, and empty input gives empty output. Tied rules keep their given order. Because the
    order depends on timings, `rejected_by` may differ between runs for a text that fails several rules.
    """
    return run_cascade(
        documents, [profile.rule for profile in profile_rules(documents, rules)], report
    )
