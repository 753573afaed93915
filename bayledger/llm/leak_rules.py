"""Criteria for detecting leaked benchmark items in a text, and lower bounds on their scores."""

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from bayledger.llm.arrays import find_runs
from bayledger.llm.words import grams

# Items are indexed by word bigrams.
TERM_PATTERN = (0, 1)


@dataclass(frozen=True)
class MatchConfig:
    """Passage scoring parameters and leak detection thresholds.

    Passages are ``passage_words`` words long and overlap by ``passage_overlap`` words.

    A word in an item is matched if it belongs to an n-gram of ``gram_words`` words that also occurs
    in the text, within a window of one passage length plus twice the item length. An item has
    leaked if the matched words make up at least ``min_overlap`` of the whole item, its question or
    its answer and number at least ``min_words``, or if ``run_words`` consecutive words match. An
    item shorter than ``min_words`` has leaked if the text contains all of it verbatim.
    """

    k1: float = 1.2
    b: float = 0.75
    passage_words: int = 96
    passage_overlap: int = 24
    gram_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 8
    run_words: int = 13

    def __post_init__(self) -> None:
        sizes = [
            len(TERM_PATTERN),
            self.gram_words,
            self.min_words,
            self.passage_overlap,
        ]
        if sizes != sorted(sizes) or 2 * self.passage_overlap > self.passage_words:
            raise ValueError(
                "need 2 <= gram_words <= min_words <= overlap <= half a passage"
            )


class BenchmarkItem:
    """A benchmark item as word hashes, of which the first ``question_words`` form the question."""

    def __init__(self, words: np.ndarray, question_words: int, config: MatchConfig):
        self._words = words
        self._question_words = question_words
        self._rules = config
        self.width = config.gram_words if len(words) >= config.min_words else len(words)
        self.grams = self._hashed(range(self.width))

    def least_score(self, weights: dict[int, float]) -> float:
        """Return a lower bound on the best passage score of any leak, given weights by term hash.

        Every n-gram of a leak is fully contained in some passage. The bound is the lowest score at
        which the n-grams scoring no higher are enough to form a leak, so every leak must include
        an n-gram that scores at least that much.
        """
        terms = sliding_window_view(self._hashed(TERM_PATTERN), self.width - 1).tolist()
        scores = np.array(
            [sum(map(weights.get, set(ngram_terms))) for ngram_terms in terms]
        )
        thresholds = np.unique(scores)

        def is_leak_at(threshold: float) -> bool:
            return self._is_leak(self._overlap(self.grams[scores <= threshold]))

        return thresholds[bisect_left(thresholds[:-1], True, key=is_leak_at)] * (
            1 - 1e-9
        )

    def verify(self, positions: np.ndarray, text_ngrams: np.ndarray) -> dict | None:
        """Return overlap metrics for the largest leak in a text, or None if there is no leak.

        ``positions`` holds the position of each of ``text_ngrams`` and must be in ascending order.
        """
        in_item = np.isin(text_ngrams, self.grams)
        positions = positions[in_item]
        text_ngrams = text_ngrams[in_item]
        if not len(text_ngrams) or not self._is_leak(
            full_text_mask := self._overlap(text_ngrams)
        ):
            return None
        window_size = self._rules.passage_words + 2 * len(self._words)
        stops = np.searchsorted(
            positions, positions + window_size - self.width, "right"
        )
        best_mask = np.zeros_like(full_text_mask)
        for start in find_runs(stops)[0]:
            window_mask = self._overlap(text_ngrams[start : stops[start]])
            if window_mask.sum() > best_mask.sum() and self._is_leak(window_mask):
                best_mask = window_mask
            if best_mask.sum() == full_text_mask.sum():
                break
        question, answer = np.split(best_mask, [self._question_words])
        metrics = {
            "question_overlap": question.mean() if len(question) else None,
            "answer_overlap": answer.mean() if len(answer) else None,
            "longest_run": _longest_run(best_mask),
        }
        return metrics if best_mask.any() else None

    def _hashed(self, pattern: tuple[int, ...] | range) -> np.ndarray:
        return grams(self._words, np.array([len(self._words)]), pattern)[0].view(
            np.int64
        )

    def _overlap(self, text_ngrams: np.ndarray) -> np.ndarray:
        return np.convolve(np.isin(self.grams, text_ngrams), np.ones(self.width)) > 0

    def _is_leak(self, match_mask: np.ndarray) -> bool:
        config = self._rules
        parts = [match_mask, *np.split(match_mask, [self._question_words])]
        meets_threshold = (
            part.sum() >= max(config.min_words, config.min_overlap * len(part))
            for part in parts
        )
        return (
            match_mask.all()
            or any(meets_threshold)
            or _longest_run(match_mask) >= config.run_words
        )


def _longest_run(mask: np.ndarray) -> int:
    starts, lengths = find_runs(mask)
    return lengths[mask[starts]].max(initial=0)
