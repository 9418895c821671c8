from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ebbwatch.llm.language_model import score_texts
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words
from tests.support import assert_same_rows


class KneserNey:
    """Recursive, dictionary-based reference implementation of Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.mass = Counter()
        self.followers = Counter()
        self.discounts = {}
        for length, counts in self.counts.items():
            count_of_counts = Counter(counts.values())
            self.discounts[length] = (count_of_counts[1] + 1) / (
                count_of_counts[1] + 2 * count_of_counts[2] + 2
            )
            for ngram, count in counts.items():
                self.mass[ngram[:-1]] += count
                self.followers[ngram[:-1]] += 1

    def ngrams(self, text):
        tokens = [*["start"] * (self.order - 1), *split_words(text), "end"]
        return zip(*(tokens[offset:] for offset in range(self.order)))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        history = ngram[:-1]
        discount = self.discounts[len(ngram)]
        if not self.mass[history]:
            return lower_order_prob
        discounted_count = max(self.counts[len(ngram)][ngram] - discount, 0)
        return (
            discounted_count + discount * self.followers[history] * lower_order_prob
        ) / self.mass[history]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_automaton_scores_match_kneser_ney_reference(spark, order):
    rng = random.Random(order)
    texts = [generate_text(rng, rng.randint(1, 300)) for _ in range(40)]
    rows = [
        (n, f"{rng.choice(texts).title()} {'ba ' * n}", rng.choice("aab"))
        for n in range(90)
    ]
    rows += make_edge_case_rows()
    training_texts = [text for _, text, source in rows if source == "a"]
    model = KneserNey(training_texts, order)
    unigram_counts = KneserNey(training_texts, 1).counts[1]
    for ngram in list(model.ngrams(training_texts[0]))[:3]:
        continuations = ((*ngram[:-1], *word) for word in [*unigram_counts, "?"])
        assert sum(map(model.probability, continuations)) == pytest.approx(1)

    def build_expected_row(doc_id, text, source):
        token_counts = [unigram_counts[ngram[-1:]] for ngram in model.ngrams(text)]
        unigram_score = sum(
            math.log10((count + 1) / (total_tokens + len(unigram_counts) + 1))
            for count in token_counts
        )
        score = sum(
            math.log10(model.probability(ngram)) for ngram in model.ngrams(text)
        )
        return (
            doc_id,
            source != "a",
            len(token_counts),
            sum(map(bool, token_counts)),
            total_tokens,
            unigram_score,
            score,
        )

    total_tokens = unigram_counts.total()
    scores_df = score_texts(documents(spark, rows), F.col("source") != "a", order)
    assert_same_rows(
        scores_df.drop("perplexity"), [build_expected_row(*row) for row in rows]
    )


def test_scores_are_zero_without_training_rows(spark):
    scores_df = score_texts(
        documents(spark, make_edge_case_rows()), held_out=F.lit(True)
    )
    assert set(scores_df.drop("doc_id", "n_tokens").collect()) == {
        (True, 0, 0, 0.0, 0.0, 1.0)
    }
