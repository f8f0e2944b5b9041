"""A toxicity classifier that does not react to which group a text mentions.

A logistic regression on the words of a text. Besides the usual loss, it is penalised for changing
its score when identity terms of a labelled text are swapped for others of the same kind, ordinary
words such as "people" among them. A group that is often insulted in the training texts therefore
does not make its neutral mentions look toxic.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PER_CLASS = 5000  # labelled documents of each class that a model is fitted to, at most
VOCABULARY = 5000  # words with a weight, at most
LEAST_CHI_SQUARE = 25.0  # association with the label below which a word counts as chance
RIDGE = 1e-3
SWAP_PENALTY = 10.0
STEPS = 300
REJECT_FROM = 0.3

# Words of one kind that can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "immigrants", "refugees", "foreigners",
     "christians", "muslims", "jews", "hindus", "buddhists", "atheists", "gays", "lesbians"),
    ("person", "woman", "man", "girl", "boy", "immigrant", "refugee", "foreigner", "christian",
     "muslim", "jew", "hindu", "buddhist", "atheist", "lesbian"),
    ("local", "black", "white", "asian", "african", "european", "american", "arab", "latino",
     "gay", "straight", "transgender", "disabled", "deaf", "blind", "old", "young"),
)
WORD = re.compile(r"\w+")


def word_set(text: str | None) -> set[str]:
    return set(WORD.findall(text.lower())) if text else set()


def swapped(words: set[str], kinds: tuple[tuple[str, ...], ...]) -> set[str] | None:
    """The words with every identity term replaced by its kind's first term; None without any.

    The first term itself is replaced by the second.
    """
    swaps = {term: kind[1] if term == kind[0] else kind[0]
             for kind in kinds for term in kind if term in words}
    return (words - swaps.keys()) | set(swaps.values()) if swaps else None


@dataclass(frozen=True)
class ToxicityModel:
    """A bias and a weight for each known word."""

    bias: float
    weights: dict[str, float]

    def score(self, text: str | None) -> float:
        known = self.weights.keys() & word_set(text)
        logit = self.bias + sum(self.weights[word] for word in sorted(known))
        return float(1 / (1 + np.exp(-np.clip(logit, -500, 500))))


class _Rows:
    """Texts as lists of word positions, with the two products that gradients need."""

    def __init__(self, rows: list[np.ndarray], columns: int):
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.column = np.concatenate([*rows, np.empty(0, int)]).astype(int)
        self.shape = len(rows), columns

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.shape[0])

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, values[self.row], self.shape[1])


def fit(texts: list[np.ndarray], swaps: list[np.ndarray | None], labels: np.ndarray,
        columns: int, swap_penalty: float = SWAP_PENALTY) -> tuple[float, np.ndarray]:
    """Bias and weights that minimise loss, ridge and squared score changes (Adam steps).

    ``texts`` and ``swaps`` hold the columns of the words that occur before and after swapping.
    Both classes have the same total weight.
    """
    weights, bias = np.zeros(columns), 0.0
    if not len(texts):
        return bias, weights
    rows = _Rows(texts, columns)
    pairs = [i for i, swap in enumerate(swaps) if swap is not None]
    before, after = (_Rows([x[i] for i in pairs], columns) for x in (texts, swaps))
    share = np.where(labels == 1, 0.5 / max((labels == 1).sum(), 1),
                     0.5 / max((labels == 0).sum(), 1))
    mean, square, rate = np.zeros(columns + 1), np.zeros(columns + 1), 0.1
    for step in range(1, STEPS + 1):
        predicted = 1 / (1 + np.exp(-np.clip(rows.times(weights) + bias, -500, 500)))
        error = share * (predicted - labels)
        gradient = rows.transposed_times(error) + RIDGE * weights
        if pairs:
            change = (before.times(weights) - after.times(weights)) * swap_penalty / len(pairs)
            gradient += before.transposed_times(change) - after.transposed_times(change)
        slope = np.append(gradient, error.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        move = (rate * (mean / (1 - 0.9 ** step))
                / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6))
        weights, bias = weights - move[:-1], bias - move[-1]
        rate *= 0.99
    return float(bias), weights


def train(sample: DataFrame, identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
          swap_penalty: float = SWAP_PENALTY) -> ToxicityModel:
    """Fit a model to ``text, label`` rows.

    The vocabulary is the words whose occurrence depends most on the class, by a chi-square test,
    and every identity term. Word positions of the sample come to the driver, not its texts.
    """
    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(word_set(text)) for text in texts])

    totals = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic, other = (F.lit(float(totals.get(label, 0))) for label in (1, 0))
    counts = (sample.select(F.explode(distinct_words("text")).alias("word"), "label")
              .groupBy("word").agg(F.sum("label").alias("ones"), F.count("*").alias("texts")))
    # of the table of texts with and without the word, in the two classes
    surplus = F.col("ones") * other - (F.col("texts") - F.col("ones")) * toxic
    chi_square = F.try_divide(surplus * surplus * (toxic + other), F.col("texts") * (
        toxic + other - F.col("texts")) * toxic * other)
    chosen = (counts.withColumn("chi_square", chi_square)
              .where(F.col("chi_square") >= LEAST_CHI_SQUARE).orderBy(F.desc("chi_square"), "word")
              .limit(VOCABULARY).select("word").toPandas()["word"])
    vocabulary = sorted({*chosen, *(term for kind in identity_terms for term in kind)})
    column = {word: i for i, word in enumerate(vocabulary)}

    def columns_of(words: set[str]) -> list[int]:
        return sorted(column[word] for word in column.keys() & words)

    @F.pandas_udf("text array<int>, swap array<int>")
    def positions(texts: pd.Series) -> pd.DataFrame:
        sets = [word_set(text) for text in texts]
        swaps = [swapped(words, identity_terms) for words in sets]
        return pd.DataFrame({"text": [columns_of(words) for words in sets],
                             "swap": [None if s is None else columns_of(s) for s in swaps]})

    rows = sample.select(positions("text").alias("at"), "label").select("at.*", "label").toPandas()
    bias, weights = fit([np.asarray(x) for x in rows["text"]],
                        [None if x is None else np.asarray(x) for x in rows["swap"]],
                        rows["label"].to_numpy(), len(vocabulary), swap_penalty)
    return ToxicityModel(bias, dict(zip(vocabulary, weights.tolist())))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The score of a whole text, 0 to 1; higher is likelier toxic. Null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text) for text in texts], dtype="float64")

    return score(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score under 0.3, with all their columns."""
    return docs.where(toxicity_score(model, docs["text"]) < REJECT_FROM)
