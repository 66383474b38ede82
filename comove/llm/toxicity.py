"""Toxic passages: maximum-scoring segments over token log-odds."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comove.llm.common import in_rows_of, map_batches, saved

# Besides whole words, their first letters count as tokens, written with a hyphen.
STEMS = (4, 6)
# The score of every token that is not telling.
OTHER = -0.3
LEAST_Z = 3.0
LEAST_ODDS = 1.0
MOST_CHANCE = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of telling tokens and the calibration of the segments that they form.

    In clean text, segments of score s or more are expected ``rate * exp(-decay * s)``
    times per word.  ``bias`` and ``slope`` turn the surprise of a text's best segment
    into a probability.
    """

    log_odds: dict[str, float]
    decay: float = 1.0
    rate: float = 1.0
    bias: float = 0.0
    slope: float = 0.0


def _tokens(text: Column) -> Column:
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))
    stems = [
        F.transform(F.filter(words, lambda w: F.length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("-")))
        for n in STEMS
    ]
    return F.array_remove(F.array_distinct(F.concat(words, *stems)), "")


def token_log_odds(labelled: DataFrame, prior: float = 100.0) -> tuple[dict[str, float], float]:
    """Tokens that mark toxic texts, with their log-odds, and the decay of chance segments.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1).  A token's log-odds compare the
    texts of both classes that hold it.  Its Dirichlet prior adds ``prior`` texts to
    each class, of which as many hold the token as of all texts.  Only tokens whose
    log-odds are ``LEAST_Z`` standard errors above zero count, with one error taken off,
    and only if ``LEAST_ODDS`` remain: longer texts hold more of any word.
    """
    tokens = labelled.select("toxic", _tokens(F.col("text")).alias("tokens"))
    totals = tokens.agg(F.sum("toxic"), F.sum(1 - F.col("toxic")), F.sum((1 - F.col("toxic")) * F.size("tokens"))).first()
    n_toxic, n_clean, clean_tokens = (float(x or 0) for x in totals)
    if not n_toxic or not n_clean:
        return {}, 1.0
    counts = tokens.select("toxic", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")
    )
    share = (F.col("t") + F.col("c")) * (prior / (n_toxic + n_clean))
    toxic, clean = F.col("t") + share, F.col("c") + share
    odds = F.log(toxic / (n_toxic + prior)) - F.log(clean / (n_clean + prior))
    rated = counts.where("t >= 3").select("token", odds.alias("odds"), F.sqrt(1 / toxic + 1 / clean).alias("error"), clean.alias("clean"))
    telling = rated.where(
        (F.col("odds") > LEAST_Z * F.col("error")) & (F.col("odds") - F.col("error") >= LEAST_ODDS)
    ).collect()
    scores = np.array([r["odds"] - r["error"] for r in telling])
    chance = np.array([r["clean"] for r in telling]) / max(clean_tokens, 1.0)
    low, high = 0.0, 5.0
    for _ in range(50):  # where the mean of exp(decay * score) over clean tokens is 1
        decay = (low + high) / 2
        mean = chance @ np.exp(decay * scores) + (1 - chance.sum()) * math.exp(decay * OTHER)
        low, high = (decay, high) if mean < 1 else (low, decay)
    return {r["token"]: float(s) for r, s in zip(telling, scores)}, low


def maximal_segments(scores: np.ndarray, other: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a token sequence as (start, end, score), in one pass.

    ``scores`` holds NaN for tokens that have the common negative score ``other``.
    The pass visits only the other tokens: what lies between two of them lowers the
    running total by their distance.
    """
    done: list[tuple[int, int, float]] = []
    # Segments that may still grow: start, end, total before, total after, and the place of the
    # nearest one to the left with a lower total before it (-1: none, so all to the left are final).
    open_: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for i in np.flatnonzero(~np.isnan(scores)).tolist():
        before = total + other * (i - at)
        total, at = before + float(scores[i]), i + 1
        if total <= before:
            continue
        start, low, j = i, before, len(open_) - 1
        while True:
            while j >= 0 and open_[j][2] >= low:
                j = open_[j][4]
            if j < 0:
                done += [(a, b, top - bottom) for a, b, bottom, top, _ in open_]
                open_ = []
            elif open_[j][3] < total:  # the segment found and all after it become one
                start, low, link = open_[j][0], open_[j][2], open_[j][4]
                del open_[j:]
                j = link
                continue
            open_.append((start, i + 1, low, total, j))
            break
    return done + [(a, b, top - bottom) for a, b, bottom, top, _ in open_]


class _Scorer:
    """Scores words by the model (NaN: not telling) and remembers the last ones, up to a bound."""

    def __init__(self, model: ToxicityModel):
        self.model, self.known = model, {}

    def __call__(self, word: str) -> float:
        value = self.known.get(word)
        if value is None:
            parts = "".join(c if c.isalpha() else " " for c in word.lower()).split()
            forms = [*parts, *(part[:n] + "-" for part in parts for n in STEMS if len(part) > n)]
            value = max((self.model.log_odds[f] for f in forms if f in self.model.log_odds), default=math.nan)
            if len(self.known) > 400_000:
                self.known.clear()
            self.known[word] = value
        return value


def best_segments(text: str, scorer: _Scorer) -> tuple[int, list[tuple[int, int, float]]]:
    """The number of words and all maximal-scoring segments of them."""
    words = text.split()
    return len(words), maximal_segments(np.fromiter(map(scorer, words), np.float64, len(words)), OTHER)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability of being toxic, and the toxic passages, of every text.

    Returns ``doc_id``, ``score``, ``surprise``, ``n_words``, ``n_segments`` and
    ``passages`` (first word, end, score): the segments that a clean text of this
    length would show with a chance of at most ``MOST_CHANCE``.  ``surprise`` is minus the
    logarithm of the best segment's expected number, 0 without one.  A null or empty
    text has no passage and the lowest score.  Rows are scored one by one.
    """

    def rate_text(text: str, scorer: _Scorer):
        n_words, segments = best_segments(text, scorer)
        expected = math.log(model.rate * max(n_words, 1))
        rated = [(a, b, s, model.decay * s - expected) for a, b, s in segments]
        passages = [{"start": a, "end": b, "score": s} for a, b, s, x in rated if x > -math.log(MOST_CHANCE)]
        return max([0.0, *(x for *_, x in rated)]), n_words, len(segments), passages

    def rate(batches):
        scorer = _Scorer(model)
        for batch in batches:
            for part in in_rows_of(batch, 1000):
                rows = [rate_text(text.as_py() or "", scorer) for text in part.column(1)]
                surprise = np.array([r[0] for r in rows], np.float64)
                chance = 1 / (1 + np.exp(-(model.bias + model.slope * surprise)))
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
                counts = [pa.array([r[i] for r in rows], pa.int64()) for i in (1, 2)]
                columns = [part.column(0), pa.array(chance), pa.array(surprise), *counts, pa.array([r[3] for r in rows], kind)]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = (
        "doc_id long, score double, surprise double, n_words long, n_segments long, "
        "passages array<struct<start:int,end:int,score:double>>"
    )
    names = ["doc_id", "score", "surprise", "n_words", "n_segments", "passages"]
    return map_batches(docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text"), rate, schema)


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn token scores and their calibration from ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    Without rows of both classes nothing is known to be toxic, and every text gets a score near 0.
    """
    log_odds, decay = token_log_odds(labelled)
    raw = ToxicityModel(log_odds, decay)
    rated = saved(score_toxicity(labelled, raw).join(labelled.select("doc_id", "toxic").distinct(), "doc_id"))
    clean = rated.where("toxic = 0").agg(F.sum("n_segments"), F.sum("n_words")).first()
    rate = ((clean[0] or 0) + 0.5) / ((clean[1] or 0) + 1.0)
    surprise = F.when(F.col("n_segments") > 0, F.greatest(F.lit(0), F.col("best") - F.log(F.lit(rate) * F.greatest("n_words", F.lit(1)))))
    # The first scoring took a rate of 1, so its surprise is short by the logarithm of the words.
    best = F.col("surprise") + F.log(F.greatest("n_words", F.lit(1)))
    table = (
        rated.withColumn("best", F.when(F.col("surprise") > 0, best).otherwise(0))
        .select("toxic", F.round(F.coalesce(surprise, F.lit(0.0)), 1).alias("x"))
        .groupBy("x", "toxic")
        .count()
        .collect()
    )
    if len({r["toxic"] for r in table}) < 2:
        return ToxicityModel({}, bias=-10.0)
    bias, slope = fit_logistic(*(np.array([float(r[c]) for r in table]) for c in ("x", "toxic", "count")))
    return ToxicityModel(log_odds, decay, rate, bias, slope)


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Bias and slope of a logistic curve through weighted points, slightly shrunk towards 0."""
    at = np.zeros(2)
    design = np.stack([np.ones(len(x)), x], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ at))
        gradient = design.T @ (weight * (y - p)) - 0.01 * at
        curvature = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        at = at + np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return float(at[0]), float(at[1])
