"""Score the quality of texts by a vote of their nearest labelled neighbours.

Texts are described by their words, by short patterns of letter case, digits and signs, and by how
much they repeat themselves, weighted by TF-IDF and reduced by latent semantic analysis. The labelled
vectors are few enough to be broadcast. Each block of texts is multiplied with all of them,
which gives every cosine exactly, and the nearest ones vote with their similarity as weight.
What the latent space can't express of a text lowers its similarity to all of them, and a text that is
like no labelled one scores about one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_mart.llm.common import held_out, map_rows, table
from demand_mart.llm.words import word_hashes

#: Labelled texts that are kept at most (about), directions of the latent space, neighbours that vote.
SAMPLE, DIRECTIONS, NEIGHBOURS = 4_000, 48, 15
#: Terms are dealt by hash to so many places: patterns first, then words. Two more tell how much is repeated and how much is new.
PATTERNS, WORDS, REPEATS = 1022, 1024, 2
TERMS = PATTERNS + WORDS
#: The weight of a vote for one half, beside those of the neighbours.
DOUBT = 1.0
BLOCK = 256


def _character_classes() -> np.ndarray:
    """Lower-case letters and all beyond ASCII are one class, capitals, digits and line ends one each; signs stay apart."""
    out = np.zeros(256, np.uint32)
    for b in range(128):
        c = chr(b)
        out[b] = 1 if c.islower() else 2 if c.isupper() else 3 if c.isdigit() else 4 if c in "\r\n" else 5 if c.isspace() else b
    out[128:] = 1
    return out


CLASSES = _character_classes()


def term_counts(text: str) -> np.ndarray:
    """Counts of the patterns of three and five characters, of words, and of repeated and new passages."""
    data = np.frombuffer(b"\n" + text.encode() + b"\n\n\n\n\n\n\n", np.uint8)
    kinds = CLASSES[data]
    three = kinds[:-2] | kinds[1:-1] << 7 | kinds[2:] << 14
    five = three[:-2] * np.uint32(2654435761) ^ three[2:]
    terms = np.concatenate([three * np.uint32(2654435761), five * np.uint32(2246822519)]) >> np.uint32(12)
    counts = np.zeros(TERMS + REPEATS, np.float32)
    counts[:PATTERNS] = np.bincount(terms % PATTERNS, minlength=PATTERNS)
    counts[PATTERNS:TERMS] = np.bincount(word_hashes(text) & (WORDS - 1), minlength=WORDS)
    passages = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)[:-7]).view(np.uint64).ravel()
    new = len(np.unique(passages)) / max(1, len(passages))
    counts[TERMS:] = (1 - new) * len(data), new * len(data)
    return counts


@dataclass
class QualityModel:
    """The weight of each term, the latent space, and the labelled vectors in it."""

    weights: np.ndarray
    space: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Each text as a vector of length one, to which its words and everything else add half each."""
        out = np.sqrt(counts) * weights
        for own in (slice(PATTERNS, TERMS), np.r_[:PATTERNS, TERMS : TERMS + REPEATS]):
            out[:, own] /= np.maximum(np.linalg.norm(out[:, own], axis=1, keepdims=True), 1e-9)
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def place(self, counts: np.ndarray) -> np.ndarray:
        out = self.weighted(counts, self.weights) @ self.space
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The weighted share of neighbours with label 1, drawn to one half by DOUBT; without any labels, one half."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosines = self.weighted(counts, self.weights) @ self.space @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6).astype(np.float64) ** 4
        return ((votes * self.labels[nearest]).sum(1) + DOUBT / 2) / (votes.sum(1) + DOUBT)


def term_weights(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of each term over all of `docs`; each partition sends one row a term."""

    def rows(texts: Iterator[dict]) -> Iterator[tuple]:
        found, n = np.zeros(TERMS + REPEATS, np.int64), 0
        for row in texts:
            found += term_counts(row["text"] or "") > 0
            n += 1
        yield from enumerate([*found.tolist(), n])

    counted = map_rows(docs.select("text"), "term int, n long", rows).groupBy("term").agg(F.sum("n").alias("n"))
    found = np.zeros(TERMS + REPEATS + 1)
    for r in counted.toLocalIterator():
        found[r.term] = r.n
    return (1 + np.log((1 + found[-1]) / (1 + found[:-1]))).astype(np.float32)


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """A model from about `sample` labelled texts at most that are not held out, as many of each label as there are."""
    usable = labels.select("doc_id", "quality").filter(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    sizes = {r.quality: r["count"] for r in usable.groupBy("quality").count().collect()}
    weights = term_weights(docs)
    if not sizes:
        return QualityModel(weights, np.zeros((TERMS + REPEATS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    part = F.create_map(*(F.lit(x) for label, n in sizes.items() for x in (label, min(1.0, sample / 2 / n))))
    picked = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part[F.col("quality")] * 1_000_000)

    def rows(texts: Iterator[dict]) -> Iterator[tuple]:
        for row in texts:
            yield row["quality"], term_counts(row["text"] or "").tobytes()

    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("quality", "text")  # `sample` rows at most
    found = sorted((r.quality, bytes(r.counts)) for r in map_rows(texts, "quality int, counts binary", rows).toLocalIterator())
    counts = np.frombuffer(b"".join(c for _, c in found), np.float32).reshape(-1, TERMS + REPEATS)
    terms = QualityModel.weighted(counts, weights)
    _, directions = np.linalg.eigh(terms.T @ terms)
    model = QualityModel(weights, directions[:, ::-1][:, :DIRECTIONS].astype(np.float32), np.zeros(0), np.asarray([q for q, _ in found], np.float64))
    model.vectors = model.place(counts)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per row of `docs`: doc_id, held_out, the score from 0 to 1 and the label it predicts.

    Only the text is scored; a null one counts as empty. Every row gives a row, also one with
    a null or repeated id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(texts: Iterator[dict]) -> Iterator[tuple]:
        while some := list(islice(texts, BLOCK)):
            scores = shared.value.scores(np.stack([term_counts(row["text"] or "") for row in some]))
            for row, score in zip(some, scores.tolist(), strict=True):
                score = min(1.0, max(0.0, score))
                yield row["doc_id"], row["held_out"], score, int(score >= 0.5)

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    return map_rows(texts, f"doc_id {kind}, held_out boolean, score double, predicted int", rows)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels that are not held out."""
    docs = table(spark, root, "documents")
    return score_quality(docs, learn_quality(docs, table(spark, root, "labels")))
