"""Tell good documents from bad with a regularised quadratic discriminant over text statistics.

Each text becomes a few shares and lengths on a log scale.  Class means and covariances come from
distributed sums over the labelled documents; the covariances are shrunk towards the pooled one
and a multiple of the identity.  A score compares the two Gaussian log densities, that is
Mahalanobis distances through Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.words import BASE, Words, add_columns, group_starts, mix
from barforge.session import materialize

FEATURES = (
    "words", "word_length", "symbols", "punctuation", "digits", "capitals", "repeated_words", "stuttered_words",
    "repeated_triples", "words_a_line",
)
ACCEPTED = 0.7
#: How much of a class covariance comes from the pooled one, and how much of that from the identity.
TO_POOLED = 0.3
TO_IDENTITY = 0.05
#: Added to every variance, so that classes whose texts are all alike can be compared too.
LEAST_VARIANCE = 1e-6
LEAST_SHARE = 0.003
#: Log odds are divided by this: the statistics are not as independent as Gaussian densities assume.
SOFTNESS = 4.0


def flags(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


SYMBOLS = flags(b"#*$%&|<>!@^~_=+{}[]\\")
PUNCTUATION = flags(b".,;:?'\"()-/")
DIGITS = flags(b"0123456789")
CAPITALS = flags(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def repeated_share(values: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """For each text, the share of its values that equal an earlier one."""
    keys = np.sort(mix(values + owner.astype(np.uint64) * np.uint64(BASE)) >> np.uint64(24) | owner.astype(np.uint64) << np.uint64(40))
    total = np.bincount(owner, minlength=texts)
    distinct = np.bincount((keys[group_starts(keys)] >> np.uint64(40)).astype(np.int64), minlength=texts)
    return (total - distinct) / np.maximum(total, 1)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of transformed statistics for each text; a null text counts as empty."""
    words = Words(texts)
    n, hashes, owner = len(texts), words.hashes(), words.owner()
    letters = words.per_text(words.solid & ((words.data & 0xC0) != 0x80))
    count, characters = np.maximum(words.counts, 1), np.maximum(letters, 1)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    at, triples = words.windows(3, hashes)
    shares = [
        *(words.per_text(kind[words.data]) / characters for kind in (SYMBOLS, PUNCTUATION, DIGITS, CAPITALS)),
        # long texts repeat more of their words: compare with the root of the length
        repeated_share(hashes, owner, n) / np.sqrt(np.log(count + 2)),
        np.bincount(owner[again], minlength=n) / count,
        repeated_share(triples, np.searchsorted(words.first, at, "right") - 1, n),
    ]
    lines = words.per_text(words.data == 10) + 1
    return np.column_stack([np.log1p(words.counts), np.log(letters + 1) - np.log(count), *(np.log(s + LEAST_SHARE) for s in shares), np.log1p(words.counts / lines)])


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors and log weights; without both classes every score is the prior."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray
    prior: float

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> Discriminant:
        """From each class's number of texts, sums and sums of products of their statistics."""
        size = sums.shape[1]
        prior = (counts[1] + 1) / (counts.sum() + 2)
        if counts.min() < 2:
            return cls(np.zeros((2, size)), np.zeros((2, size, size)), np.zeros(2), prior)
        means = sums / counts[:, None]
        own = products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        pooled = np.average(own, axis=0, weights=counts)
        pooled = (1 - TO_IDENTITY) * pooled + TO_IDENTITY * np.trace(pooled) / size * np.eye(size)
        cholesky = np.linalg.cholesky((1 - TO_POOLED) * own + TO_POOLED * pooled + LEAST_VARIANCE * np.eye(size))
        logs = np.log(np.diagonal(cholesky, axis1=1, axis2=2)).sum(1)
        return cls(means, np.linalg.inv(cholesky), -logs, prior)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1, higher where class 1 is likelier."""
        density = [o - (((rows - m) @ f.T) ** 2).sum(1) / 2 for m, f, o in zip(self.means, self.factors, self.offsets)]
        odds = (density[1] - density[0]) / SOFTNESS + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit_discriminant(labelled: DataFrame) -> Discriminant:
    """Fit on all rows with `statistics` and a `label` of 0 or 1."""
    size = len(FEATURES)
    value = [F.element_at("statistics", i + 1) for i in range(size)]
    sums = [F.sum(v) for v in value] + [F.sum(value[i] * value[j]) for i in range(size) for j in range(i, size)]
    counts, first, second = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for row in labelled.where("label in (0, 1)").groupBy("label").agg(F.count("*"), *sums).collect():
        label, counts[row[0]], first[row[0]] = row[0], row[1], row[2 : 2 + size]
        upper = np.zeros((size, size))
        upper[np.triu_indices(size)] = row[2 + size :]
        second[label] = upper + np.triu(upper, 1).T
    return Discriminant.fit(counts, first, second)


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """doc_id, held_out, score and predicted for each document.

    labels holds doc_id and label; only rows where `learn` holds, an expression over doc_id, are
    fitted on, and null labels are ignored.  Empty and null texts are scored like any other.
    Rows that repeat an id are scored each.  Without at least two labels of both classes every score is the
    share of class 1, as it nearly is if all labelled texts are alike.  An empty table gives an empty one,
    and columns other than doc_id and text are ignored.  Nothing but the text enters a score.
    """
    statistics = materialize(
        add_columns(docs.select("doc_id", "text"), lambda block: [list(text_statistics(block["text"]))], "statistics array<double>").drop("text")
    )
    model = fit_discriminant(statistics.where(learn).join(labels.select("doc_id", F.col("label").cast("int").alias("label")), "doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in batches:
            scores = model.scores(block["statistics"].flatten().to_numpy().reshape(len(block), len(FEATURES)))
            yield pa.RecordBatch.from_arrays([block["doc_id"], block["held_out"], pa.array(scores)], names=["doc_id", "held_out", "score"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    ready = statistics.withColumn("held_out", ~F.coalesce(learn, F.lit(False)))
    scored = ready.select("doc_id", "held_out", "statistics").mapInArrow(run, f"doc_id {doc_id}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def quality_labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("label"))


def learning_rows() -> Column:
    """Three quarters of all documents, told by their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, from the quality labels of three quarters of them."""
    return score_quality(spark.read.parquet(f"{root}/documents.parquet"), quality_labels(spark, root), learning_rows())
