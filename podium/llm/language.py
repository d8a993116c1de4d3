"""Language identification with a small convolutional network over bytes.

Texts are cut into windows of a fixed number of bytes. A window's bytes pass
through filters of several widths, the greatest answer of each filter goes
into a softmax layer, and a text gets the language with the greatest mean
probability over its windows. The network is trained with numpy on the driver,
on a bounded sample of labelled windows; it is applied to whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.batches import add_text_columns

WINDOW = 128  # bytes
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
CHANNELS = 8  # numbers that stand for a byte
#: The network learns from at most this many windows of each language.
WINDOWS_PER_LANGUAGE = 3000
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Byte vectors, filters and softmax layer; ``languages`` names the classes."""

    languages: list[str]
    bytes_: np.ndarray  # (256, CHANNELS)
    filters: list[np.ndarray]  # for each width: (width, CHANNELS, FILTERS)
    bias: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def new(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        total = FILTERS * len(WIDTHS)
        return cls(languages, normal(0.5, 256, CHANNELS), [normal((w * CHANNELS) ** -0.5, w, CHANNELS, FILTERS) for w in WIDTHS],
                   np.zeros(total, np.float32), normal(total ** -0.5, total, len(languages)), np.zeros(len(languages), np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.bytes_, *self.filters, self.bias, self.weights, self.offsets]

    def pool(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """The greatest answer of each filter in each window, and where it was."""
        best, at = [], []
        for filters in self.filters:
            answers = 0
            for k, part in enumerate(filters):
                table = self.bytes_ @ part  # what each byte adds at this place of the filter
                answers = answers + table[windows[:, k:windows.shape[1] - len(filters) + 1 + k]]
            best.append(answers.max(axis=1))
            if places:
                at.append(answers.argmax(axis=1))
        return np.maximum(np.concatenate(best, axis=1) + self.bias, 0), at

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.weights + self.offsets
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss, in the order of ``parameters``."""
        pooled, at = self.pool(windows, places=True)
        error = self.probabilities(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.weights.T) * (pooled > 0)
        of_bytes, of_filters = np.zeros_like(self.bytes_), []
        for i, filters in enumerate(self.filters):
            # Only the place of the greatest answer takes part.
            part = back[:, i * FILTERS:(i + 1) * FILTERS]
            of_filter = np.zeros_like(filters)
            for k in range(len(filters)):
                seen = np.take_along_axis(windows, at[i] + k, axis=1)
                of_filter[k] = np.einsum("bf,bfc->cf", part, self.bytes_[seen])
                np.add.at(of_bytes, seen, part[:, :, None] * filters[k].T)
            of_filters.append(of_filter)
        return [of_bytes, *of_filters, back.sum(axis=0), pooled.T @ error, error.sum(axis=0)]


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of ``texts``, the last of each filled up with zeros, and
    the number of windows of each text."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    filled = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist()))
    return np.frombuffer(filled, np.uint8).reshape(-1, WINDOW), counts


def train(texts: list[bytes], labels: list[str], epochs: int = 10, batch: int = 64, rate: float = 0.004, seed: int = 1) -> ByteNetwork:
    """Fit a network to labelled texts (Adam on the log loss)."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.new(sorted(set(labels)), rng)
    windows, counts = cut_windows(texts)
    targets = np.repeat(np.searchsorted(network.languages, labels), counts)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in network.parameters()]
    step = 0
    for _ in range(epochs if len(network.languages) > 1 else 0):
        order = rng.permutation(len(windows))
        for a in range(0, len(order), batch):
            step += 1
            part = order[a:a + batch]
            for p, g, (m, v) in zip(network.parameters(), network.gradients(windows[part], targets[part]), moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return network


def sample_windows(docs: DataFrame, doc_id: str, text: str, lang: str, most: int) -> DataFrame:
    """One piece of text of at most ``most`` documents of each language, drawn
    by a hash of the id from a place in the document that the hash gives."""
    draw = F.xxhash64(F.col(doc_id))
    labelled = docs.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    first = F.pmod(draw, F.greatest(F.length(text) - WINDOW, F.lit(1))).cast("int") + 1
    piece = F.col(text).substr(first, F.lit(WINDOW)).cast("binary")
    # Most rows of a frequent language are left out by their draw before any are ranked.
    counts = docs.groupBy(lang).agg(F.count("*").alias("_n"))
    odds = F.pmod(draw, F.lit(1_000_000)) * F.col("_n") < 1_000_000 * (2.0 * most + 100)
    labelled = labelled.join(F.broadcast(counts), lang).filter(odds)  # a row for each language
    ranked = labelled.select(F.col(lang).alias("lang"), piece.alias("piece"), draw.alias("draw")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw")))
    return ranked.filter(F.col("rank") <= most).select("lang", "piece")


def fit_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                  most: int = WINDOWS_PER_LANGUAGE) -> ByteNetwork | None:
    """A network fitted to the labelled rows of ``docs``, or None without any.

    At most ``most`` windows of each language reach the driver.
    """
    rows = sorted((r.lang, bytes(r.piece)[:WINDOW]) for r in sample_windows(docs, doc_id, text, lang, most).collect())
    return train([piece for _, piece in rows], [lang for lang, _ in rows]) if rows else None


def predict_languages(docs: DataFrame, network: ByteNetwork | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its mean probability, to each document.

    A text without a letter, or a null one, is ``und`` with score 0, as is
    every text without a network. Input columns of these names are replaced.
    """
    if network is None:
        kept = [c for c in (keep or docs.columns) if c not in ("lang_pred", "score")]
        return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def prepare():
        network = shared.value

        def predict(texts: list[bytes | None]) -> tuple[list[str], list[float]]:
            pred, score = [], []
            for t in texts:
                if not t or not any(map(str.isalpha, t.decode("utf-8", "replace"))):
                    pred.append(UNKNOWN)
                    score.append(0.0)
                    continue
                windows, _ = cut_windows([t])
                mean = sum(network.probabilities(network.pool(windows[a:a + 64])[0]).sum(axis=0)
                           for a in range(0, len(windows), 64)) / len(windows)
                pred.append(network.languages[int(mean.argmax())])
                score.append(min(1.0, float(mean.max())))
            return pred, score

        return predict

    return add_text_columns(docs, text, "lang_pred string, score double", prepare, keep)


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by a checksum of its id; the network never learns from it."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a network that knows four in five."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    network = fit_languages(docs.filter(~held_out()))
    return predict_languages(docs, network, keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
