"""Language identification by a convolutional network over bytes.

Filters of several widths slide over a window of a text, each keeps its strongest response,
and a softmax layer turns these into probabilities. Whole texts are cut into windows of a
fixed length; the mean over all of a text's windows decides.
"""

from __future__ import annotations

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.frames import map_rows, texts
from tickerlake.llm.sampling import remainder
from tickerlake.session import load

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Windows of labelled texts that the network learns from, about; never more than twice as many.
SAMPLE = 10_000
UNKNOWN = "und"
_WINDOWS_AT_ONCE = 512


def windows(text: bytes) -> np.ndarray:
    """All of a text in rows of WINDOW bytes, the last one filled up with spaces."""
    rows = -(-len(text) // WINDOW)
    return np.frombuffer(text.ljust(rows * WINDOW), dtype=np.uint8).reshape(rows, WINDOW)


class ByteConvNet:
    """Weights ``filters[w][j, byte, f]`` of the j-th byte under filter f of width w, and a dense layer."""

    def __init__(self, labels: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.labels = labels
        self.filters = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.dense = random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(labels))).astype(np.float32)
        self.bias = np.zeros(len(labels), np.float32)

    def _responses(self, rows: np.ndarray):
        """For each width, the response of every filter at every place."""
        for weights in self.filters:
            places = WINDOW - len(weights) + 1
            total = weights[0][rows[:, :places]]
            for j in range(1, len(weights)):
                total += weights[j][rows[:, j:j + places]]
            yield total

    def _output(self, strongest: np.ndarray) -> np.ndarray:
        scores = strongest @ self.dense + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def fit(self, rows: np.ndarray, targets: np.ndarray, epochs: int = 4, batch: int = 64, rate: float = 0.01, seed: int = 7):
        """Adam on the cross-entropy. Only the place of a filter's strongest response passes on its gradient."""
        random, values = np.random.default_rng(seed), [*self.filters, self.dense, self.bias]
        moments, step = [(np.zeros_like(v), np.zeros_like(v)) for v in values], 0
        for _ in range(epochs):
            for at in np.array_split(random.permutation(len(rows)), max(1, len(rows) // batch)):
                part, best, strongest = rows[at], [], []
                for response in self._responses(part):
                    best.append(response.argmax(axis=1))
                    strongest.append(response.max(axis=1))
                features = np.hstack(strongest)
                error = self._output(features)
                error[np.arange(len(at)), targets[at]] -= 1
                error /= len(at)
                back = np.split(error @ self.dense.T, len(WIDTHS), axis=1)
                gradients = [np.zeros_like(w) for w in self.filters]
                for gradient, places, passed in zip(gradients, best, back):
                    for j in range(len(gradient)):
                        under = np.take_along_axis(part, places + j, axis=1)
                        np.add.at(gradient[j], (under, np.arange(FILTERS)), passed)
                step += 1
                for value, (mean, square), gradient in zip(
                        values, moments, [*gradients, features.T @ error, error.sum(axis=0)]):
                    mean += 0.1 * (gradient - mean)
                    square += 0.001 * (gradient ** 2 - square)
                    value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        return self

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities of the labels for each window."""
        parts = []
        for at in range(0, len(rows), _WINDOWS_AT_ONCE):
            part = rows[at:at + _WINDOWS_AT_ONCE]
            parts.append(self._output(np.hstack([r.max(axis=1) for r in self._responses(part)])))
        return np.concatenate(parts) if parts else np.zeros((0, len(self.labels)), np.float32)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> ByteConvNet | None:
    """Fit the network on windows of texts with a label; None if there are none.

    Every window of every text is as likely to be among the SAMPLE that reach the driver.
    """
    known = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    total = known.agg(F.sum(F.ceil(F.octet_length(text) / WINDOW))).first()[0] or 0
    share = SAMPLE / max(SAMPLE, total)

    def draw(batches):
        random = np.random.default_rng(TaskContext.get().partitionId())
        for b in batches:
            for label, value in zip(b["lang"], b["text"]):
                cut = windows(value)
                drawn = cut[random.random(len(cut)) < share]
                if len(drawn):
                    yield [label] * len(drawn), [row.tobytes() for row in drawn]

    sample = map_rows(texts(known, F.col(lang).alias("lang"), text=text), draw, "lang string, part binary").limit(2 * SAMPLE).collect()
    if not sample:
        return None
    labels = sorted({r["lang"] for r in sample})
    rows = np.frombuffer(b"".join(r["part"] for r in sample), np.uint8).reshape(-1, WINDOW)
    return ByteConvNet(labels).fit(rows, np.array([labels.index(r["lang"]) for r in sample]))


def identify(docs: DataFrame, model: ByteConvNet | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)``: the likeliest language of each whole text and its probability.

    Texts without a letter, null ones included, get ``und`` and 0, and so do all without a model.
    Each row is judged by its text alone, so rows may repeat an id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters")

    def predict(batches):
        net = shared.value
        for b in batches:
            languages, scores = [], []
            for value, known in zip(b["text"], b["letters"]):
                if known and net:
                    mean = net.predict(windows(value)).mean(axis=0, dtype=np.float64)
                    languages.append(net.labels[int(mean.argmax())])
                    scores.append(min(1.0, float(mean.max())))
                else:
                    languages.append(UNKNOWN)
                    scores.append(0.0)
            yield b["doc_id"], languages, scores

    kind = docs.schema[doc_id].dataType.simpleString()
    return map_rows(texts(docs, F.col(doc_id).alias("doc_id"), letters, text=text), predict,
                    f"doc_id {kind}, lang_pred string, score double")


def run_identify(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = load(spark, folder, "documents")
    held_out = F.coalesce(remainder("doc_id", 4) == 2, F.lit(False))
    found = identify(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
