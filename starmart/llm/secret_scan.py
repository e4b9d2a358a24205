"""Find secrets in text: fixed patterns, and a small character network for what they miss.

The patterns' own findings label the training data. A convolutional network in numpy learns from
all of it how secrets look, with and without the text around them, and judges every other
token of eight or more characters that has a digit, or of sixteen without. Plain numbers and words joined by marks are its ordinary
samples; what no pattern found but looks random may be a secret, and teaches it nothing. Its
threshold finds at least 95% of held-out secrets, and lies half-way down to where 99% of the
ordinary tokens below end.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import arrays
from starmart.sources.tables import table_path

# Kinds in the order in which spans with the same start are listed; least length, group it holds for.
PATTERNS = [
    ("assign", re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 8, 2),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 16, 0),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 32, 0),
]
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?:(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{8,}|[A-Za-z+/_-]{16,})={0,2}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]*=*")
# Numbers and words of one case, joined by marks.
ORDINARY = re.compile(r"[+/_-]*(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[+/_-]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+))*[+/_=-]*")
# No text without one of these can hold a finding or a candidate.
HINT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}|[0-9]|[A-Za-z+/_-]{16}"""

BEFORE, INSIDE, AFTER, FILTERS, SPAN = 16, 28, 12, 24, 5
WIDTH = BEFORE + INSIDE + AFTER
ALPHABETS = [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits, string.ascii_letters]
PART = 10000  # labelled tokens that one task learns from at a time
RECALL = 0.95


def findings(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the patterns' findings, sorted."""
    return sorted((m.start(), kind, m.end()) for kind, (_, pattern, least, group) in enumerate(PATTERNS) for m in pattern.finditer(text) if len(m[group]) >= least)


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Other tokens of 8 characters with a digit among them, or of 16."""
    return [m.span() for m in CANDIDATE.finditer(text) if not any(a < m.end() and m.start() < b for a, _, b in known)]


def windows(text: str, starts: list[int]) -> list[bytes]:
    """The characters before, in and after the token at each start, as one byte each."""
    ends = [TOKEN.match(text, s).end() for s in starts]
    return [
        (text[max(0, s - BEFORE) : s].rjust(BEFORE) + text[s : min(e, s + INSIDE)].ljust(INSIDE) + text[e : e + AFTER].ljust(AFTER)).encode("ascii", "replace")
        for s, e in zip(starts, ends)
    ]


def alone(window: bytes) -> bytes:
    """The same token with nothing around it."""
    return b" " * BEFORE + window[BEFORE : BEFORE + INSIDE] + b" " * AFTER


def respelled(window: bytes) -> bytes:
    """The same place with a random token of another alphabet: most keys are written in more than one."""
    draw = random.Random(window)
    letters, token = draw.choice(ALPHABETS), window[BEFORE : BEFORE + INSIDE].rstrip()
    return window[:BEFORE] + "".join(draw.choices(letters, k=len(token))).encode().ljust(INSIDE) + window[BEFORE + INSIDE :]


def _one_hot(rows: list[bytes]) -> np.ndarray:
    """Characters as 12 classes: kinds of letters and digits, and single marks."""
    table = np.zeros(256, np.int64)
    for i, marks in enumerate(["abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "0123456789", " \n\t", "=:", "\"'", "+/", "_-", "."], 1):
        table[list(marks.encode())] = i
    return np.eye(12, dtype=np.float32)[table[np.frombuffer(b"".join(rows), np.uint8).reshape(-1, WIDTH)]]


class Network:
    """One convolution, the maximum over the window, and a logistic unit with a threshold."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.filters = draw.normal(0, 0.2, (SPAN * 12, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.out = draw.normal(0, 0.2, FILTERS).astype(np.float32)
        self.shift, self.scale, self.threshold = 0.0, 1.0, 1.0

    def _pooled(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        views = np.concatenate([x[:, i : WIDTH - SPAN + 1 + i] for i in range(SPAN)], axis=2)
        active = views @ self.filters + self.bias
        place = active.argmax(axis=1)
        return views, place, np.maximum(np.take_along_axis(active, place[:, None], 1)[:, 0], 0)

    def logits(self, rows: list[bytes]) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.float32), *[self._pooled(_one_hot(rows[i : i + 1000]))[2] @ self.out + self.shift for i in range(0, len(rows), 1000)]])

    def score(self, rows: list[bytes]) -> np.ndarray:
        """Calibrated probability that each window shows a secret."""
        return 1 / (1 + np.exp(-self.scale * self.logits(rows)))

    def learn(self, rows: list[bytes], labels: np.ndarray, share: float, rounds: int, seed: int = 1, rate: float = 0.05) -> Network:
        """Go over the rows some times. `share` is that of secrets among all rows, here and elsewhere."""
        codes, y = np.frombuffer(b"".join(rows), np.uint8).reshape(-1, WIDTH), labels.astype(np.float32)
        weight = np.where(y > 0, 0.5 / share, 0.5 / (1 - share))
        draw = np.random.default_rng(seed)
        for _ in range(rounds):
            for part in np.array_split(draw.permutation(len(y)), len(y) // 64 + 1):
                if not len(part):
                    continue
                views, place, pooled = self._pooled(_one_hot([codes[part].tobytes()]))
                error = (1 / (1 + np.exp(-(pooled @ self.out + self.shift))) - y[part]) * weight[part] / len(part)
                back = error[:, None] * self.out * (pooled > 0)
                chosen = np.take_along_axis(views, place[:, :, None], 1)
                self.out -= rate * 4 * pooled.T @ error
                self.shift -= rate * 4 * float(error.sum())
                self.filters -= rate * 4 * np.einsum("nf,nfc->cf", back, chosen)
                self.bias -= rate * 4 * back.sum(axis=0)
        return self

    def settle(self, logits: np.ndarray, truth: np.ndarray, count: np.ndarray, recall: float = RECALL) -> Network:
        """Calibrate and set the threshold on held-out rows: uncalibrated logits, labels, and how many rows have them."""
        loss = {s: -(count * np.log(np.where(truth > 0, p := (1 / (1 + np.exp(-s * logits))).clip(1e-9, 1 - 1e-9), 1 - p))).sum() for s in (0.25, 0.5, 1.0, 2.0)}
        self.scale = min(loss, key=loss.get)
        by = np.argsort(logits[truth > 0])
        secrets, upto = logits[truth > 0][by], np.cumsum(count[truth > 0][by])
        highest = secrets[np.searchsorted(upto, int((1 - recall) * (upto[-1] - 1)), "right")]  # any threshold up to here keeps the recall
        plain = (truth == 0) & (logits < highest)
        by = np.argsort(logits[plain])
        below = np.cumsum(count[plain][by])
        # Not the strongest of all: that one rises with the number of tokens.
        strong = logits[plain][by][np.searchsorted(below, 0.99 * below[-1])] if len(below) else -np.inf
        chance = lambda x: 1 / (1 + np.exp(-self.scale * x))
        self.threshold = float(chance(highest) + chance(strong)) / 2
        return self

    def fit(self, rows: list[bytes], labels: np.ndarray, recall: float = RECALL, rounds: int = 30, rate: float = 0.05) -> Network:
        """Learn from four fifths of the rows; calibrate and set the threshold on the rest."""
        held = np.arange(len(rows)) % 5 == 4
        if len(set(labels[held])) < 2 or len(set(labels[~held])) < 2:
            return self  # nothing to learn from: the threshold of 1 adds no findings
        self.learn([r for r, h in zip(rows, held) if not h], labels[~held], labels[~held].mean(), rounds, rate=rate)
        return self.settle(self.logits([r for r, h in zip(rows, held) if h]), labels[held], np.ones(held.sum()), recall)

    def weights(self) -> np.ndarray:
        return np.concatenate([self.filters.ravel(), self.bias, self.out, [self.shift]])

    def with_weights(self, values: np.ndarray) -> Network:
        filters, self.bias, self.out, shift = np.split(np.asarray(values, np.float32), np.cumsum([self.filters.size, FILTERS, FILTERS]))
        self.filters, self.shift = filters.reshape(-1, FILTERS), float(shift[0])
        return self


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, str]]:
    """Row and text of those that can hold anything of interest."""
    hinted = pc.fill_null(pc.match_substring_regex(batch.column("text"), HINT), False)
    rows = np.flatnonzero(hinted.to_numpy(zero_copy_only=False))
    return zip(rows.tolist(), batch.column("text").take(pa.array(rows)).to_pylist())


def _labelled(batches: Iterator[pa.RecordBatch], unknown: str | None = None) -> Iterator[pa.RecordBatch]:
    """Windows of tokens with their label: found by a pattern, or ordinary.

    Each comes with and without the text around it, so that the network learns the looks of the
    token too, and secrets also in another alphabet. Findings of the kind `unknown` are left out, to measure how it does without them.
    """
    for batch in arrays.chunks(batches):
        rows, labels = [], []
        for _, text in _texts(batch):
            known = findings(text)
            found = [(name, m.start(group)) for name, pattern, least, group in PATTERNS for m in pattern.finditer(text) if len(m[group]) >= least]
            secrets = {start for _, start in found} - {start for name, start in found if name == unknown}
            for starts, label in ((sorted(secrets), 1), ([a for a, b in candidates(text, known) if ORDINARY.fullmatch(text, a, b)], 0)):
                seen = windows(text, starts)
                seen += [alone(w) for w in seen]
                seen += [respelled(w) for w in seen if label]
                rows += seen
                labels += [label] * len(seen)
        yield pa.record_batch({"window": pa.array(rows, pa.binary()), "label": pa.array(labels, pa.int32())})


def _part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[bytes], np.ndarray, np.ndarray]]:
    """Number, windows and labels of each part, in a fixed random order, and which fifth is held out."""
    for batch in batches:
        for part, tokens in zip(batch.column("part").to_pylist(), batch.column("tokens")):
            tokens = tokens.values
            order = np.random.default_rng(3).permutation(len(tokens))
            windows_, labels = tokens.field("window").take(pa.array(order)).to_pylist(), tokens.field("label").to_numpy()[order]
            yield part, windows_, labels, np.arange(len(order)) % 5 == 4


def labelled_parts(documents: DataFrame, text: str = "text", unknown: str | None = None, part: int = PART) -> tuple[DataFrame, float]:
    """(part, tokens) with all labelled tokens of the documents, dealt by hash, and the share of secrets among them."""
    labelled = documents.select(F.col(text).alias("text")).mapInArrow(partial(_labelled, unknown=unknown), "window binary, label int").distinct().checkpoint()
    count = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    parts = max(1, -(-sum(count.values()) // part))
    of = F.pmod(F.xxhash64("window"), F.lit(parts)).alias("part")
    dealt = labelled.select("*", of).repartition(parts, "part").groupBy("part").agg(F.sort_array(F.collect_list(F.struct("window", "label"))).alias("tokens"))
    return dealt.checkpoint(), count.get(1, 0) / max(1, sum(count.values()))


def train(documents: DataFrame, text: str = "text", unknown: str | None = None, turns: int = 10) -> Network:
    """A network fitted to all labelled tokens of the documents.

    In each turn every part of them goes on from the same weights, and the mean of what they
    arrive at starts the next. A fifth of each part is held out, and all of these set the
    threshold, by their logits rounded down to hundredths.

    `unknown` names a kind of secrets that it is not to see.
    """
    dealt, share = labelled_parts(documents, text, unknown)
    network = Network()
    if share in (0, 1):
        return network  # nothing to learn from: the threshold of 1 adds no findings

    def learn(batches: Iterator[pa.RecordBatch], network: Network, turn: int) -> Iterator[pa.RecordBatch]:
        start = network.weights()
        for number, rows, labels, held in _part(batches):
            network.with_weights(start).learn([r for r, h in zip(rows, held) if not h], labels[~held], share, 3, seed=turn)
            end = network.weights().astype(np.float64)
            yield pa.record_batch({"place": np.arange(len(end), dtype=np.int32), "value": end * (~held).sum(), "n": np.full(len(end), (~held).sum())})

    for turn in range(turns):
        mean = dealt.mapInArrow(partial(learn, network=network, turn=turn), "place int, value double, n long").groupBy("place").agg((F.sum("value") / F.sum("n")).alias("value"))
        network.with_weights([r["value"] for r in sorted(mean.collect())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows, labels, held in _part(batches):
            logits = network.logits([r for r, h in zip(rows, held) if h]).clip(-30, 30)
            yield pa.record_batch({"logit": np.floor(logits * 100).astype(np.int32), "label": labels[held]})

    seen = dealt.mapInArrow(judge, "logit int, label int").groupBy("logit", "label").count().collect()
    logit, label, n = np.array([tuple(r) for r in seen], np.int64).reshape(-1, 3).T
    return network.settle(logit / 100, label, n) if len(set(label)) == 2 else Network()


def scan(documents: DataFrame, network: Network, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, spans, base) of every document: its secrets as (kind, start, end), in code points.

    ``base`` holds the findings of the patterns, ``spans`` these and those the network adds under
    the kind ``model``, sorted by start and kind. Each row is scanned by itself, so ids may be null
    or repeated; null and empty texts hold nothing.
    """
    names = [name for name, *_ in PATTERNS] + ["model"]
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.chunks(batches):
            base: list[list] = [[] for _ in range(batch.num_rows)]
            more: list[tuple[int, int, int]] = []
            seen: list[bytes] = []
            for row, value in _texts(batch):
                base[row] = findings(value)
                other = candidates(value, base[row])
                more += [(row, a, b) for a, b in other]
                seen += windows(value, [a for a, _ in other])
            spans = [list(x) for x in base]
            for (row, a, b), score in zip(more, network.score(seen)):
                if score >= network.threshold:
                    spans[row].append((a, len(PATTERNS), b))
            listed = lambda found: pa.array([[{"kind": names[k], "start": a, "end": b} for a, k, b in sorted(x)] for x in found], span)
            yield pa.record_batch({"id": batch.column("id"), "spans": listed(spans), "base": listed(base)})

    kind = documents.schema[key].dataType.simpleString()
    spans = "array<struct<kind: string, start: long, end: long>>"
    return documents.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(search, f"id {kind}, spans {spans}, base {spans}")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the patterns' findings, and all spans."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    found = scan(documents, train(documents))
    count = lambda name: F.size(F.filter("base", lambda x: x["kind"] == name)).cast("long").alias(f"n_{name}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        F.col("id").alias("doc_id"), *[count(name) for name, *_ in PATTERNS], F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans")
    )
