"""Take benchmark items out of training text with a generalised suffix automaton.

The automaton holds every run of words of the items. A document's words stream through it
and the longest match so far is known at each word, whatever the number of items. Words are
lower-cased and parted at everything that is no letter or digit, so layout and punctuation
hide nothing.

A match needs every pair of neighbouring words to occur in some item. A small table of pairs,
checked for a whole batch at once, leaves only the few stretches where that holds to the
automaton.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm import arrays
from starmart.sources.tables import table_path

WINDOW = 10
MAX_COVERAGE = 0.5
# Words of items in one automaton, about 100 MB; more items are matched in further passes.
BLOCK_WORDS = 100_000
PAIR_BITS = 22

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def _split(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Words of the texts: hash, first byte, end, and first word of each text."""
    data, offsets = arrays.flat(texts)
    starts, ends, bounds = arrays.words(data, offsets, arrays.ALNUM)
    return arrays.span_hashes(arrays.LOWER[data], starts, ends), starts, ends, bounds


def _pairs(hashes: np.ndarray, single: bool) -> np.ndarray:
    """Table index of each word with its successor, or of each word alone."""
    return (hashes if single else arrays.word_windows(hashes, 2)) >> np.uint64(64 - PAIR_BITS)


class Automaton:
    """Suffix automaton over the words of many items."""

    def __init__(self, names: list[str], texts: list[str]):
        hashes, _, _, bounds = _split(pa.array(texts, pa.string()))
        items = [hashes[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.shortest = min([WINDOW, *(len(words) for words in items if words)])
        # Items by state: those with a window that ends there, and the short ones that do.
        self.windows: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, str]]] = {}
        for name, words in zip(names, items):
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= WINDOW:
                    self.windows.setdefault(self._suffix(state, WINDOW), set()).add(name)
            if 0 < len(words) < WINDOW:
                self.short.setdefault(self._suffix(state, len(words)), []).append((len(words), name))
        self.pairs = np.zeros(1 << PAIR_BITS, bool)
        for words in items:
            self.pairs[_pairs(np.array(words, np.uint64), self.shortest == 1)] = True

    def _state(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _redirect(self, state: int, word: int, old: int, new: int) -> None:
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]

    def _split_state(self, state: int, word: int) -> int:
        """The state for the runs of `state` followed by `word`, parted from longer ones."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        self._redirect(state, word, target, clone)
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split_state(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split_state(last, word)
        return new

    def _suffix(self, state: int, length: int) -> int:
        """The state that holds the last `length` words of `state`."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """(start, end, items) of the longest match of WINDOW words or of a short item, at each word."""
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word not in self.next[state]:
                continue
            state, length = self.next[state][word], length + 1
            if length >= WINDOW:
                yield end - length, end, self.windows[self._suffix(state, WINDOW)]
            if self.short:
                suffix = state
                while suffix > 0:
                    for size, name in self.short.get(suffix, ()):
                        if size <= length:
                            yield end - size, end, {name}
                    suffix = self.link[suffix]


_built: dict[str, Automaton] = {}


def _automaton(name: str, block: Broadcast) -> Automaton:
    """The automaton of a block of items; each worker builds it once and keeps only the last."""
    if name not in _built:
        _built.clear()
        _built[name] = Automaton(*block.value)
    return _built[name]


def _stretches(automaton: Automaton, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the stretches of one text in which all neighbours occur in items."""
    single = automaton.shortest == 1
    edge = np.zeros(len(hashes) + 1, bool)
    edge[bounds] = True
    known = np.zeros(len(hashes), bool)
    pairs = _pairs(hashes, single)
    known[: len(pairs)] = automaton.pairs[pairs]
    if not single:
        known &= ~edge[1:]  # a text's last word has no successor
    first = np.flatnonzero(known & (~np.append(False, known[:-1]) | edge[:-1]))
    end = np.flatnonzero(known & (~np.append(known[1:], False) | edge[1:])) + (1 if single else 2)
    long = end - first >= automaton.shortest
    return first[long], end[long]


def _merged(spans: list[list[int]]) -> list[list[int]]:
    """The same words as disjoint spans in order."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _matched(automaton: Automaton, batch: pa.RecordBatch, text: str, result: str, cut: bool) -> pa.RecordBatch:
    """The batch with its matches added to those that earlier passes found."""
    hashes, starts, ends, bounds = _split(batch.column(text))
    known = batch.column(result).to_pylist() if result in batch.schema.names else None
    spans = {i: x["spans"] for i, x in enumerate(known or ()) if x["spans"]}
    items = {i: set(x["items"]) for i, x in enumerate(known or ()) if x["items"]}
    for a, b in zip(*(x.tolist() for x in _stretches(automaton, hashes, bounds))):
        row = int(np.searchsorted(bounds, a, "right")) - 1
        offset = a - int(bounds[row])
        for start, end, names in automaton.matches(hashes[a:b].tolist()):
            spans.setdefault(row, []).append([start + offset, end + offset])
            items.setdefault(row, set()).update(names)
    spans = {row: _merged(x) for row, x in spans.items()}
    rows = range(batch.num_rows)
    found = pa.StructArray.from_arrays([
        pa.array(np.diff(bounds), pa.int64()),
        pa.array([spans.get(i, []) for i in rows], pa.list_(pa.list_(pa.int32()))),
        pa.array([sorted(items.get(i, ())) for i in rows], pa.list_(pa.string())),
    ], ["n_words", "spans", "items"])
    if cut and spans:
        data, offsets = arrays.flat(batch.column(text))
        mask = np.zeros(batch.num_rows, bool)
        mask[list(spans)] = True
        left = []
        for row in sorted(spans):
            at, parts = int(offsets[row]), []
            for start, end in spans[row]:
                parts.append(data[at : starts[bounds[row] + start]].tobytes())
                at = int(ends[bounds[row] + end - 1])
            left.append(b"".join([*parts, data[at : offsets[row + 1]].tobytes()]).decode())
        i = batch.schema.get_field_index(text)
        batch = batch.set_column(i, text, pc.replace_with_mask(batch.column(i), mask, pa.array(left, batch.column(i).type)))
    if known is None:
        return batch.append_column(result, found)
    return batch.set_column(batch.schema.get_field_index(result), result, found)


def item_blocks(items: DataFrame, item_id: str = "item_id", text: str = "text", most: int = BLOCK_WORDS) -> Iterator[tuple[list[str], list[str]]]:
    """Names and texts of the items in blocks of about `most` words, read one after another.

    An item without an id is called by an empty name; items without words match nothing.
    """
    names, texts, size = [], [], 0
    for name, value in items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.coalesce(F.col(text), F.lit(""))).toLocalIterator():
        if size and size + len(value) // 2 > most:
            yield names, texts
            names, texts, size = [], [], 0
        names.append(name)
        texts.append(value)
        size += len(value) // 2  # a word and its separator take two characters at least
    yield names, texts


def find_items(
    documents: DataFrame, items: DataFrame, text: str = "text", result: str = "found", cut: bool = False, block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Documents with a struct ``found`` of the benchmark words in them.

    It holds ``n_words``, disjoint ``spans`` of words (start, end) that lie in a run of 10 words
    of an item, or in a whole shorter item, and the ids of these ``items``. With `cut`, the
    spans are taken out of the text.

    Every row is matched by itself, so ids may be null or repeated. A null or empty text has no
    words. Other columns pass through; one named like the result is replaced.
    """
    documents = documents.drop(result)
    spark = documents.sparkSession
    blocks = [(uuid.uuid4().hex, spark.sparkContext.broadcast(block)) for block in item_blocks(items, most=block_words)]
    for i, (name, block) in enumerate(blocks):
        last = i == len(blocks) - 1
        # Cutting waits for the last pass, so that every block sees the whole text.
        schema = T.StructType([f for f in documents.schema if f.name != result] + [T.StructField(result, FOUND)])

        def match(batches, name=name, block=block, cut=cut and last):
            automaton = _automaton(name, block)
            for batch in arrays.chunks(batches, text):
                yield _matched(automaton, batch, text, result, cut)

        documents = documents.mapInArrow(match, schema)
        if not last:
            documents = documents.checkpoint()
    return documents


def n_hit(found: str = "found") -> Column:
    """Words inside the spans."""
    return F.aggregate(f"{found}.spans", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])


def decontaminate(documents: DataFrame, items: DataFrame, text: str = "text", max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """Documents without benchmark passages; one that mostly consists of them goes entirely."""
    found = find_items(documents, items, text, "_found", cut=True)
    return found.where(n_hit("_found") <= max_coverage * F.col("_found.n_words")).drop("_found")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items each document holds, and how many of its words belong to them."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    found = find_items(documents, spark.read.parquet(table_path(root, "benchmark")))
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), n_hit().alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (n_hit() > 0).alias("contaminated"),
    )
