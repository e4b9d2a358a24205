"""Near-duplicate documents: an exact Jaccard self-join of word shingle sets, cut vertically.

1. Each set is cut into pieces by hash, a few shingles each, and more pieces than the shingles
   in which similar sets can differ. So two partners have whole pieces in common, and a document
   sends only its largest pieces, about one for every five shingles. Of those that other documents
   have too, each leaves out the most frequent ones: whatever two partners leave out, they still
   share one. So neither a chance phrase nor a common passage joins documents, however many
   there are.
2. Documents that still share a piece, directly or through others, form a candidate group.
   Only these send their shingles on. A large group is dealt in blocks, and every pair of
   blocks is compared in a task of its own.
3. A task cuts the shingle order into fragments, counts the overlaps of all pairs in each
   fragment on its own, and adds the counts up by pair. It returns links enough to connect what
   belongs together, not all pairs.

Documents with equal sets stand as one, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm import arrays
from starmart.operators.components import components
from starmart.llm.distinct_texts import keyed
from starmart.llm.quality_rules import NOT_SPACE
from starmart.sources.tables import table_path

SHINGLE = 4
PERCENT = 85
# Sets of sizes between two steps are cut into the same number of pieces.
STEPS = np.unique((1.5 ** np.arange(80)).astype(np.int64))
FRAGMENT = 4096
BLOCK = 1024


def _sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each set starts."""
    data, offsets = arrays.flat(texts)
    starts, ends, bounds = arrays.words(data, offsets, arrays.SPACED)
    hashes = arrays.span_hashes(arrays.LOWER[data], starts, ends)
    n = np.diff(bounds)
    rolled = arrays.word_windows(hashes, shingle)
    place = np.flatnonzero(arrays.starts_of_windows(bounds, shingle))
    values, rows = [rolled[place]], [np.searchsorted(bounds, place, "right") - 1]
    for size in range(1, shingle):  # shorter texts have one shingle, the whole of them
        few = np.flatnonzero(n == size)
        values.append(arrays.word_windows(hashes, size)[bounds[few]] ^ np.uint64(size))
        rows.append(few)
    value, row = np.concatenate(values), np.concatenate(rows)
    by = np.lexsort((value, row))
    value, row = value[by], row[by]
    new = np.append(True, (value[1:] != value[:-1]) | (row[1:] != row[:-1]))[: len(value)]
    value, row = value[new], row[new]
    return value, np.searchsorted(row, np.arange(len(n) + 1))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def _names(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums that name each set."""
    return tuple(np.diff(np.append(np.uint64(0), np.cumsum(arrays.mix(values + np.uint64(salt))))[bounds]).view(np.int64) for salt in (1, 2))


def _measure(shingle: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size and name of each document's set."""
        for batch in arrays.chunks(batches):
            values, bounds = _sets(batch.column("text"), shingle)
            name, check = _names(values, bounds)
            yield pa.record_batch({"id": batch.column("id"), "text_key": batch.column("text_key"), "n_shingles": np.diff(bounds), "name": name, "check": check})

    return measure


def _pieces(shingle: int, percent: int):
    def apart(sizes: np.ndarray) -> np.ndarray:
        """In how many shingles a set and a partner differ at most."""
        return (100 - percent) * sizes // percent

    def spare(sizes: np.ndarray) -> np.ndarray:
        return np.maximum(1, apart(sizes) // 4)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The largest pieces of each set, and how many a partner has of them.

        A set is cut once for each range of sizes that a larger partner can be in. Where too many
        pieces are empty, single shingles go along, as many as leave no partner without one.
        """
        for batch in arrays.chunks(batches):
            values, bounds = _sets(batch.column("text"), shingle)
            name, _ = _names(values, bounds)
            sizes = np.diff(bounds)
            row = np.repeat(np.arange(len(sizes)), sizes)
            least = (percent * sizes + 99) // 100  # size of a partner, and what it has in common
            most = apart(sizes) + spare(sizes)
            step, last = np.searchsorted(STEPS, sizes, "right"), np.searchsorted(STEPS, 100 * sizes // percent, "right")
            few = np.zeros(len(sizes), bool)
            found, of = [], []
            while (cut := (step <= last) & (apart(sizes) > 0)).any():  # others have only equal partners
                value, at = values[cut[row]], row[cut[row]]
                n = 115 * (apart(STEPS[step]) + spare(STEPS[step])) // 100 + 2
                piece = ((value >> np.uint64(32)) * n[at].astype(np.uint64)) >> np.uint64(32)
                starts = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (at[1:] != at[:-1])))
                whole, at, held = np.add.reduceat(arrays.mix(value), starts), at[starts], np.diff(np.append(starts, len(value)))
                by = np.lexsort((whole, -held, at))
                first = np.arange(len(by)) - np.searchsorted(at, at) < most[at]
                found.append(whole[by][first])
                of.append(at[first])
                few |= cut & (np.bincount(at, minlength=len(sizes)) < most)
                step = step + 1
            single = few[row] & (np.arange(len(values)) - bounds[row] < (sizes - least + spare(sizes))[row])
            whole, at = np.concatenate([*found, arrays.mix(values[single])]), np.concatenate([*of, row[single]])
            yield pa.record_batch({"piece": whole.view(np.int64), "name": name[at], "k": spare(least)[at].astype(np.int32)})

    return pieces


def _members(shingle: int):
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sets of the documents in candidate groups."""
        for batch in arrays.chunks(batches):
            values, bounds = _sets(batch.column("text"), shingle)
            name, check = _names(values, bounds)
            yield pa.record_batch({"name": name, "check": check, "part": batch.column("part"), "blocks": batch.column("blocks"), "shingles": _lists(values, bounds)})

    return members


def overlaps(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Common shingles of every two of n sets: counted by fragment of the order, then added up."""
    order, place, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count[place] > 1
    place, rows = np.cumsum(count > 1)[place[shared]] - 1, rows[shared]
    by = np.argsort(place, kind="stable")
    place, rows = place[by], rows[by]
    total = np.zeros((n, n), np.float32)
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, FRAGMENT):
        a, b = np.searchsorted(place, [start, start + FRAGMENT])
        held = np.zeros((n, int(place[b - 1]) - start + 1), np.float32)
        held[rows[a:b], place[a:b] - start] = 1
        total += held @ held.T
    return total


def spanning_links(similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same sets as a symmetric matrix of all of them does."""
    left = np.ones(len(similar), bool)
    a, b = [], []
    for start in range(len(similar)):
        if not left[start]:
            continue
        left[start] = False
        reached = [start]
        while reached:
            at = reached.pop()
            new = np.flatnonzero(similar[at] & left)
            left[new] = False
            reached += new.tolist()
            a += [at] * len(new)
            b += new.tolist()
    return np.array(a, np.int64), np.array(b, np.int64)


def _compare(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        """Links between the sets of one pair of blocks of a candidate group."""
        table = table.combine_chunks()
        lists = table.column("shingles").combine_chunks()
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        common = overlaps(lists.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(sizes)), sizes), len(sizes)).astype(np.int64)
        a, b = spanning_links(100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))
        names = table.select(["name", "check"])
        one, two = names.take(pa.array(a)), names.take(pa.array(b))
        return pa.table({"a_name": one["name"], "a_check": one["check"], "b_name": two["name"], "b_check": two["check"]})

    return compare


def shared_pieces(rows: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(piece, name, k, n) of the pieces that more than one set has; n is how many rows hold them.

    Most pieces have one set only. Windows find those out with each piece sent once.
    """
    pieces, of_piece = rows.select("text").mapInArrow(_pieces(shingle, percent), "piece long, name long, k int"), Window.partitionBy("piece")
    return pieces.withColumns(
        {"a": F.min("name").over(of_piece), "b": F.max("name").over(of_piece), "n": F.count(F.lit(1)).over(of_piece)}
    ).where("a < b").select("piece", "name", "k", "n").distinct()


def candidate_groups(rows: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(node, component) of the names of all sets that may have a partner; partners are in one component."""
    of_set = Window.partitionBy("name")
    kept = (
        shared_pieces(rows, shingle, percent)
        .withColumns({"own": F.count(F.lit(1)).over(of_set), "rank": F.row_number().over(of_set.orderBy(F.desc("n"), "piece"))})
        .where((F.col("own") >= F.col("k")) & (F.col("rank") > F.floor((F.col("k") - 1) / 2))).select("piece", "name").checkpoint()
    )
    return components(kept.join(kept.groupBy("piece").agg(F.min("name").alias("a")), "piece").select("a", F.col("name").alias("b")))


def marked(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows with a text key among the chosen ones, and few others, without a shuffle.

    The chosen keys set bits in a map of 2 MB at most. The more of them, the more other rows pass,
    so a join still has to follow.
    """
    word, bit = F.shiftrightunsigned("text_key", 46), F.expr("shiftleft(1L, int(shiftrightunsigned(text_key, 40) & 63))")
    bits = chosen.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return rows.withColumn("word", word).join(F.broadcast(bits), "word").where(F.col("bits").bitwiseAND(bit) != 0).select(*rows.columns)


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT, block: int = BLOCK) -> DataFrame:
    """(id, text_key, n_shingles, component_id, first_text) of every document.

    Documents link when their sets of distinct shingles (`shingle` lower-cased words) have a
    Jaccard similarity of `percent` or more; ``component_id`` is the smallest id that links lead to, and
    ``first_text`` the key of that document's text. A text with fewer words is one shingle.

    Null and blank texts have no shingles and are linked with nothing. Rows are told apart by
    their text, so null and repeated ids do no harm; a null id names a component only when all
    of its ids are null.
    """
    rows = keyed(documents, key, text)
    measured = rows.mapInArrow(
        _measure(shingle), f"id {rows.schema['id'].dataType.simpleString()}, text_key long, n_shingles long, name long, check long"
    ).checkpoint()

    groups = candidate_groups(rows, shingle, percent)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    chosen = groups.join(sizes, "component").select(
        F.col("node").alias("name"), F.col("component").alias("part"), F.ceil(F.col("n") / (block // 2)).cast("int").alias("blocks")
    ).withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")))
    # One text for each set brings its shingles.
    firsts = measured.groupBy("name", "check").agg(F.min("text_key").alias("text_key")).join(chosen, "name").select("text_key", "part", "blocks").checkpoint()
    texts = marked(rows, firsts).groupBy("text_key").agg(F.min("text").alias("text"))
    sets = texts.join(firsts, "text_key").select("text", "part", "blocks").mapInArrow(
        _members(shingle), "name long, check long, part long, blocks int, shingles array<long>"
    )
    # Block i of a group meets every other one; each pair of blocks is one piece of work.
    own = F.pmod(F.xxhash64("check"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(F.least(j, F.col("own")).alias("i"), F.greatest(j, F.col("own")).alias("j")))
    dealt = sets.withColumn("own", own).withColumn("pair", F.explode(others)).where("blocks = 1 OR pair.i < pair.j")
    found = dealt.groupBy("part", "pair").applyInArrow(_compare(percent), "a_name long, a_check long, b_name long, b_check long")
    near = components(found.select(F.struct(F.col("a_name").alias("name"), F.col("a_check").alias("check")).alias("a"), F.struct(F.col("b_name").alias("name"), F.col("b_check").alias("check")).alias("b")))

    # The document that stands for a group: smallest id, null last.
    order = F.struct(F.col("id").isNull().alias("none"), "id", "text_key")
    classes = measured.where("n_shingles > 0").groupBy("name", "check").agg(F.min(order).alias("first")).join(
        near.select("node.name", "node.check", "component"), ["name", "check"], "left"
    ).withColumn("component", F.coalesce("component", F.struct("name", "check")))
    named = classes.join(classes.groupBy("component").agg(F.min("first").alias("least")), "component").select("name", "check", "least")
    return measured.join(named, ["name", "check"], "left").select(
        "id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least.id")).otherwise(F.col("id")).alias("component_id"),
        F.col("least.text_key").alias("first_text"),
    )


def keep_first(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id; same columns.

    Documents without words are no duplicates of each other, and all stay. Of repeated rows one
    stays.
    """
    marked = documents.withColumns({"_key": F.xxhash64(F.coalesce(F.col(text), F.lit(""))), "_worded": F.coalesce(F.col(text).rlike(NOT_SPACE), F.lit(False))})
    firsts = near_duplicates(documents, key, text, shingle, percent).where("text_key = first_text").select(F.col("text_key").alias("_key")).distinct()
    row = F.min_by(F.struct(*documents.columns), F.struct(F.col(key).isNull(), key)).alias("_row")
    return marked.where("_worded").groupBy("_key").agg(row).join(firsts, "_key", "semi").select("_row.*").unionByName(
        marked.where("NOT _worded").select(*documents.columns)
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Shingles and near-duplicate group of every document."""
    groups = near_duplicates(spark.read.parquet(table_path(root, "documents")))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
