"""Near-duplicate documents by sketches of word shingles, banding and exact verification.

Each document's set of five-word shingles is sketched: in every round all its
shingles are thrown into the sketch's bins by a fresh hash, and a bin keeps the
smallest value of the first round that reached it; after as many rounds as
there are bins, the remaining rounds fill one given bin each, so no bin stays
empty.  Documents that agree on a whole band of bins are candidates, and
candidate groups are verified on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placemart.operators.components import connected_components
from placemart.llm.shingles import mixed, shingle_sets
from placemart.llm.storage import stored
from placemart.llm.text_arrays import slices


def sketches(shingles: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` values for each non-empty set; equal values estimate similarity."""
    size = np.diff(bounds)
    row = np.repeat(np.arange(len(size)), size)
    empty = np.uint64(2**64 - 1)
    sketch = np.full((len(size), bins), empty)
    flat = sketch.reshape(-1)
    for turn in range(2 * bins):
        value = mixed(shingles, turn)
        if turn < bins:
            bin_of = ((value >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        else:
            bin_of = turn - bins
        np.minimum.at(flat, row * bins + bin_of, (value & np.uint64(2**32 - 1)) | np.uint64(turn << 32))
        open_rows = (sketch == empty).any(axis=1)
        keep = open_rows[row]
        row, shingles = row[keep], shingles[keep]
        if not len(row):
            break
    return sketch


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """A hash of each band of ``rows`` neighbouring bins."""
    keys = np.zeros((len(sketch), sketch.shape[1] // rows), np.uint64)
    for j in range(rows):
        keys = mixed(keys ^ sketch[:, j::rows], j)
    return mixed(keys + np.arange(keys.shape[1], dtype=np.uint64))


def profiles(docs: DataFrame, bands: int, rows: int, words: int) -> DataFrame:
    """doc_id, text_id, n_shingles, a 128-bit fingerprint of the shingle set, and its band keys."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, bounds = shingle_sets(part.column("text"), words)
                size = np.diff(bounds)
                sums = [np.diff(np.append(np.uint64(0), np.cumsum(mixed(shingles, seed)))[bounds]) for seed in (1, 2)]
                full = np.flatnonzero(size)
                keys = band_keys(sketches(shingles, np.append(bounds[full], bounds[-1]), bands * rows), rows)
                ends = np.append(0, np.cumsum(np.where(size > 0, bands, 0))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_id"), pa.array(size.astype(np.int64)),
                     *(pa.array(s.view(np.int64)) for s in sums),
                     pa.ListArray.from_arrays(ends, keys.reshape(-1).view(np.int64))],
                    names=["doc_id", "text_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.withColumn("text_id", F.xxhash64("text")).mapInArrow(
        profile, "doc_id long, text_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def similar_roots(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each set a member of its component, linking sets whose similarity reaches ``percent``.

    Searches outwards from one set at a time and compares only with sets not
    yet reached, so a dense group costs little more than one comparison each."""
    size = np.diff(bounds)
    root = np.full(len(size), -1)
    _, codes, often = np.unique(shingles, return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(size)), size)
    shared = np.bincount(rows, often[codes] - 1, len(size)) / np.maximum(size, 1)
    by_code = np.argsort(codes, kind="stable")
    open_codes, open_rows = codes[by_code], rows[by_code]  # of sets not yet reached
    for centre in np.argsort(-shared, kind="stable").tolist():
        if root[centre] >= 0:
            continue
        root[centre] = centre
        frontier = [centre]
        while frontier:
            x = frontier.pop()
            own = codes[bounds[x]:bounds[x + 1]]
            low = np.searchsorted(open_codes, own)
            count = np.searchsorted(open_codes, own, side="right") - low
            at = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
            both = np.bincount(open_rows[at], minlength=len(size))
            near = (root < 0) & (both > 0) & (100 * both >= percent * (size[x] + size - both))
            if near.any():
                root[near] = centre
                frontier.extend(np.flatnonzero(near).tolist())
                still = root[open_rows] < 0
                open_codes, open_rows = open_codes[still], open_rows[still]
    return root


def verified_links(docs: DataFrame, members: DataFrame, percent: int, words: int, block_shingles: int) -> DataFrame:
    """Pairs (a, b) that connect exactly the candidates linked by similar sets.

    ``members`` has doc_id, n_shingles and group.  A group with more shingles
    than ``block_shingles`` is dealt into chunks, and every two chunks meet in
    a task of their own, so no task holds a large group whole."""
    totals = members.groupBy("group").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("chunks"))
    chunk = F.pmod(F.xxhash64("doc_id"), "chunks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("chunks") - 1, F.lit(0))))
    placed = (members.join(totals, "group").withColumn("chunk", chunk).withColumn("other", other)
              .where("chunks = 1 or chunks = 2 and other = 0 or chunks > 2 and other <> chunk")
              .select("doc_id", "group", F.when(F.col("chunks") > 2, F.least("chunk", "other")).otherwise(0).alias("one"),
                      F.when(F.col("chunks") > 2, F.greatest("chunk", "other")).otherwise(0).alias("two")))

    def link(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        ids = block.column("doc_id").to_numpy()
        root = similar_roots(*shingle_sets(pa.concat_arrays(block.column("text").chunks), words), percent)
        linked = root != np.arange(len(root))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    return docs.join(placed, "doc_id").groupBy("group", "one", "two").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85, words: int = 5, bands: int = 24, rows: int = 6,
                    block_shingles: int = 300_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` % similar.

    One row per input row: doc_id, n_shingles, component_id (the smallest id
    that links reach), kept (it is that id) and
    text_id (a hash of the text).  Words are lower-cased runs of
    anything but ASCII white space; a document of fewer than ``words`` words is
    one shingle.  Null, empty and blank texts have none and stay alone, as do
    rows with a null id (component_id null, kept true).  Rows with equal sets
    are linked whatever their number; a repeated id with another text counts as
    a document of its own.  With the default bands a pair right at 85 % is
    overlooked with a chance of about 1 in 80,000, a closer pair less often.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    profile = stored(profiles(docs, bands, rows, words), "profiles")
    sets = (profile.where("n_shingles > 0 and doc_id is not null")
            .groupBy("set_a", "set_b", "n_shingles", "bands").agg(F.min("doc_id").alias("doc_id")))
    sets = stored(sets, "sets")  # one row for all documents with the same shingles
    keys = sets.select("doc_id", F.explode("bands").alias("band"))
    hubs = keys.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = connected_components(keys.join(hubs, "band").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    groups = candidates.union(candidates.select("component", "component").distinct()).toDF("doc_id", "group")
    members = sets.select("doc_id", "n_shingles").join(groups, "doc_id")
    components = connected_components(verified_links(docs, members, percent, words, block_shingles))
    of_set = (sets.join(components, F.col("doc_id") == F.col("node"), "left")
              .select("set_a", "set_b", F.coalesce("component", "doc_id").alias("component_id")))
    linked = profile.join(of_set, ["set_a", "set_b"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return linked.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"), "text_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest id."""
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, **options).where("not kept")
    dropped = found.select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text")).distinct()
    same = (docs[id_col].cast("long") == dropped["_id"]) & (F.xxhash64(docs[text_col]) == dropped["_text"])
    return docs.join(dropped, same, "left_anti")
