"""Similarity join of documents on their sets of five-word shingles.

Two documents link when their sets have a Jaccard similarity of at least 80
percent.  The join returns the connected components of all links and loses
none between different texts, without comparing all pairs of a group:

1. Documents with equal sets are collapsed into one.
2. Shingles get a global order, rarest first.  Two similar sets share a
   shingle among the first fifth of each, so only these prefixes are
   indexed.  Counts of frequent shingles come from a fixed number of
   counters; collisions there affect speed only.
3. Groups: every set is compared with the most typical set (the one with
   the fewest rarer shingles) of each prefix shingle.  Connected sets form
   a group, so thousands of edited copies take a few comparisons each.
4. Token-group matrix: for each shingle and group, the union of the
   members' prefixes with the best overlap that any of them can still
   offer, and the most typical member, which is compared first.  A set is checked against the other groups that share a shingle
   with it.  Only groups whose bound reaches the needed overlap are opened,
   and only members that pass the same bound, and share enough of their
   prefixes, are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.llm.components import connected_components
from bookpulse.llm.shingles import mix, shingles, texts_word_hashes
from bookpulse.session import run_dir

PERCENT = 80
COUNTER_BITS = 22          # counters for frequent shingles: 4 MB when broadcast
SPREAD = 16                # tasks over which a frequent shingle is spread
FILTER_BITS = 1 << 24      # 2^18 words are broadcast
_TO_COUNTER = np.uint64(64 - COUNTER_BITS)
_POSTING = ["token", "set_id", "n", "place"]


def _shingle_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for words in texts_word_hashes(batch["text"].cast(pa.binary()).to_pylist()):
        yield np.unique(shingles(words))


def _set_id(hashes: np.ndarray) -> int:
    """Order-free 64-bit digest of a set."""
    return int(mix(hashes + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and digest of each document's set, then the full counters of this task."""
    names = ["doc_id", "n", "set_id", "counter", "total"]
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    for batch in batches:
        sizes, ids = [], []
        pending: list[np.ndarray] = []
        for found in _shingle_sets(batch):
            sizes.append(len(found))
            ids.append(_set_id(found))
            pending.append(found >> _TO_COUNTER)
            if len(pending) == 1000:
                counts += np.bincount(np.concatenate(pending).astype(np.int64), minlength=len(counts))
                pending = []
        if pending:
            counts += np.bincount(np.concatenate(pending).astype(np.int64), minlength=len(counts))
        nothing = pa.nulls(batch.num_rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), nothing, nothing],
            names)
    usual = counts.mean()
    full = np.flatnonzero(counts > usual + 6 * np.sqrt(usual) + 6)
    nothing = pa.nulls(len(full), pa.int64())
    yield pa.RecordBatch.from_arrays(
        [nothing, nothing, nothing, pa.array(full), pa.array(counts[full])], names)


def _prefixes(ranks: np.ndarray, percent: int):
    """Function that lists the rarest shingles of each distinct set of a batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, owners, seen = [], [], set()
            for found in _shingle_sets(batch):
                if not len(found) or (set_id := _set_id(found)) in seen:
                    continue
                seen.add(set_id)
                rank = ranks[(found >> _TO_COUNTER).astype(np.int64)]
                length = len(found) - -(-percent * len(found) // 100) + 1
                first = found[np.argsort(rank, kind="stable")[:length]]
                tokens.append(first)
                owners.append((set_id, len(found), length))
            if owners:
                own = np.array(owners, np.int64)
                token = np.concatenate(tokens)
                place = np.arange(len(token)) - np.repeat(np.cumsum(own[:, 2]) - own[:, 2], own[:, 2])
                frequent = ranks[(token >> _TO_COUNTER).astype(np.int64)] > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(token.astype(np.int64)), pa.array(np.repeat(own[:, 0], own[:, 2])),
                     pa.array(np.repeat(own[:, 1], own[:, 2]).astype(np.int32)),
                     pa.array(place.astype(np.int32)), pa.array(frequent)],
                    [*_POSTING, "frequent"])
    return run


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared shingles of a stream sorted by token, place and set.

    Drops rows whose token occurs once, unless it is marked frequent: those
    are spread over several tasks.  Each remaining row gets the first row of
    its token as ``typical``, ``typical_n`` and ``typical_place``.
    """
    held = None                # the last row, whose token may go on
    first = np.zeros(3, np.int64)
    run = 0                    # rows of the held row's token so far
    for batch in batches:
        if not batch.num_rows:
            continue
        before = run
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        token = batch["token"].to_numpy()
        rows = np.column_stack([batch[c].to_numpy() for c in ("set_id", "n", "place")])
        new = np.append(held is None, token[1:] != token[:-1])
        start = np.maximum.accumulate(np.where(new, np.arange(len(token)), -1))
        typical = np.where(start[:, None] >= 0, rows[start], first)
        keep = ~new | batch["frequent"].to_numpy(zero_copy_only=False)
        keep[:-1] |= ~new[1:]
        keep[0] |= before > 1
        run = len(token) - start[-1] if start[-1] >= 0 else before + len(token) - 1
        held, first = batch.slice(len(token) - 1), typical[-1]
        yield _indexed(batch, typical, keep & (np.arange(len(token)) < len(token) - 1))
    if held is not None:
        yield _indexed(held, first[None, :], held["frequent"].to_numpy(zero_copy_only=False) | (run > 1))


def _indexed(batch: pa.RecordBatch, typical: np.ndarray, keep: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [*[batch[c] for c in _POSTING], pa.array(typical[:, 0]),
         pa.array(typical[:, 1].astype(np.int32)), pa.array(typical[:, 2].astype(np.int32))],
        [*_POSTING, "typical", "typical_n", "typical_place"]).filter(pa.array(keep))


def _may_link(a: str, b: str, percent: int, rest_a: str | None = None,
              rest_b: str | None = None) -> Column:
    """Whether two sets can still reach the similarity, given a shared shingle.

    Nothing before the first shared shingle is shared, so the overlap is at
    most what either set has left from its place on.
    """
    rest = F.least(F.expr(rest_a or f"{a}.n - {a}.place"), F.expr(rest_b or f"{b}.n - {b}.place"))
    return (100 + percent) * rest >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _compare(percent: int):
    """Function that keeps the pairs of texts whose sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets: dict[int, np.ndarray] = {}
            for side in "ab":
                ids = batch[side].to_pylist()
                new = {i: row for row, i in enumerate(ids) if i not in sets}
                texts = batch[f"text_{side}"].take(pa.array(list(new.values()), pa.int64()))
                hashed = texts_word_hashes(texts.cast(pa.binary()).to_pylist())
                sets.update(zip(new, (np.unique(shingles(w)) for w in hashed), strict=True))
            keep = []
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
                x, y = sets[a], sets[b]
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _own_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose text has the set they are listed for, in case an id repeats."""
    for batch in batches:
        own = [_set_id(found) for found in _shingle_sets(batch)]
        yield batch.filter(pa.array(batch["set_id"].to_numpy() == np.array(own, np.int64)))


class _Scratch:
    """Intermediate tables of one run, written so that a lost executor repeats little.

    Each can be removed once its successors are written; only folders that
    this run made are.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: dict[str, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        self._paths[name] = run_dir(self._spark, name)
        df.write.parquet(self._paths[name])
        return self._spark.read.parquet(self._paths[name])

    def remove(self, *names: str) -> None:
        jvm = self._spark.sparkContext._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
            path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _texts_of(pairs: DataFrame, sets: DataFrame, documents: DataFrame, scratch: _Scratch) -> DataFrame:
    """``set_id`` and ``text`` of one document for each set in ``pairs``.

    A bitmap of FILTER_BITS bits, marked with the wanted ids, is sent to all
    tasks, so that few other texts are shuffled.  A corpus that marks most
    bits only loses this saving.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(
        sets, "set_id").select("set_id", F.col("first_doc").alias("doc_id"))
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    marks = wanted.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
    marked = (
        documents.withColumn("bit", bit).withColumn("word", F.floor(F.col("bit") / 64))
        .join(F.broadcast(marks), "word")
        .filter(F.expr("shiftrightunsigned(bits, cast(bit % 64 as int)) & 1L = 1L"))
    )
    found = marked.select("doc_id", "text").join(wanted, "doc_id").select("set_id", "text")
    return scratch.write(found.mapInArrow(_own_text, "set_id long, text string"), "texts").dropDuplicates(["set_id"])


def _promising(pairs: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """Pairs that share enough of their prefixes to be similar.

    Of the shingles behind its prefix, a set has one less than it needs to
    share.  What two sets share thus lies in both prefixes, or behind the
    prefix of one of them.
    """
    for side in "ab":
        pairs = pairs.join(prefixes.select(F.col("set_id").alias(side), F.col("n").alias(f"n_{side}"),
                                           F.col("tokens").alias(f"tokens_{side}")), side)
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    behind = F.ceil(percent * F.greatest("n_a", "n_b") / 100) - 1
    return pairs.filter((100 + percent) * (both + behind) >= percent * (F.col("n_a") + F.col("n_b"))
                        ).select("a", "b")


def _links(pairs: DataFrame, sets: DataFrame, documents: DataFrame, percent: int,
           scratch: _Scratch, name: str) -> DataFrame:
    """The pairs of set ids ``a`` and ``b`` that are similar enough, written out."""
    texts = _texts_of(pairs, sets, documents, scratch)
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("set_id").alias(side), F.col("text").alias(f"text_{side}")),
                           side)
    links = scratch.write(pairs.select("a", "b", "text_a", "text_b").mapInArrow(
        _compare(percent), "a long, b long"), name)
    scratch.remove("texts")
    return links


def _grouped(index: DataFrame, links: DataFrame, scratch: _Scratch, name: str) -> DataFrame:
    """The index with the group that each set belongs to by the links so far.

    Shingles that occur in one group only are left out: they can't join two
    groups, now or after further links.
    """
    groups = connected_components(links).withColumnRenamed("node", "set_id")
    labelled = scratch.write(index.select(_POSTING).join(groups, "set_id", "left").select(
        *_POSTING, F.coalesce("component", "set_id").alias("group")), "labelled")
    several = labelled.groupBy("token").agg(F.min("group").alias("least"), F.max("group").alias("most")).filter(
        "least < most").select("token")
    grouped = scratch.write(labelled.join(several, "token", "left_semi"), name)
    scratch.remove("labelled")
    return grouped


def _opened(grouped: DataFrame, percent: int) -> DataFrame:
    """Sets with the other groups that may hold a similar one, per shared shingle.

    Each row also names the group's most typical member for the shingle.
    Every two groups are matched from one side only.
    """
    matrix = grouped.groupBy("token", "group").agg(
        F.min("n").alias("n"), F.max(F.col("n") - F.col("place")).alias("rest"),
        F.min(F.struct("place", "set_id", "n")).alias("typical"))
    return (
        grouped.alias("q").join(matrix.alias("g"), "token")
        .filter((F.col("q.group") > F.col("g.group")) & _may_link("q", "g", percent, rest_b="g.rest"))
        .select("token", "q.set_id", "q.n", "q.place", F.col("g.group").alias("group"), "g.typical")
    )


def near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Components of documents linked by shingle sets of ``percent`` similarity.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its
    set) and ``component_id``, the smallest ``doc_id`` reachable by links.

    A text of one to four words is one shingle.  NULL texts and texts
    without words have an empty set and link with nothing.  Rows with a NULL
    ``doc_id`` cannot be named by others: they link with nothing and have a
    NULL component.  Repeated rows share a component; other columns are
    ignored.
    """
    spark = documents.sparkSession
    source = documents.select(F.col("doc_id").cast("long"), "text")
    scratch = _Scratch(spark)
    described = scratch.write(source.mapInArrow(
        _describe, "doc_id long, n long, set_id long, counter long, total long"), "sets")
    named = source.filter("doc_id IS NOT NULL")

    ranks = np.zeros(1 << COUNTER_BITS, np.uint8)
    # At most one row per counter reaches the driver, whatever the corpus size.
    full = described.filter("counter IS NOT NULL").groupBy("counter").agg(
        F.ceil(F.log2(F.sum("total"))).cast("int").alias("rank")).toPandas()
    ranks[full["counter"]] = full["rank"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A frequent shingle spreads over SPREAD tasks, each with a typical set of its own.
    spread = F.when(F.col("frequent"), F.pmod("set_id", F.lit(SPREAD))).otherwise(0)
    index = scratch.write(
        named.mapInArrow(_prefixes(ranks, percent),
                         "token long, set_id long, n int, place int, frequent boolean")
        .repartition(parts, "token", spread).sortWithinPartitions("token", "place", "set_id")
        .mapInArrow(_index, "token long, set_id long, n int, place int, "
                            "typical long, typical_n int, typical_place int"), "index")

    sets = described.filter("n > 0 AND doc_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"))
    typical = F.struct(F.col("typical").alias("set_id"), F.col("typical_n").alias("n"),
                       F.col("typical_place").alias("place"))
    first_pairs = (
        index.select(F.struct("set_id", "n", "place").alias("x"), typical.alias("y"))
        .filter((F.col("x.set_id") != F.col("y.set_id")) & _may_link("x", "y", percent))
        .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()
    )
    prefixes = scratch.write(index.groupBy("set_id").agg(
        F.first("n").alias("n"), F.collect_set("token").alias("tokens")), "prefixes")
    first_pairs = scratch.write(_promising(first_pairs, prefixes, percent), "first-pairs")
    first_links = _links(first_pairs, sets, named, percent, scratch, "first-links")
    # One link joins a set to a group, so the group's typical members are tried first.
    grouped = _grouped(index, first_links, scratch, "grouped")
    scratch.remove("index")
    typical = _opened(grouped, percent).groupBy("set_id", "group").agg(F.min("typical").alias("t")).select(
        F.col("set_id").alias("a"), F.col("t.set_id").alias("b"))
    next_pairs = scratch.write(_promising(typical, prefixes, percent), "next-pairs")
    links = first_links.unionByName(_links(next_pairs, sets, named, percent, scratch, "next-links"))

    grouped = _grouped(grouped, links, scratch, "regrouped")
    scratch.remove("grouped")
    last_pairs = (
        _opened(grouped, percent).alias("q").join(grouped.alias("m"), ["token", "group"])
        .filter(_may_link("q", "m", percent))
        .select(F.col("q.set_id").alias("a"), F.col("m.set_id").alias("b")).distinct()
        .join(next_pairs, ["a", "b"], "left_anti")
    )
    last_pairs = scratch.write(_promising(last_pairs, prefixes, percent), "last-pairs")
    scratch.remove("regrouped", "prefixes")
    components = connected_components(links.unionByName(
        _links(last_pairs, sets, named, percent, scratch, "last-links")))

    placed = scratch.write(sets.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "first_doc", F.coalesce("component", "set_id").alias("component")), "placed")
    smallest = placed.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    per_set = placed.join(smallest, "component").select("set_id", "component_id")
    rows = described.filter("counter IS NULL")
    linked = rows.filter("n > 0 AND doc_id IS NOT NULL").join(per_set, "set_id")
    alone = rows.filter("n = 0 OR doc_id IS NULL").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", F.col("n").alias("n_shingles"), "component_id"]
    return linked.select(columns).unionByName(alone.select(columns))
