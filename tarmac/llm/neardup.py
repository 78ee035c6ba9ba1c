"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its runs of words. Sixteen independent trees branch
the documents: at each level a tree chooses the smallest token of a set under a
hash of its own, and documents with equal choices share a node. Small nodes are
compared exhaustively, large ones branch again, and a node that stays large is
compared in blocks. At a similarity of 0.8, a pair shares a node of a given tree
with probability 0.8 on the first level, so the trees together miss less than
one pair in 10**10 there.

Equal sets are one class from the start. Every node first links its members to
its smallest one; after that, only members that are still in different
components are compared. So a group of thousands of copies needs few pairs.
All links are confirmed on the full sets. Where a node holds many members, their
texts meet once in each pair of blocks, not once in each pair of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.arrays import mix, packed_text, shingle_sets, text_bytes
from tarmac.llm.graph import components
from tarmac.session import fresh_dir
from tarmac.sources.tables import read_table

TREES, LEVELS = 16, 3
SKETCH = 256
NODE = 64
BLOCK = 512
BLOCK_TOKENS = 1 << 19
# Of 256 minwise tokens, a pair at similarity 0.8 shares 205 on average, with a
# standard deviation of 6.4; 176 is four and a half deviations below.
SHARED_TOKENS = 176
_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, SKETCH, dtype=np.uint64) | np.uint64(1)


def minwise(tokens: np.ndarray) -> np.ndarray:
    """The smallest token of a set under each of the hash functions."""
    out = np.empty(SKETCH, np.uint64)
    for a in range(0, SKETCH, 16):
        hashed = tokens[:, None] * _SEEDS[a:a + 16]
        hashed ^= hashed >> np.uint64(32)
        out[a:a + 16] = hashed.min(axis=0)
    return mix(out)


def _sketch(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, paths, sketches = [], [], [], []
            for tokens in shingle_sets(*text_bytes(batch.column(1)), words):
                sizes.append(len(tokens))
                if len(tokens):
                    least = minwise(tokens)
                    prints.append(int((mix(tokens).sum(dtype=np.uint64) ^ np.bitwise_xor.reduce(tokens)).view(np.int64)))
                    paths.append(least[:TREES * LEVELS].view(np.int64))
                    sketches.append((least & np.uint64(255)).astype(np.uint8).tobytes())
                else:
                    prints.append(None)
                    paths.append(None)
                    sketches.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()),
                 pa.array(paths, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                names=["id", "n", "print", "path", "sketch"])
    return run


def _alike(sketches: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Equal minwise tokens for each pair of a sketch and another one."""
    return np.stack([(others == s).sum(axis=1) for s in sketches]) if len(sketches) else np.zeros((0, len(others)))


def _compare(percent: int):
    """Members of a node with their possible partners in other components. A
    group has the rows of one or two blocks; side 0 meets side 1, or itself.
    Members that are only partners have an empty list.

    Distances of sets obey the triangle inequality: two members whose distances
    from the node's smallest member differ too much are no pair. Two documents
    may share nodes in several trees; only the first of these has the pair.
    """
    def run(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        earlier = np.asarray(group["nodes"].combine_chunks().flatten().fill_null(0)).reshape(-1, TREES)[:, :tree]
        part, ids, comps, apart = (np.asarray(group[c]) for c in ("side", "id", "component", "apart"))
        sketches = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
        left, right = np.flatnonzero(part == 0), np.flatnonzero(part == (1 if (part == 1).any() else 0))
        near = (_alike(sketches[left], sketches[right]) >= SHARED_TOKENS) & (comps[left][:, None] != comps[right])
        near &= ~(np.abs(apart[left][:, None] - apart[right]) > 1 - percent / 100 + 1e-9)
        a, b = np.nonzero(near)
        a, b = left[a], right[b]
        met = np.zeros(len(a), bool)
        for node in earlier.T:
            met |= (node[a] == node[b]) & (node[a] != 0)
        a, b = a[~met], b[~met]
        a, b = np.minimum(a, b), np.maximum(a, b)
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        repeated = np.concatenate(([False], (a[1:] == a[:-1]) & (b[1:] == b[:-1])))[:len(a)]
        a, b = a[~repeated], b[~repeated]
        taking = np.union1d(a, b)
        ends = np.searchsorted(a, taking, side="right")
        partners = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(ids[b], pa.int64()))
        return pa.table({"node": group["node"].take(taking), "i": group["i"].take(taking), "j": group["j"].take(taking),
                         "id": ids[taking], "component": comps[taking], "partners": partners})
    return run


def _link(words: int, percent: int):
    """Links among the members of a group, judged on their full sets. Only links
    that join two components are given, as more would change no component."""
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids = np.asarray(group["id"])
        held = [zstandard.decompress(t) for t in group["text"].to_pylist()]
        sets = list(shingle_sets(np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)]), words))
        sizes = np.array([len(s) for s in sets])
        tokens, codes = np.unique(np.concatenate(sets), return_inverse=True)
        codes = np.split(codes, np.cumsum(sizes)[:-1])
        component = np.unique(np.asarray(group["component"]), return_inverse=True)[1]
        present = np.zeros(len(tokens), bool)
        links = []
        for a, partners in enumerate(group["partners"].to_pylist()):
            others = np.searchsorted(ids, np.array(partners, np.int64))
            others = others[component[others] != component[a]]
            present[codes[a]] = True
            shared = np.array([np.count_nonzero(present[codes[b]]) for b in others], np.int64)
            present[codes[a]] = False
            for b in others[100 * shared >= percent * (sizes[a] + sizes[others] - shared)]:
                if component[a] != component[b]:
                    links.append((ids[a], ids[b]))
                    component[component == component[b]] = component[a]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})
    return run


def _node(tree: Column, levels: int) -> Column:
    """The node that a path reaches in a tree after so many choices."""
    return F.xxhash64(tree, *(F.get("path", tree * LEVELS + i) for i in range(levels)))


def _confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Each pair's distance on the full sets, and whether it is a link."""
    def sets(ids: pa.Array, packed: pa.Array) -> tuple[list, np.ndarray]:
        _, first, at = np.unique(np.asarray(ids), return_index=True, return_inverse=True)
        held = [zstandard.decompress(t) for t in packed.take(pa.array(first)).to_pylist()]
        offsets = np.concatenate(([0], np.cumsum([len(t) for t in held])))
        return list(shingle_sets(np.frombuffer(b"".join(held), np.uint8), offsets, words)), at

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                (own, i), (other, j) = (sets(part.column(c), part.column(t)) for c, t in (("a", "s"), ("b", "t")))
                linked, apart = [], []
                for s, t in zip((own[x] for x in i), (other[x] for x in j)):
                    shared = len(np.intersect1d(s, t, assume_unique=True))
                    linked.append(100 * shared >= percent * (len(s) + len(t) - shared))
                    apart.append(1 - shared / (len(s) + len(t) - shared))
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(linked), pa.array(apart)],
                                                 names=["a", "b", "linked", "apart"])

    both = (pairs.join(texts.toDF("b", "t"), "b").join(texts.toDF("a", "s"), "a").select("a", "b", "s", "t"))
    return both.mapInArrow(judge, "a bigint, b bigint, linked boolean, apart double")


def _may_link(n: str, m: str, percent: int) -> Column:
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Per row ``key``, n_shingles, component_id and kept.

    Two documents are linked when their sets of runs of ``words`` words have a
    Jaccard similarity of at least ``percent`` / 100. A text with fewer words is
    one run; null, empty and blank texts are linked with nothing. component_id is
    the smallest id that links reach, and kept says that it is the row's own. A
    null id has a null component and is kept; rows that repeat an id share one.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "near-duplicates")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    rows = written(texts.mapInArrow(_sketch(words), "id bigint, n bigint, print bigint, path array<bigint>, sketch binary"), "rows")
    # One class for each distinct set, named by its smallest document.
    filled = rows.where("id is not null and n > 0")
    named = filled.groupBy("print", "n").agg(F.min("id").alias("class"))
    classes = written(filled.join(named, ["print", "n"]).where("id = class").dropDuplicates(["id"])
                      .select("id", "n", "path", "sketch"), "classes")

    # A node's members all meet its smallest one.
    members = (classes.select("id", "n", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "path")
               .select("id", "n", "tree", _node(F.col("tree"), 1).alias("node")))
    heads = members.groupBy("node").agg(F.min("id").alias("a"), F.count("*").alias("size")).where("size > 1")
    shared = written(members.join(heads, "node").drop("size"), "shared")
    stars = shared.where("id <> a").select("a", F.col("id").alias("b")).distinct()
    first = written(_close(stars, classes, percent), "pairs")
    # Texts are read again only for documents that may have a partner.
    wanted = written(first.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "wanted")
    again = written(texts.join(wanted, "id", "left_semi").select("id", packed_text("text").alias("text")), "texts")
    judged = written(_confirm(first, again, words, percent), "judged")
    links = judged.where("linked").select("a", "b")
    group = components(links)

    # Nodes that still hold several components: branch the large ones.
    left = (shared.join(group.withColumnRenamed("node", "id"), "id", "left")
            .join(judged.select("a", F.col("b").alias("id"), "apart"), ["a", "id"], "left")
            .select("id", "n", "tree", "node", F.coalesce("component", "id").alias("component"),
                    F.when(F.col("id") == F.col("a"), 0.0).otherwise(F.col("apart")).alias("apart")))
    candidates = None
    for level in range(1, LEVELS + 1):
        if level > 1:
            left = (left.where(F.col("members") > NODE).select("id", "n", "tree", "component", "apart").join(classes.select("id", "path"), "id")
                    .select("id", "n", "tree", "component", "apart", _node(F.col("tree"), level).alias("node")))
        state = left.groupBy("node").agg(F.count("*").alias("members"), F.sum("n").alias("tokens"), F.min("component").alias("low"),
                                         F.max("component").alias("high")).where("low <> high")
        left = written(left.drop("members", "tokens").join(state.select("node", "members", "tokens"), "node"), f"left{level}")
        part = (left if level == LEVELS else left.where(F.col("members") <= NODE)).select("tree", "node", "id", "component", "apart", "members", "tokens")
        candidates = part if candidates is None else candidates.union(part)
    candidates = written(candidates, "candidates")
    # The node of each document in every tree; null where it has none to compare in.
    nodes = candidates.groupBy("id").agg(F.array(*(F.max(F.when(F.col("tree") == t, F.col("node"))) for t in range(TREES))).alias("nodes"))
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK, F.least(F.col("members"), F.col("tokens") / BLOCK_TOKENS)))
    own = F.pmod(F.xxhash64("id"), blocks)
    # Block i meets itself and every other block once.
    dealt = (candidates.join(nodes.join(classes.select("id", "sketch"), "id"), "id").withColumns({"own": own, "blocks": blocks})
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
             .select("tree", "node", "nodes", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     (F.col("own") > F.col("other")).cast("int").alias("side"), "id", "component", "apart", "sketch"))
    second = written(dealt.groupBy("node", "i", "j").applyInArrow(
        _compare(percent), "node bigint, i bigint, j bigint, id bigint, component bigint, partners array<bigint>"), "partners")
    missing = second.select("id").distinct().join(wanted, "id", "left_anti")
    rest = written(texts.join(written(missing, "missing"), "id", "left_semi").select("id", packed_text("text").alias("text")), "more-texts")
    more = written(second.join(again.union(rest).dropDuplicates(["id"]), "id").groupBy("node", "i", "j")
                   .applyInArrow(_link(words, percent), "a bigint, b bigint"), "more-links")
    group = components(links.union(more))

    found = rows.join(named, ["print", "n"], "left").join(
        group.withColumnRenamed("node", "class"), "class", "left")
    component = F.coalesce("component", "class", "id")
    return found.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _close(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose sizes and sketches allow a link."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s, t = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, SKETCH) for i in (2, 3))
            yield batch.select(["a", "b"]).filter(pa.array((s == t).sum(axis=1) >= SHARED_TOKENS))

    sketch = classes.select("id", "n", "sketch")
    both = (pairs.join(sketch.toDF("a", "n", "s"), "a").join(sketch.toDF("b", "m", "t"), "b")
            .where(_may_link("n", "m", percent)).select("a", "b", "s", "t"))
    return both.mapInArrow(judge, "a bigint, b bigint")


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document, on runs of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4)
