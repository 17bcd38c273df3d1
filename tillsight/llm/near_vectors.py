"""Near-duplicate embeddings: a navigable small-world graph per shard, searched by every vector.

Vectors are dealt to shards of limited size.  Each shard gets a hierarchical graph: every layer links near
vectors, higher layers hold ever fewer of them, and a search descends from the sparsest.  All vectors then search
all shards: they stream past a task's one graph, so that no task holds more than a shard and a batch of vectors.  A search follows a beam of the best vectors met so far; beams are widened while they are
full of links, and until a sample of the searches finds nearly all links that a full comparison finds.  Vectors that
even a wide beam shows amid a crowd have their links counted in blocks.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.components import components
from tillsight.llm.durable import durable

COSINE = 0.95
#: Shards hold at most about this many vectors and components; smaller tables still get several, to be built at once.
SHARD_ROWS, SHARD_NUMBERS, LEAST_SHARDS = 100_000, 1 << 24, 8
#: A task leads the vectors of about this many shards past its graph.
SHARDS_PAST = 4
#: Links per vector and layer; each layer has one vector in eight of the one below.
WIDTH, THINNING = 24, 8
BUILD_BEAM, BATCH = 48, 1024
#: So many searches of each block are audited, and must find this share of their links.
AUDITED, RECALL = 256, 0.99
#: A vector with more links than this in one shard is in a crowd.
CROWD = 64
_VISITED_BYTES, _SEARCHES, _BLOCK = 64 << 20, 4096, 1 << 22


class Graph(NamedTuple):
    """A shard: ids, how many equal vectors each stands for, vectors of length 1, and for each layer, from the lowest,
    the links of its vectors.  Layers hold the first of the vectors, so places are the same in all of them."""

    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    layers: list[np.ndarray]


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the ``beam`` nearest vectors met when following links from its entry, with their cosines; -1 if none."""
    step = max(1, min(_SEARCHES, _VISITED_BYTES // len(links)))
    parts = [_beams(vectors, links, queries[i : i + step], entry[i : i + step], beam) for i in range(0, len(queries), step)]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _beams(vectors, links, queries, entry, beam):
    n = len(queries)
    met, found = np.zeros((n, len(links)), bool), np.full((n, beam), -1)
    near, fresh = np.full((n, beam), -np.inf, np.float32), np.zeros((n, beam), bool)
    found[:, 0], near[:, 0], fresh[:, 0] = entry, np.einsum("qd,qd->q", vectors[entry], queries), True
    met[np.arange(n), entry] = True
    rows = np.arange(n)
    while len(rows):
        best = np.where(fresh[rows], near[rows], -np.inf).argmax(axis=1)
        going = fresh[rows, best]
        rows, best = rows[going], best[going]
        if not len(rows):
            break
        fresh[rows, best] = False
        after = links[found[rows, best]]
        new = (after >= 0) & ~met[rows[:, None], after]
        row, place = np.nonzero(new)
        target = after[row, place]
        met[rows[row], target] = True
        close = np.full(after.shape, -np.inf, np.float32)
        close[row, place] = np.einsum("qd,qd->q", vectors[target], queries[rows[row]])
        every = np.concatenate([near[rows], close], axis=1)
        top = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
        near[rows] = np.take_along_axis(every, top, axis=1)
        found[rows] = np.take_along_axis(np.concatenate([found[rows], after], axis=1), top, axis=1)
        fresh[rows] = np.take_along_axis(np.concatenate([fresh[rows], new], axis=1), top, axis=1)
    found[near == -np.inf] = -1
    return found, near


def _choose(vectors: np.ndarray, candidates: np.ndarray, near: np.ndarray) -> np.ndarray:
    """The links to keep of each row of candidates: first those nearer to the row's own vector than to any kept one,
    which lead in different directions, then the nearest others."""
    order = np.argsort(-near, axis=1, kind="stable")
    candidates, near = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(near, order, axis=1)
    between = vectors[candidates] @ vectors[candidates].transpose(0, 2, 1)
    kept = np.zeros(candidates.shape, bool)
    for i in range(candidates.shape[1]):
        kept[:, i] = (near[:, i] > -np.inf) & ~(kept & (between[:, i] > near[:, i, None])).any(axis=1)
    rank = np.argsort(np.where(near == -np.inf, 2, ~kept), axis=1, kind="stable")[:, :WIDTH]
    chosen = np.take_along_axis(candidates, rank, axis=1)
    return np.where(np.take_along_axis(near, rank, axis=1) > -np.inf, chosen, -1)


def _link(vectors: np.ndarray, links: np.ndarray, start: int, stop: int, entry: np.ndarray) -> None:
    """Insert the vectors from ``start`` to ``stop`` into a layer that holds those before."""
    new = vectors[start:stop]
    among = new @ new.T
    np.fill_diagonal(among, -np.inf)
    top = np.argpartition(-among, min(WIDTH, len(new)) - 1, axis=1)[:, :WIDTH]
    found, near = top + start, np.take_along_axis(among, top, axis=1)
    if start:
        before, close = beam_search(vectors, links[:start], new, entry, BUILD_BEAM)
        found, near = np.concatenate([found, before], axis=1), np.concatenate([near, close], axis=1)
    links[start:stop, : min(WIDTH, found.shape[1])] = _choose(vectors, found, near)
    # Each vector that was linked to links back, and chooses anew between its old links and the nearest new ones.
    source, place = np.nonzero(links[start:stop] >= 0)
    target = links[start:stop][source, place]
    source += start
    close = np.einsum("qd,qd->q", vectors[source], vectors[target])
    order = np.lexsort((-close, target))
    source, target, close = source[order], target[order], close[order]
    targets, first = np.unique(target, return_index=True)
    rank = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
    few = rank < WIDTH
    row = np.searchsorted(targets, target[few])
    for i in range(0, len(targets), BATCH):
        part, mine = targets[i : i + BATCH], (row >= i) & (row < i + BATCH)
        back, near = np.full((len(part), 2 * WIDTH), -1), np.full((len(part), 2 * WIDTH), -np.inf, np.float32)
        old = links[part]
        back[:, :WIDTH] = old
        near[:, :WIDTH] = np.where(old >= 0, np.einsum("qmd,qd->qm", vectors[old], vectors[part]), -np.inf)
        double = (source[few][mine, None] == old[row[mine] - i]).any(axis=1)
        spot = row[mine] - i, WIDTH + rank[few][mine]
        back[spot], near[spot] = source[few][mine], np.where(double, -np.inf, close[few][mine])
        links[part] = _choose(vectors, back, near)


def build_graph(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> Graph:
    """Build a shard's layers from the top; each layer's vectors enter where the layer above leads them."""
    sizes = [len(ids)]
    while sizes[-1] > THINNING * WIDTH:
        sizes.append(sizes[-1] // THINNING)
    graph = Graph(ids, copies, vectors, [])
    for size in reversed(sizes):
        links, start = np.full((size, WIDTH), -1), 0
        entry = descend(graph, vectors[:size])
        graph.layers.insert(0, links)
        while start < size:
            stop = min(size, start + max(WIDTH, min(BATCH, start)))
            inside = np.where(entry[start:stop] < start, entry[start:stop], 0)
            _link(vectors, links, start, stop, inside)
            start = stop
        _adopt(links)
    return graph


def _adopt(links: np.ndarray) -> None:
    """Give each vector that no other links to a place among the links of one that it links to itself."""
    degree = np.bincount(links[links >= 0], minlength=len(links))
    for orphan in np.flatnonzero(degree == 0):
        for host in links[orphan][links[orphan] >= 0]:
            given = [i for i in range(WIDTH) if links[host, i] < 0 or degree[links[host, i]] > 1]
            if given:
                if links[host, given[-1]] >= 0:
                    degree[links[host, given[-1]]] -= 1
                links[host, given[-1]], degree[orphan] = orphan, 1
                break


def descend(graph: Graph, queries: np.ndarray, lowest: int = 0) -> np.ndarray:
    """The nearest vector that each query finds in the layers above ``lowest``."""
    entry = np.zeros(len(queries), np.int64)
    for links in reversed(graph.layers[lowest:]):
        found, near = beam_search(graph.vectors, links, queries, entry, 4)
        entry = found[np.arange(len(queries)), near.argmax(axis=1)]
    return entry


def _changed_copies(vectors: np.ndarray) -> np.ndarray:
    """Some of the vectors, each turned a little: queries that are known to have a neighbour."""
    some = vectors[np.linspace(0, len(vectors) - 1, min(AUDITED, len(vectors))).astype(int)]
    turned = some + np.random.default_rng(1).standard_normal(some.shape).astype(np.float32) * np.float32(0.2 / np.sqrt(some.shape[1]))
    return turned / np.linalg.norm(turned, axis=1, keepdims=True)


def find_links(graph: Graph, queries: np.ndarray, same: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector) for all found pairs with a cosine of at least ``COSINE`` in double precision; and the queries in a
    crowd, whose beam of ``CROWD`` vectors is still full of links.  Those have no pairs here: see ``_count_crowd``.

    The beam widens until the search finds nearly all true links of some of the queries, and of changed copies of the
    graph's vectors, since the queries may have no link at all.  ``same`` is the place of each query itself in the graph,
    or -1; that it finds itself counts for nothing.
    """
    asked = len(queries)
    audited = np.linspace(0, asked - 1, min(AUDITED, asked)).astype(int)
    queries = np.concatenate([queries, _changed_copies(graph.vectors)])
    same = np.concatenate([same, np.full(len(queries) - asked, -1)])
    audited = np.concatenate([audited, np.arange(asked, len(queries))])
    exact = np.concatenate([(queries[some] @ graph.vectors.T >= COSINE).sum(axis=1) for some in np.array_split(audited, 16)]) - (same[audited] >= 0)
    entry, beam = descend(graph, queries, 1), 16
    while True:
        left, width, pairs = np.arange(len(queries)), beam, []
        while len(left) and width <= max(beam, CROWD):
            width = min(width, len(graph.ids))
            found, near = beam_search(graph.vectors, graph.layers[0], queries[left], entry[left], width)
            full = (near.min(axis=1) >= COSINE - 1e-5) & (width < len(graph.ids))
            row, place = np.nonzero((near >= COSINE - 1e-5) & ~full[:, None])
            pairs.append((left[row], found[row, place]))
            left, width = left[full], width * 4
        query, vector = (np.concatenate(x) for x in zip(*pairs, strict=True))
        itself = same[query] == vector
        if beam >= len(graph.ids) or (np.isin(query, audited) & ~itself).sum() >= RECALL * exact[~np.isin(audited, left)].sum():
            return query[query < asked], vector[query < asked], left[left < asked]
        beam *= 4


def _labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest place that each of ``n`` places reaches through the pairs (a, b)."""
    label = np.arange(n)
    while True:
        low, before = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            return label


def _count_crowd(crowd: np.ndarray, vectors: np.ndarray, others: np.ndarray, copies: np.ndarray, same: np.ndarray, label: np.ndarray, own: np.ndarray, theirs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of links of each query of a crowd, and the labels after joining what they link.

    The queries are held against the whole shard block by block, so that no list of all their links ever exists: links are
    counted, and only those between places that still have different labels are looked at one by one.
    ``same`` is the place of each query itself among the others, or -1; ``own`` and ``theirs`` are places in ``label``.
    """
    counts, step = np.zeros(len(crowd), np.int64), max(1, _BLOCK // len(others))
    for i in range(0, len(crowd), step):
        rows = crowd[i : i + step]
        close = vectors[rows] @ others.T >= COSINE
        found = np.flatnonzero(same[rows] >= 0)
        close[found, same[rows[found]]] = False
        counts[i : i + step] = close @ copies.astype(np.float64)
        row, other = np.nonzero(close & (label[own[rows]][:, None] != label[theirs]))
        if len(row):
            label = _labels(label[own[rows[row]]], label[theirs[other]], len(label))[label]
    return counts, label


def _numbers(column: pa.Array) -> np.ndarray:
    """Lists of one length as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _unit(numbers: np.ndarray) -> np.ndarray:
    """Each row at length 1, in double precision."""
    raw = numbers.astype(np.float64)
    raw /= np.abs(raw).max(axis=1, keepdims=True)  # very large or small components have no square
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def _build(table: pa.Table) -> pa.Table:
    table = table.take(pa.array(np.random.default_rng(0).permutation(table.num_rows)))
    numbers = _numbers(table.column("embedding").combine_chunks())
    graph = build_graph(table.column("first").to_numpy(), table.column("copies").to_numpy(), _unit(numbers).astype(np.float32))
    # The vectors travel as they were given; those of length 1 follow from them.
    packed = pickle.dumps(graph._replace(vectors=numbers, layers=[links.astype(np.int32) for links in graph.layers]))
    return pa.table({"size": table.column("size")[:1], "shard": table.column("shard")[:1], "parts": table.column("parts")[:1], "graph": pa.array([packed], pa.binary())})


class _Shard:
    """A graph that vectors are led past, batch by batch, and the groups that their links have made of its own vectors."""

    def __init__(self, packed: bytes) -> None:
        graph = pickle.loads(packed)
        self.exact = _unit(graph.vectors)
        self.graph = graph._replace(vectors=self.exact.astype(np.float32))
        self.order = np.argsort(graph.ids, kind="stable")
        self.label = np.arange(len(graph.ids))

    def places(self, ids: np.ndarray) -> np.ndarray:
        """The place of each id in the graph, or -1."""
        spot = self.order[np.minimum(np.searchsorted(self.graph.ids, ids, sorter=self.order), len(self.order) - 1)]
        return np.where(self.graph.ids[spot] == ids, spot, -1)

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        """The number of links of each vector that has any, and one of the graph's vectors in its group."""
        graph, n, same = self.graph, len(self.graph.ids), self.places(ids)
        query, vector, crowd = find_links(graph, vectors.astype(np.float32), same)
        cosine = np.concatenate([np.einsum("qd,qd->q", vectors[query[j : j + 65536]], self.exact[vector[j : j + 65536]]) for j in range(0, len(query), 65536)] or [np.empty(0)])
        true = (cosine >= COSINE) & (ids[query] != graph.ids[vector])
        query, vector = query[true], vector[true]
        # Places of the graph come first, so that each group that has one is named after it.
        own = np.where(same >= 0, same, n + np.arange(len(ids)))
        label = np.concatenate([self.label, np.arange(n, n + len(ids))])
        label = _labels(label[own[query]], label[vector], len(label))[label]
        links = np.bincount(query, graph.copies[vector], len(ids)).astype(np.int64)
        links[crowd], label = _count_crowd(crowd, vectors, self.exact, graph.copies, same, label, own, np.arange(n))
        self.label = label[:n]
        told = links > 0
        return _found(ids[told], graph.ids[label[own[told]]], links[told])

    def groups(self) -> pa.RecordBatch:
        told = np.flatnonzero(self.label != np.arange(len(self.label)))
        return _found(self.graph.ids[told], self.graph.ids[self.label[told]], np.zeros(len(told), np.int64))


def _found(first: np.ndarray, root: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(first), pa.array(root), pa.array(links)], ["first", "root", "links"])


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lead vectors past the graph in the row before them."""
    shard = None
    for batch in batches:
        graphs = np.flatnonzero(batch.column("graph").is_valid().to_numpy(zero_copy_only=False)).tolist()
        for start, stop in pairwise([0, *graphs, batch.num_rows]):
            if start in graphs and stop > start:
                if shard:
                    yield shard.groups()
                shard = _Shard(batch.column("graph")[start].as_py())
                start += 1
            if stop > start:
                asked = batch.slice(start, stop - start)
                yield shard.meet(asked.column("first").to_numpy(), _unit(_numbers(asked.column("embedding"))))
    if shard:
        yield shard.groups()


def near_vectors(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of 0.95 or more and group what links connect.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id reachable) and ``kept`` (true for that vector).  Vectors that are null, empty or zero, or
    hold null or non-finite components, link with nothing, and so do vectors of different lengths.  Equal vectors are
    folded into one before the search, and count as links of each other.  Ids are expected to be unique.
    """
    single = embeddings.schema[vector_column].dataType == T.ArrayType(T.FloatType(), embeddings.schema[vector_column].dataType.containsNull)
    vectors = embeddings.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<float>" if single else "array<double>").alias("embedding"))
    sound = F.expr("coalesce(size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0), false)")
    vectors = vectors.withColumn("key", F.when(sound & F.col("vec_id").isNotNull(), F.sha2(F.concat_ws(",", F.col("embedding").cast("array<string>")), 256)))
    folded = durable(vectors.where("key is not null").groupBy("key").agg(F.min(F.struct("vec_id", "embedding")).alias("x"), F.count("*").alias("copies")).select("key", F.col("x.vec_id").alias("first"), "x.embedding", "copies"))
    most = F.least(F.lit(SHARD_ROWS), F.ceil(F.lit(SHARD_NUMBERS) / F.col("size")))
    lengths = folded.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"))
    lengths = lengths.select("size", F.greatest(F.lit(LEAST_SHARDS), F.ceil(F.col("n") / most)).alias("shards")).withColumn("parts", F.ceil(F.col("shards") / SHARDS_PAST))
    tasks = lengths.agg(F.sum(F.col("shards") * F.col("parts"))).first()[0] or 1
    dealt = folded.withColumn("size", F.size("embedding")).join(F.broadcast(lengths), "size").withColumn("shard", F.pmod(F.xxhash64("first"), "shards"))
    built = durable(dealt.select("first", "copies", "embedding", "size", "shard", "parts").groupBy("size", "shard").applyInArrow(_build, "size int, shard long, parts long, graph binary"))
    up_to = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    graphs = built.select("size", "shard", "parts", up_to("parts").alias("part"), "graph")
    asked = dealt.select("size", up_to("shards").alias("shard"), "parts", F.pmod(F.xxhash64("first", F.lit(1)), "parts").alias("part"), "first", "embedding")
    asked = asked.join(F.broadcast(built.select("size", "shard")), ["size", "shard"], "left_semi")  # few vectors leave shards empty
    meetings = graphs.unionByName(asked, allowMissingColumns=True).repartitionById(tasks, (F.col("shard") * F.col("parts") + F.col("part")).cast("int"))
    meetings = meetings.sortWithinPartitions("size", "shard", "part", "first")  # the graph, without a first, leads
    found = durable(meetings.select("graph", "first", "embedding").mapInArrow(_search, "first long, root long, links long"))
    groups = components(found.select(F.col("first").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "first")
    counts = found.groupBy("first").agg(F.sum("links").alias("links"))
    facts = folded.select("key", "first", "copies").join(counts, "first", "left").join(groups, "first", "left")
    facts = facts.select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first").alias("head"))
    head = F.coalesce("head", "vec_id")
    return vectors.select("vec_id", "key").join(facts, "key", "left").select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), head.alias("component_id"), F.coalesce(head == F.col("vec_id"), F.lit(False)).alias("kept"))
