"""Approximate nearest neighbours by inner product, with an adaptive scan of dimensions.

Vectors get one more component that turns the largest inner product into the smallest
distance, and a random rotation that spreads their length evenly over all components.
K-means lists divide them. A bounded sample of the rows tells each query how near its
neighbours are at least, which rules out lists. Within each list that a query probes,
components are read in column blocks; after each block, a test on the distance so far gives
up candidates that are very unlikely to come near enough. What remains is scored on the
original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import stored

#: Most lists, training vectors for each, rows of a list and queries that one task compares, candidates read at a time.
MOST_LISTS, TRAINING_ROWS, BLOCK_ROWS, BLOCK_QUERIES, STRIDE = 4096, 32, 8192, 2048, 1024
#: Rows that every query is compared with first; components of a block; share of pairs from which on they are read one by one.
SAMPLE_ROWS, COLUMNS, FEW = 8192, 16, 0.1
#: How unlikely a wrong rejection is: the test allows this many deviations.
DEVIATIONS = 2.1


@dataclass
class Index:
    """What tasks need to place a vector: the rotation, the largest squared length and the lists' centres."""

    rotation: np.ndarray
    longest: float
    centres: np.ndarray
    sample: np.ndarray
    sample_ids: np.ndarray

    def rotate(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Rotated vectors with the further component. Queries are brought to the largest length, which keeps their order."""
        squares = (vectors**2).sum(axis=1)
        if queries:
            more = np.zeros(len(vectors))
            vectors = vectors * np.sqrt(self.longest / squares)[:, None]
        else:
            more = np.sqrt(np.maximum(self.longest - squares, 0))
        return np.column_stack([vectors, more]) @ self.rotation

    def limits(self, scores: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """The squared distances that inner products with these queries stand for."""
        return 2 * self.longest - 2 * (self.longest / (queries**2).sum(axis=1)) ** 0.5 * scores

    def distances(self, rotated: np.ndarray) -> np.ndarray:
        """Squared distance to every centre, less the vector's own square."""
        return (self.centres**2).sum(axis=1) - 2 * rotated @ self.centres.T


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def k_means(rows: np.ndarray, lists: int, rounds: int = 10, seed: int = 5) -> np.ndarray:
    """Centres of ``lists`` groups; an emptied group keeps its centre."""
    centres = rows[np.random.default_rng(seed).permutation(len(rows))[:lists]].copy()
    for _ in range(rounds):
        near = ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
        counts = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, rows)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def build_index(vectors: DataFrame, seed: int = 11) -> Index:
    """Lists as many as the square root of the rows, from a sample drawn by a hash of ``vec_id``."""
    rows, longest = vectors.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()
    lists = min(MOST_LISTS, max(1, round(rows**0.5)))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(lists * TRAINING_ROWS).toArrow()
    matrix = _matrix(sample.column("vector"))
    size = matrix.shape[1] + 1
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    index = Index(rotation, longest, np.zeros((1, size)), matrix[:SAMPLE_ROWS], sample.column("vec_id").to_numpy()[:SAMPLE_ROWS])
    index.centres = k_means(index.rotate(matrix), lists)
    return index


def scan(columns: list[np.ndarray], queries: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and candidate that may be nearer than the query's limit, by adaptive partial distances.

    ``columns`` are blocks of components, with a row per component and a column per
    candidate. Blocks are read for all pairs until few are left, then for those alone.
    """
    size, read, pairs, partial = queries.shape[1], 0, None, 0
    for block in columns:
        own = queries[:, read : read + len(block)]
        read += len(block)
        slack = 1 + (DEVIATIONS / read**0.5 if read < size else 1e-3)
        bound = limits * read / size * slack**2 + 1e-5
        if pairs is None:
            partial = partial + (own**2).sum(axis=1)[:, None] + (block**2).sum(axis=0) - 2 * own @ block
            near = partial <= bound[:, None]
            if read == size or near.mean() < FEW:
                pairs = np.nonzero(near)
                partial = partial[near]
        else:
            partial = partial + ((block.T[pairs[1]] - own[pairs[0]]) ** 2).sum(axis=1)
            near = partial <= bound[pairs[0]]
            pairs, partial = (pairs[0][near], pairs[1][near]), partial[near]
    return pairs


def _search(index: Index, wanted: int):
    def run(rows: pa.Table, probes: pa.Table) -> pa.Table:
        asked, ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if len(rows) and len(probes):
            own, vectors, queries = rows.column("vec_id").to_numpy(), _matrix(rows.column("vector")), _matrix(probes.column("vector"))
            turned, rotated = index.rotate(vectors).astype(np.float32) / index.longest**0.5, index.rotate(queries, True).astype(np.float32) / index.longest**0.5
            limits = probes.column("limit").to_numpy() / index.longest
            for begin in range(0, len(own), STRIDE):
                part = turned[begin : begin + STRIDE].T
                query, near = scan([part[a : a + COLUMNS] for a in range(0, len(part), COLUMNS)], rotated, limits)
                near = near + begin
                asked, ids = np.append(asked, query), np.append(ids, own[near])
                scores = np.append(scores, (vectors[near] * queries[query]).sum(axis=1))
                order = np.lexsort((ids, -scores, asked))
                asked, ids, scores = asked[order], ids[order], scores[order]
                rank = np.arange(len(asked)) - np.searchsorted(asked, asked)
                last = rank == wanted - 1
                limits[asked[last]] = np.minimum(limits[asked[last]], index.limits(scores[last], queries[asked[last]]) / index.longest)
                asked, ids, scores = asked[rank < wanted], ids[rank < wanted], scores[rank < wanted]
            asked = probes.column("query").to_numpy()[asked]
        return pa.table({"query": pa.array(asked, pa.int64()), "vec_id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.float64())})

    return run


def _assign(index: Index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rotated = index.rotate(_matrix(batch.column("vector")))
                near = index.distances(rotated).argmin(axis=1)
                far = ((rotated - index.centres[near]) ** 2).sum(axis=1) ** 0.5
                yield batch.append_column("list", pa.array(near, pa.int32())).append_column("far", pa.array(far))

    return run


def _probe(index: Index, sizes: np.ndarray, radii: np.ndarray, share: float, wanted: int):
    """What each query starts from: its best rows of the sample, and the lists it is to read.

    These are the nearest ``share`` of all lists, or more until they hold ``wanted`` rows,
    without those in which every row is farther away than what the sample has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, STRIDE) for i in range(0, len(whole), STRIDE)):
                queries = _matrix(batch.column("vector"))
                best = np.argsort(-queries @ index.sample.T, axis=1)[:, :wanted]
                scores = (index.sample[best] * queries[:, None]).sum(axis=2)
                limits = index.limits(scores.min(axis=1), queries) if best.shape[1] == wanted else np.full(len(queries), np.inf)
                distances = index.distances(index.rotate(queries, True))
                order = distances.argsort(axis=1, kind="stable")
                enough = (np.cumsum(sizes[order], axis=1) < wanted).sum(axis=1) + 1
                within = np.maximum(distances + index.longest, 0) ** 0.5 <= (np.maximum(limits, 0) ** 0.5)[:, None] + radii + 1e-6 * index.longest**0.5
                most = np.maximum(enough, round(share * len(sizes)))
                lists = [o[:n][w[o[:n]]] for o, n, w in zip(order, most, within)]
                columns = [limits, pa.array(lists, pa.list_(pa.int32())), pa.array(list(index.sample_ids[best]), pa.list_(pa.int64())), pa.array(list(scores), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns[:1]), *columns[1:]], [*batch.schema.names, "limit", "lists", "ids", "scores"])

    return run


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that take part.

    Left out are null ids and vectors that are null, zero, hold a null or a non-finite
    component, or differ in length from most.
    """
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: x + F.lit(0.0))
    finite: Column = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    rows = stored(rows, "vectors")
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (size.n if size else 0))


def nearest(embeddings: DataFrame, queries: Column, k: int = 20, share: float = 0.7) -> DataFrame:
    """The ``k`` rows of largest inner product for every row that ``queries`` selects, itself excepted.

    ``embeddings`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, exact in double precision; equal scores go by ``vec_id``.
    ``share`` is the part of all lists that a query may read: the more the vectors lie in
    clusters, the less is needed for the same recall, and the more lists are ruled out anyway.
    Equal vectors are searched once, and of equal candidates only the first ``k`` + 1 by id
    can matter, so a very common vector costs no more than others. Rows of one id and
    vector count once. An empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    vectors = usable_vectors(embeddings).distinct()
    if vectors.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = build_index(vectors)
    among_equals = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = stored(vectors.withColumn("n", among_equals).where(F.col("n") <= k + 1).drop("n").mapInArrow(_assign(index), "vec_id long, vector array<double>, list int, far double"), "lists")
    sizes, radii = np.zeros(len(index.centres), np.int64), np.zeros(len(index.centres))
    for number, count, far in rows.groupBy("list").agg(F.count("*"), F.max("far")).collect():
        sizes[number], radii[number] = count, far

    asked = vectors.where(queries)
    heads = stored(asked.groupBy("vector").agg(F.min("vec_id").alias("query")), "queries")
    starts = stored(heads.mapInArrow(_probe(index, sizes, radii, share, k + 1), "vector array<double>, query long, limit double, lists array<int>, ids array<long>, scores array<double>"), "starts")
    probed = starts.select("query", "vector", "limit", F.explode("lists").alias("list"))
    calls = dict(probed.groupBy("list").count().collect())
    parts = spark.createDataFrame([(i, -(-int(n) // BLOCK_ROWS), -(-calls.get(i, 0) // BLOCK_QUERIES)) for i, n in enumerate(sizes) if n and i in calls], "list int, blocks int, turns int")
    own = lambda key, count: F.pmod(F.xxhash64(key), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = rows.join(F.broadcast(parts), "list").withColumn("block", own("vec_id", "blocks")).withColumn("turn", every("turns"))
    right = probed.join(F.broadcast(parts), "list").withColumn("turn", own("query", "turns")).withColumn("block", every("blocks"))
    keys = ["list", "block", "turn"]
    found = left.select(*keys, "vec_id", "vector").groupBy(*keys).cogroup(right.select(*keys, "query", "vector", "limit").groupBy(*keys)).applyInArrow(_search(index, k + 1), "query long, vec_id long, score double")

    first = starts.select("query", F.explode(F.arrays_zip(F.col("ids").alias("vec_id"), F.col("scores").alias("score"))).alias("s")).select("query", "s.*")
    found = found.unionByName(first.toDF("query", "vec_id", "score")).groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    top = found.withColumn("n", best).where(F.col("n") <= k + 1).drop("n")
    members = asked.select(F.col("vec_id").alias("query_id"), "vector").join(heads, "vector").select("query_id", "query")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return members.join(top, "query").where("vec_id != query_id").withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose id is divisible by 20."""
    return nearest(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
