"""Exact document self-join on the Jaccard similarity of word shingles, using a token-group matrix.

The index follows Li, Yu and Koudas (LES3, VLDB 2021); a token is the 64-bit hash of a shingle.

1. Similar sets are partitioned into groups of bounded size, and each group stores the union of its members' tokens.
   Those unions are the rows of a sparse group-by-token matrix.
2. A query's overlap with a group's union is an upper bound on its overlap with any member. A group that contains none
   of the query's rarest tokens can be pruned (prefix filtering), so the matrix is only read at those tokens.
3. For the remaining groups, the overlap with the full union is computed. A group's members are compared only with
   the queries whose upper bound meets the threshold.

As preprocessing, documents with too many unique shingles to match any other are filtered out, and identical sets are
deduplicated. Each group pair emits link counts and a spanning forest rather than all matching pairs, so a large
cluster of near-duplicates becomes many small matrix products distributed across the executors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from viatico.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    distinct_hashes,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    ragged_range,
    runs,
)
from viatico.llm.corpus import Corpus, bind_once
from viatico.llm.exchange import (
    BLOCK_SCHEMA,
    Exchange,
    Records,
    group_by_shard,
    concat_records,
    reduce_blocks,
    sum_by_key,
)
from viatico.llm.runtime import BATCH_BYTES, CheckpointStore
from viatico.llm.texts import (
    Words,
    to_list_array,
    get_list_offsets,
    split_batches,
    iter_text_slices,
)
from viatico.operators.components import connected_components
from viatico.operators.joins import prepare_for_skew_join
from viatico.schemas import INTEGER, struct_of
from viatico.session import get_shuffle_partitions

SETS_PER_GROUP = 256
TOKENS_PER_GROUP = 1 << 17

_SHARD_TEXT_BYTES = 6 << 20
_CACHE_BYTES = 1 << 19
_PRODUCT_COLUMNS = 4096

# In the matrix, the high bits of a token store log2 of its frequency, so rare tokens sort first.
_HASH_BITS = 57


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    sets_per_group: int = SETS_PER_GROUP,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` to other rows.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than ``shingle_words`` yields a
    single shingle. Two rows are linked if their Jaccard similarity is at least ``min_percent`` percent, and
    ``component_id`` is the smallest ``doc_id`` in the connected component.

    Null, empty and blank texts have no links. Rows with a null id are linked as usual, but ``component_id`` is null
    only if every id in the component is. Duplicate rows link to each other and produce duplicate results. Other
    columns are ignored, and empty input produces empty output.
    """
    classes = _classes(Corpus(docs), shingle_words, min_percent, sets_per_group)
    return classes.select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each ``similarity_classes`` component, with all its columns.

    Rows with the same id and text are deduplicated even if they contain no words.
    """
    corpus = Corpus(docs)
    duplicate_keys = (
        _classes(corpus, shingle_words, min_percent, SETS_PER_GROUP)
        .filter("key != first.key")
        .select("key")
    )
    return corpus.distinct.join(duplicate_keys, "key", "left_anti").select("row.*")


def _classes(
    corpus: Corpus, shingle_words: int, min_percent: int, sets_per_group: int
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``n_shingles``, ``n_links`` and the ``first`` row of its component."""
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent above 0 and at most 100"
        )
    with CheckpointStore(corpus.spark) as checkpoints:
        unique_counts = checkpoints.save(_count_unique_shingles(corpus, shingle_words))
        rows = checkpoints.save(
            _build_shingle_sets(corpus, unique_counts, shingle_words, min_percent)
        )
        rows = rows.withColumn(
            "first", struct(col("doc_id").isNull().alias("no_id"), "doc_id", "key")
        )
        candidates = rows.filter(col("digest").isNotNull())
        sets = checkpoints.save(
            candidates.groupBy("digest").agg(
                F.min("key").alias("id"),
                F.min("first").alias("first"),
                count("*").alias("copies"),
                any_value("tokens").alias("tokens"),
            )
        )
        groups = checkpoints.save(
            build_groups(
                checkpoints.save(_filter_shared_tokens(sets, min_percent)),
                sets_per_group,
            )
        )
        links = checkpoints.save(
            _search_groups(
                groups,
                find_candidate_group_pairs(groups, min_percent, sets_per_group),
                min_percent,
            )
        )
        labelled = candidates.drop("first").join(
            checkpoints.save(_label_components(sets, links, checkpoints)), "digest"
        )
        singletons = rows.filter(col("digest").isNull()).withColumn(
            "n_links", lit(0).cast("long")
        )
        columns = ["key", "doc_id", "n_shingles", "n_links", "first"]
        return CheckpointStore(corpus.spark).save(
            labelled.select(columns).union(singletons.select(columns))
        )


def shingle_hashes(texts: pa.Array, shingle_words: int) -> Records:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with the count per text."""
    return concat_records(
        _shingle_slice(texts[rows], shingle_words)
        for rows in iter_text_slices(texts, _CACHE_BYTES)
    )


def _shingle_slice(texts: pa.Array, shingle_words: int) -> Records:
    words = Words.of(texts)
    n_words = np.diff(words.offsets)
    hashes = words.hashes()
    counts = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    # Zero-pad each text so that a short text still fills one shingle.
    padded = np.insert(hashes, np.repeat(words.offsets[1:], shingle_words - 1), 0)
    shingles = np.zeros(max(len(padded) - shingle_words + 1, 0), np.uint64)
    for position in range(shingle_words):
        shingles *= GOLDEN_GAMMA
        shingles += padded[position : position + len(shingles)]
    shingles = mix64(
        shingles[
            ragged_range(lengths_to_offsets(n_words + shingle_words - 1)[:-1], counts)
        ]
    )
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_new = changes(shingles)
    is_new[offsets[:-1][counts > 0]] = True
    return [shingles[is_new], np.diff(lengths_to_offsets(is_new)[offsets])]


def _count_unique_shingles(corpus: Corpus, shingle_words: int) -> DataFrame:
    """Compute ``n_own`` per ``key``: a lower bound on the number of shingles that occur in no other row.

    Shingles are deduplicated per batch before the shuffle, so a frequent one is sent at most once per batch. Within
    a shard, 32 bits of the hash are enough, since a collision only lowers the bound.
    """
    exchange = Exchange.sized_for(corpus.n_bytes, _SHARD_TEXT_BYTES)

    def partition_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            shingles, counts = shingle_hashes(batch["text"], shingle_words)
            keys = np.repeat(batch["key"].to_numpy(), counts)
            indices, is_shared = _deduplicate_hashes(shingles, np.zeros_like(keys))
            fingerprints = (
                (shingles[indices] >> 32)
                .astype(np.uint32)
                .view(np.uint8)
                .reshape(-1, 4)
            )
            yield exchange.send(
                exchange.shard_of(shingles[indices]),
                [keys[indices], is_shared, fingerprints],
            )

    def deduplicate_records(records: Records) -> Records:
        keys, is_shared, fingerprints = records
        indices, is_shared = _deduplicate_hashes(
            fingerprints.view(np.uint32).ravel().astype(np.uint64) << 32, is_shared
        )
        return [keys[indices], is_shared, fingerprints[indices]]

    def count_unique(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
        for _, blocks in group_by_shard(batches):
            keys, is_shared, _ = reduce_blocks(blocks, deduplicate_records)
            run_starts, n_unique = runs(owner_keys := keys[is_shared == 0])
            yield [owner_keys[run_starts], n_unique]

    n_partitions = get_shuffle_partitions(corpus.spark)
    shards = exchange.gather(
        corpus.rows.select("key", "text").mapInArrow(partition_shingles, BLOCK_SCHEMA),
        n_partitions,
    )
    return sum_by_key(
        shards,
        count_unique,
        struct_of(key=INTEGER, n_own=INTEGER),
        corpus.n_rows,
        n_partitions,
    )


def _deduplicate_hashes(
    hashes: np.ndarray, is_shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's first index, in input order, and whether it repeats or was already marked as shared."""
    indices, occurrences = distinct_hashes(hashes)
    return indices, is_shared[indices] | (occurrences > 1)


def _build_shingle_sets(
    corpus: Corpus, unique_counts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Compute ``n_shingles`` for every row, plus ``tokens`` and their ``digest`` for rows that could have a match."""

    def build_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES // 8):
            shingles, counts = shingle_hashes(batch["text"], shingle_words)
            n_shared = counts - batch["n_own"].fill_null(0).to_numpy()
            is_candidate = 100 * n_shared >= min_percent * counts
            tokens, offsets = shingles[np.repeat(is_candidate, counts)].view(
                np.int64
            ), lengths_to_offsets(counts * is_candidate)
            digests = [
                (
                    hashlib.blake2b(tokens[start:end], digest_size=16).digest()
                    if end > start
                    else None
                )
                for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
            ]
            columns = [
                batch["key"],
                batch["doc_id"],
                counts,
                pa.array(digests, pa.binary()),
            ]
            names = ["key", "doc_id", "n_shingles", "digest", "tokens"]
            yield pa.record_batch([*columns, to_list_array(offsets, tokens)], names)

    rows = corpus.rows.select("key", "doc_id", "text").join(
        unique_counts, "key", "left"
    )
    return rows.mapInArrow(
        build_sets,
        "key long, doc_id long, n_shingles long, digest binary, tokens array<long>",
    )


def _filter_shared_tokens(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the distinct candidate sets, keeping only the ``tokens`` shared with another set, rarest first.

    A match can miss at most a fixed fraction of a set's tokens, so it must contain one of the first ``n_probes``.
    """
    postings = sets.select("id", explode("tokens").alias("token"))
    frequencies = postings.groupBy("token").count().filter("count > 1")
    ranked_token = shiftleft(floor(log2("count")), _HASH_BITS) + shiftrightunsigned(
        "token", 64 - _HASH_BITS
    )
    shared = (
        postings.join(prepare_for_skew_join(frequencies, "token"), "token")
        .groupBy("id")
        .agg(sort_array(collect_list(ranked_token)).alias("tokens"))
        .join(
            sets.select("id", "copies", F.size("tokens").cast("long").alias("size")),
            "id",
        )
    )
    min_overlap = expr(f"(size * {min_percent} + 99) div 100")
    return shared.withColumn("n_probes", F.size("tokens") - min_overlap + 1).filter(
        "n_probes > 0"
    )


def _rarity_level(token: Column) -> Column:
    return shiftright(token, _HASH_BITS)


def build_groups(sets: DataFrame, sets_per_group: int) -> DataFrame:
    """Return one row per ``group`` with its ``members``, their ``token_union``, ``probes`` and size range.

    Sets are bucketed by the minimum hash of their more frequent tokens. Near-duplicates share this signature because
    their edits produce rare tokens. Oversized buckets are hash-partitioned into as many groups as needed.
    """

    def min_hash_of_frequent_tokens(median_level: Column) -> Column:
        frequent_tokens = F.filter(
            "tokens", lambda token: _rarity_level(token) >= median_level - 1
        )
        return array_min(
            transform(
                frequent_tokens, lambda token: token.bitwiseAND((1 << _HASH_BITS) - 1)
            )
        )

    median_token = get("tokens", shiftright(F.size("tokens"), 1))
    with_signature = sets.withColumn(
        "signature", bind_once(_rarity_level(median_token), min_hash_of_frequent_tokens)
    )
    load_factor = greatest(
        count("*") / sets_per_group, F.sum("size") / TOKENS_PER_GROUP
    )
    group_counts = with_signature.groupBy("signature").agg(
        ceil(load_factor).alias("n_groups")
    )
    group_id = xxhash64("signature", pmod(xxhash64("id"), "n_groups"))
    grouped = (
        with_signature.join(
            prepare_for_skew_join(group_counts, "signature"), "signature"
        )
        .groupBy(group_id.alias("group"))
        .agg(
            collect_list(struct("id", "size", "copies", "n_probes", "tokens")).alias(
                "members"
            )
        )
    )
    probes = transform(
        "members", lambda member: F.slice(member["tokens"], 1, member["n_probes"])
    )
    return grouped.withColumns(
        {
            "token_union": sort_array(array_distinct(flatten("members.tokens"))),
            "probes": array_distinct(flatten(probes)),
            "smallest": array_min("members.size"),
            "largest": array_max("members.size"),
        }
    )


def find_candidate_group_pairs(
    groups: DataFrame, min_percent: int, sets_per_group: int
) -> DataFrame:
    """Return the distinct ``query`` and ``target`` group pairs where the target's matrix row contains a query probe.

    Frequent tokens are salted into slices to spread their join output across tasks.
    """
    n_slices = ceil(F.pow(2.0, _rarity_level(col("token"))) / (16 * sets_per_group))
    matrix = groups.selectExpr(
        "group AS target", "smallest", "largest", "explode(token_union) AS token"
    )
    matrix = matrix.withColumn("slice", pmod("target", n_slices))
    probes = groups.select("group", "smallest", "largest", explode("probes")).toDF(
        "query", "low", "high", "token"
    )
    probes = probes.withColumn("slice", explode(sequence(lit(0), n_slices - 1)))
    size_filter = f"100 * largest >= {min_percent} * low AND 100 * high >= {min_percent} * smallest"
    matches = probes.join(matrix, ["token", "slice"]).filter(
        f"query <= target AND {size_filter}"
    )
    return matches.select("query", "target").distinct()


class _GroupMembers(NamedTuple):
    id: np.ndarray
    size: np.ndarray
    copies: np.ndarray
    owner: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, members: pa.ListScalar) -> _GroupMembers:
        structs = members.values
        numeric_fields = [
            structs.field(name).to_numpy() for name in ("id", "size", "copies")
        ]
        tokens = structs.field("tokens")
        return cls(
            *numeric_fields,
            lengths_to_run_ids(np.diff(get_list_offsets(tokens))),
            tokens.flatten().to_numpy(),
        )


def _search_groups(groups: DataFrame, pairs: DataFrame, min_percent: int) -> DataFrame:
    """Compare candidate group pairs, emitting each linked set's ``id``, local ``root`` and partial ``n_links``."""

    def search_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                links
                for is_same_group, queries, token_union, members in zip(*batch.columns)
                if (
                    links := _search_group(
                        queries,
                        token_union.values.to_numpy(),
                        members,
                        is_same_group.as_py(),
                        min_percent,
                    )
                )
            ]
            if results:
                yield pa.record_batch(
                    concat_records(results), ["id", "root", "n_links"]
                )

    queries = groups.select(
        col("group").alias("query"), col("members").alias("queries")
    )
    targets = groups.select(col("group").alias("target"), "token_union", "members")
    group_pairs = pairs.join(queries, "query").join(targets, "target")
    group_pairs = group_pairs.select(
        expr("query = target").alias("is_same"), "queries", "token_union", "members"
    )
    return group_pairs.mapInArrow(search_pairs, "id long, root long, n_links long")


def _search_group(
    queries: pa.ListScalar,
    token_union: np.ndarray,
    members: pa.ListScalar,
    is_same_group: bool,
    min_percent: int,
) -> list[np.ndarray] | None:
    queries = _GroupMembers.of(queries)
    _, in_union = _search_sorted(queries.tokens, token_union)
    upper_bound = np.bincount(queries.owner[in_union], minlength=len(queries.id))
    is_candidate = 100 * upper_bound >= min_percent * queries.size
    if not is_candidate.any():
        return None

    members = _GroupMembers.of(members)
    token_mask = in_union & is_candidate[queries.owner]
    overlap = _intersection_sizes(
        queries._replace(
            owner=queries.owner[token_mask], tokens=queries.tokens[token_mask]
        ),
        members,
    )
    adjacency = 100 * overlap >= min_percent * (
        queries.size[:, None] + members.size - overlap
    )
    if is_same_group:
        np.fill_diagonal(adjacency, False)
        ids, n_links = queries.id, adjacency @ members.copies
    else:
        ids, n_links = np.append(queries.id, members.id), np.append(
            adjacency @ members.copies, queries.copies @ adjacency
        )
    left, right = np.nonzero(adjacency)
    roots = _find_component_roots(len(ids), left, right + len(ids) - len(members.id))
    return [column[n_links > 0] for column in (ids, ids[roots], n_links)]


def _search_sorted(
    tokens: np.ndarray, sorted_tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.minimum(
        np.searchsorted(sorted_tokens, tokens), len(sorted_tokens) - 1
    )
    return positions, sorted_tokens[positions] == tokens


def _intersection_sizes(queries: _GroupMembers, members: _GroupMembers) -> np.ndarray:
    """Compute the intersection size of each query with each member by multiplying their incidence matrices."""
    columns = np.sort(queries.tokens)
    columns = columns[changes(columns)]

    def build_incidence_matrix(sets: _GroupMembers, chunk: np.ndarray) -> np.ndarray:
        in_range = np.flatnonzero(
            (sets.tokens >= chunk[0]) & (sets.tokens <= chunk[-1])
        )
        positions, found = _search_sorted(sets.tokens[in_range], chunk)
        matrix = np.zeros((len(sets.id), len(chunk)), np.float32)
        matrix[sets.owner[in_range[found]], positions[found]] = 1
        return matrix

    chunks = np.split(columns, range(_PRODUCT_COLUMNS, len(columns), _PRODUCT_COLUMNS))
    return sum(
        (
            build_incidence_matrix(queries, chunk)
            @ build_incidence_matrix(members, chunk).T
        ).astype(np.int64)
        for chunk in chunks
    )


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, for a small in-memory graph."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _label_components(
    sets: DataFrame, links: DataFrame, checkpoints: CheckpointStore
) -> DataFrame:
    """For each set's ``digest``, return the ``first`` row of its component and the ``n_links`` of each of its rows.

    Only local roots that share a set still need merging, so a component contained in one group adds no edges.
    """
    min_roots = checkpoints.save(
        links.groupBy("id").agg(
            F.min("root").alias("home"), F.sum("n_links").alias("n_links")
        )
    )
    root_edges = links.join(min_roots, "id").select(
        col("root").alias("a"), col("home").alias("b")
    )
    linked = min_roots.join(
        connected_components(root_edges, checkpoints).toDF("home", "component"),
        "home",
        "left",
    )
    labelled = checkpoints.save(
        sets.join(linked, "id", "left").select(
            *(
                "digest",
                "first",
                coalesce("component", "home", "id").alias("component"),
            ),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    first_rows = labelled.groupBy("component").agg(F.min("first").alias("first"))
    return (
        labelled.drop("first")
        .join(prepare_for_skew_join(first_rows, "component"), "component")
        .drop("component")
    )
