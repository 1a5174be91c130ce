"""Exact Jaccard self-join on word shingles, using prefix filtering under several global orderings.

Two sufficiently similar sets share one of their first few shingles under any global ordering, so a
pair is verified only if its prefixes overlap under each of several orderings.

1. Hash ordering, which needs no statistics, prunes texts with too few shared prefix shingles.
2. The remaining sets are sorted rarest shingle first to keep boilerplate out of the prefixes. Each
   ordering uses a different hash to break ties within a frequency bucket.
3. Texts that share a prefix token are first compared only with that token's most central text,
   which clusters duplicates in linear time. The remaining cross-component candidates are compared
   next, so any pair that is skipped is either below the threshold or already connected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from barbwatch.llm.components import merge_components, relabel
from barbwatch.llm.shingles import with_shingles
from barbwatch.scratch import Store, stash, workspace

# A token stores a hash in this many low bits and its frequency bucket in the high bits.
_HASH_BITS = 56


def _floor_div(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))


@dataclass(frozen=True)
class Similarity:
    """Settings for matching texts at ``percent`` Jaccard similarity over ``width``-word shingles.

    ``orders`` is the number of frequency orderings; it affects performance but never the result.
    """

    width: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self):
        if not (
            self.width >= 1 and 1 <= self.percent <= 100 and 1 <= self.orders <= 30
        ):
            raise ValueError(f"out of range: {self}")

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap, and hence set size, needed to match a set of this size."""
        return _floor_div(size.cast("long") * self.percent + 99, 100)

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the maximum set size that can match a set of this size with the given overlap."""
        return (
            _floor_div(overlap.cast("long") * (100 + self.percent), self.percent) - size
        )


def _digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 224))


def _prefix_extension(size: Column, rule: Similarity) -> Column:
    """Return how far to extend a hash-order prefix past the shingles a matching set may lack.

    Prefixes of matching sets, both extended by ``n``, share ``n`` shingles. Requiring that many
    filters out coincidental overlaps.
    """
    return _floor_div(rule.least_overlap(size) + 7, 8)


def _hash_order_prefixes(docs: DataFrame, rule: Similarity) -> DataFrame:
    size = F.size("shingles")
    prefix_length = size - rule.least_overlap(size) + _prefix_extension(size, rule)
    return with_shingles(docs.withColumn("digest", _digest()), rule.width).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        "digest",
        size.alias("size"),
        prefix_length.alias("length"),
        F.slice("shingles", 1, prefix_length.cast("int")).alias("prefix"),
    )


def _distinct_texts(prefixes: DataFrame, rule: Similarity) -> DataFrame:
    """Return one ``node`` per distinct non-blank text.

    ``may_link`` flags the texts that pass the hash-order prefix filter.
    """
    unshared_counts = (
        prefixes.select("row", explode("prefix").alias("token"))
        .groupBy("token")
        .agg(F.min("row").alias("node"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("unshared"))
    )
    texts = (
        prefixes.filter(col("size") > 0)
        .groupBy("digest", "size", "length")
        .agg(F.min("row").alias("node"))
    )
    shared_count = col("length") - coalesce("unshared", lit(0))
    min_shared = _prefix_extension(rule.least_overlap(col("size")), rule)
    return texts.join(unshared_counts, "node", "left").select(
        "digest", "node", (shared_count >= min_shared).alias("may_link")
    )


def _build_shingle_sets(
    docs: DataFrame, texts: DataFrame, rule: Similarity
) -> DataFrame:
    deduplicated = docs.groupBy(_digest().alias("digest")).agg(
        first("text").alias("text")
    )
    candidates = deduplicated.join(texts.filter("may_link"), "digest").select(
        "node", "text"
    )
    sets = with_shingles(candidates, rule.width)
    return sets.select("node", F.size("shingles").alias("size"), "shingles")


def _encode_token(frequency_bucket: Column, hash_value: Column) -> Column:
    return shiftleft(frequency_bucket, _HASH_BITS) + shiftrightunsigned(
        hash_value, 64 - _HASH_BITS
    )


def _build_postings(sets: DataFrame, rule: Similarity, store: Store) -> DataFrame:
    """Build an inverted index of each set's prefix tokens under each frequency ordering.

    ``reach`` is the maximum size of a matching set whose first common token is this one. Shingles
    unique to one text sort first in every ordering and cannot match, so they are not indexed.
    """
    node_shingles = sets.select("node", "size", explode("shingles").alias("shingle"))
    counts = node_shingles.groupBy("shingle").count().filter(col("count") > 1)
    frequency_buckets = store(
        counts.select("shingle", floor(log2("count")).alias("frequency"))
    )
    shared_tokens = (
        node_shingles.join(frequency_buckets, "shingle")
        .select(
            "node",
            "size",
            _encode_token(col("frequency"), col("shingle")).alias("token"),
        )
        .groupBy("node", "size")
        .agg(collect_list("token").alias("tokens"))
    )
    prefix_length = (F.size("tokens") - rule.least_overlap(col("size")) + 1).cast("int")
    rehashed = transform(
        "tokens",
        lambda token: _encode_token(
            shiftright(token, _HASH_BITS), xxhash64(token, "order")
        ),
    )
    return (
        shared_tokens.filter(prefix_length > 0)
        .withColumn("n_shared", F.size("tokens"))
        .withColumn("order", explode(lit(list(range(rule.orders)))))
        .select(
            "*",
            posexplode(F.slice(sort_array(rehashed), 1, prefix_length)).alias(
                "at", "token"
            ),
        )
        .withColumn(
            "reach", rule.largest_partner(col("size"), col("n_shared") - col("at"))
        )
        .select("order", "token", "node", "size", "reach")
    )


def _as_hubs(postings: DataFrame) -> DataFrame:
    """Select postings that can belong to the smaller set of a pair, aliased as ``hub_*``."""
    node_columns = [name for name in postings.columns if name not in ("order", "token")]
    return postings.filter(col("reach") >= col("size")).select(
        "token", *(col(name).alias(f"hub_{name}") for name in node_columns)
    )


def _passes_positional_filter() -> Column:
    return (col("hub_size") <= col("reach")) & (col("size") <= col("hub_reach"))


def _pair_with_centres(postings: DataFrame, store: Store) -> DataFrame:
    """Pair each posting with its token's centre: the posting with the fewest rarer tokens."""
    sort_key = (col("hub_size") - col("hub_reach")).alias("lead")
    centres = (
        _as_hubs(postings)
        .groupBy("token")
        .agg(
            F.min(struct(sort_key, "hub_node", "hub_size", "hub_reach")).alias("centre")
        )
        .select("token", "centre.*")
    )
    return postings.join(store(centres), "token").filter(
        (col("node") != col("hub_node")) & _passes_positional_filter()
    )


def _pair_across_components(
    postings: DataFrame, labels: DataFrame, store: Store
) -> DataFrame:
    """Generate all cross-component candidate pairs without enumerating pairs within a component."""
    labelled_postings = store(
        relabel(postings.withColumn("component", col("node")), "component", labels)
    )
    hubs = _as_hubs(labelled_postings)
    component_bounds = hubs.groupBy("token", "hub_component").agg(
        F.min("hub_size").alias("hub_size"), F.max("hub_reach").alias("hub_reach")
    )
    hub_is_smaller = (col("hub_size") < col("size")) | (
        (col("hub_size") == col("size")) & (col("hub_node") < col("node"))
    )
    return (
        labelled_postings.join(store(component_bounds), "token")
        .filter(
            (col("component") != col("hub_component")) & _passes_positional_filter()
        )
        .drop("hub_size", "hub_reach")
        .join(hubs, ["token", "hub_component"])
        .filter(hub_is_smaller & _passes_positional_filter())
    )


def _verified(meetings: DataFrame, sets: DataFrame, rule: Similarity) -> DataFrame:
    """Return edges (``a``, ``b``) for pairs found under every ordering that meet the threshold."""
    candidates = (
        meetings.groupBy(
            least("node", "hub_node").alias("low"),
            greatest("node", "hub_node").alias("high"),
        )
        .agg(
            expr("bit_or(shiftleft(1, `order`))").alias("met"),
            F.min("hub_node").alias("b"),
        )
        .filter(bit_count("met") == rule.orders)
        .select((col("low") - col("b") + col("high")).alias("a"), "b")
    )
    # Join the hub last: rows then carry the other side's sets, so skewed partitions are large
    # enough to be detected and split.
    pairs = candidates.join(sets.toDF("a", "a_size", "a_set"), "a").join(
        sets.toDF("b", "b_size", "b_set"), "b"
    )
    overlap = F.size(array_intersect("a_set", "b_set"))
    meets_threshold = col("b_size") <= rule.largest_partner(col("a_size"), overlap)
    return pairs.filter(meets_threshold).select("a", "b")


def _assign_components(docs: DataFrame, rule: Similarity) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``size`` and component representative ``first``."""
    docs = docs.select("doc_id", "text")
    with workspace(docs.sparkSession) as store:
        prefixes = store(_hash_order_prefixes(docs, rule))
        texts = store(_distinct_texts(prefixes, rule))
        sets = store(_build_shingle_sets(docs, texts, rule))
        postings = store(_build_postings(sets, rule, store))

        edges = _verified(_pair_with_centres(postings, store), sets, rule)
        labels = merge_components(edges, store)
        edges = _verified(_pair_across_components(postings, labels, store), sets, rule)
        labels = merge_components(
            relabel(relabel(edges, "a", labels), "b", labels), store, labels
        )

        components = relabel(texts.select("digest", "node"), "node", labels)
        labelled_docs = store(
            prefixes.select("doc_id", "digest", "size").join(
                components, "digest", "left"
            )
        )
        sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "digest")
        non_blank_docs = labelled_docs.filter(col("size") > 0)
        representatives = store(
            non_blank_docs.groupBy("node").agg(F.min(sort_key).alias("first"))
        )
        blank_docs = labelled_docs.filter(col("size") == 0).withColumn(
            "first", sort_key
        )
        return stash(
            non_blank_docs.join(representatives, "node")
            .unionByName(blank_docs)
            .drop("node")
        )


def find_near_duplicate_components(
    docs: DataFrame, rule: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and near-duplicate ``component_id``.

    ``component_id`` is the minimum id in the connected component. Words are split on ASCII
    whitespace, with A-Z lowercased. A text shorter than the shingle width forms one shingle; a null
    or blank text has none and never matches. Texts are never truncated, and the threshold is
    inclusive. Shingles are compared by 64-bit hash.

    Duplicate rows each get an output row, and rows that share only an id are separate documents.
    ``component_id`` is null only if every id in the component is null. Empty input yields no rows.
    """
    return _assign_components(docs, rule).select(
        "doc_id",
        col("size").cast("long").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Keep the row with the minimum id in each component from `find_near_duplicate_components`.

    Ties between different texts with that id are broken by hash, and exact duplicate rows are kept
    once. Rows without words never match, so they are retained.
    """
    representatives = _assign_components(docs, rule).filter(
        col("doc_id").eqNullSafe(col("first.doc_id"))
        & (col("digest") == col("first.digest"))
    )
    key = struct("doc_id", _digest().alias("digest")).alias("key")
    return (
        docs.select(key, struct("*").alias("row"))
        .dropDuplicates(["key"])
        .join(
            representatives.select(struct("doc_id", "digest").alias("key")).distinct(),
            "key",
        )
        .select("row.*")
    )
