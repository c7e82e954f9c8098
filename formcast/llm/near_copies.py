"""Near-duplicate detection: an exact Jaccard join on word shingles with grouped prefix filtering.

The join follows Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (2012). With shingles
sorted rarest first, similar sets must share one of their first few, the *prefix*. Sets with the
same size and prefix form a *group*. Group pairs are filtered on their prefixes, and only the
remaining candidates are expanded into member pairs and verified.

To avoid O(n^2) comparisons in a cluster of n near duplicates, pairs are generated in two passes.
The first compares each member with its group's leader, and each group with one central group per
prefix shingle. This is linear and connects most of each cluster. The second covers all candidate
pairs that are not yet connected, so no edge that affects the components is missed. Most of these
fall just below the threshold, such as pages built from one template, and are pruned using
:mod:`~formcast.llm.bitmaps` before any shingles are fetched.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.bitmaps import symmetric_difference_lower_bound
from formcast.llm.bloom import MAX_FILTER_BYTES, bloom_might_contain
from formcast.llm.columns import left_join_lookup, unique_column_name
from formcast.llm.components import connected_components
from formcast.llm.frequencies import MAX_FAN_OUT
from formcast.llm.shingles import BLOCK_BYTES, shingle_profiles
from formcast.sources.scratch import Materializer, materialise, workspace

# Approximate number of groups per salt bucket (lane) when joining on a frequent prefix shingle.
_LANE_GROUPS = 500

# Approximate number of members per salt bucket when expanding a large group.
LANE_MEMBERS = 500

# Key for the members of a group that are in the same component, plus their salt bucket count.
_PART = ("leader", "component", "n_lanes")


def _build_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per group, with its smallest node id as the ``leader``."""
    prefix_length = F.size("shared") - F.expr(f"({percent} * size + 99) div 100") + 1
    return sets.groupBy("group_key").agg(
        F.min("node").alias("leader"),
        F.first("size").alias("size"),
        F.first(F.size("shared")).alias("n_shared"),
        F.first(F.slice("shared", 1, prefix_length.cast("int"))).alias("prefix"),
    )


def _build_prefix_postings(groups: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per group and prefix shingle; ``rest`` counts the shingles from it onwards."""
    exploded = groups.select("*", F.posexplode("prefix").alias("place", "shingle"))
    n_remaining = (F.col("n_shared") - F.col("place")).cast("long").alias("rest")
    previous = F.get("prefix", F.col("place") - 1).alias("previous")
    posting = F.struct("leader", "size", "n_shared", n_remaining, previous, *extra_cols)
    return exploded.select("shingle", posting.alias("at"))


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, percent: int
) -> Column:
    """Check the Jaccard threshold for two sets, given their overlap and the sum of their sizes."""
    return (100 + percent) * overlap >= percent * total_size


def _passes_positional_filter(left: Column, right: Column, percent: int) -> Column:
    """Apply the positional filter, which similar sets always pass at their first shared shingle."""
    return _meets_jaccard_threshold(
        F.least(left["rest"], right["rest"]), left["size"] + right["size"], percent
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the ``pairs`` whose ``left`` and ``right`` nodes meet the Jaccard threshold."""
    joined = pairs
    for side in ("left", "right"):
        side_sets = sets.select("node", F.struct("size", "shared")).toDF(
            side, f"{side}_set"
        )
        joined = joined.join(side_sets, side)
    overlap = F.size(F.array_intersect("left_set.shared", "right_set.shared")).cast(
        "long"
    )
    total_size = F.col("left_set.size") + F.col("right_set.size")
    return joined.filter(_meets_jaccard_threshold(overlap, total_size, percent)).select(
        *pairs.columns
    )


def _central_pairs(groups: DataFrame, percent: int, keep: Materializer) -> DataFrame:
    """Pair each group leader with the leader of the central group for each prefix shingle.

    The central group is the one with the lowest fraction of unshared shingles.
    """
    postings = _build_prefix_postings(groups)
    unshared_fraction = 1 - F.col("at.n_shared") / F.col("at.size")
    centres = postings.groupBy("shingle").agg(
        F.min(F.struct(unshared_fraction, "at"))["at"].alias("centre"),
        F.count("*").alias("n"),
    )
    pairs = postings.join(keep(centres.filter("n > 1")), "shingle")
    pairs = pairs.filter(
        _passes_positional_filter(F.col("at"), F.col("centre"), percent)
    )
    return pairs.select(
        F.col("at.leader").alias("left"), F.col("centre.leader").alias("right")
    )


def _unconnected_group_pairs(
    groups: DataFrame, percent: int, keep: Materializer
) -> DataFrame:
    """Return all candidate pairs of ``groups`` that are in different components.

    The join key is salted with ``lane`` to reduce skew from frequent shingles. Groups in a
    shingle's most common component get separate salts, so they are never joined to each other.
    Pairs that also share the previous shingle are handled there and are not emitted again.
    """
    postings = _build_prefix_postings(groups, "component", "n_lanes")
    component_counts = postings.groupBy("shingle", "at.component").count()
    shingle_stats = component_counts.groupBy("shingle").agg(
        F.max(F.struct("count", "component")).alias("main"), F.sum("count").alias("n")
    )
    postings = postings.join(keep(shingle_stats.filter("n > main.count")), "shingle")

    in_main = F.col("at.component") == F.col("main.component")
    n_main_salts = F.ceil(F.col("main.count") / _LANE_GROUPS)
    n_other_salts = F.ceil((F.col("n") - F.col("main.count")) / _LANE_GROUPS)
    id_hash = F.xxhash64("at.leader")
    salt = F.when(in_main, -1 - F.pmod(id_hash, n_main_salts)).otherwise(
        F.pmod(id_hash, n_other_salts)
    )
    probe_salts = F.sequence(
        F.when(in_main, 0).otherwise(-n_main_salts), n_other_salts - 1
    )
    # In the smaller set, the shingle must occur early enough to match a set of the same size.
    smaller = postings.filter(
        _passes_positional_filter(F.col("at"), F.col("at"), percent)
    )
    smaller = smaller.select("shingle", salt.alias("lane"), F.col("at").alias("left"))
    larger = postings.select("shingle", F.explode(probe_salts), "at").toDF(
        "shingle", "lane", "right"
    )

    first, second = (
        F.struct(*(f"{side}.{name}" for name in _PART)) for side in ("left", "right")
    )
    pairs = smaller.join(larger, ["shingle", "lane"]).filter(
        F.expr(
            "left.component != right.component AND nvl(left.previous != right.previous, true)"
        )
        & (
            F.expr("left.size < right.size")
            | F.expr("left.size = right.size") & (first < second)
        )
        & _passes_positional_filter(F.col("left"), F.col("right"), percent)
    )
    return pairs.select(first.alias("first"), second.alias("second")).distinct()


def _with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each node in ``node_col``, defaulting to the node's own id."""
    joined = df.join(components.toDF(node_col, "found"), node_col, "left")
    return joined.withColumn("component", F.coalesce("found", node_col)).drop("found")


def _with_salt_count(
    members: DataFrame, lane_members: int, keep: Materializer
) -> DataFrame:
    """Add ``n_lanes``, the number of salt buckets for each member's group and component."""
    n_salts = F.ceil(F.count("*") / lane_members).alias("n_lanes")
    large_groups = keep(
        members.groupBy("leader", "component").agg(n_salts).filter("n_lanes > 1")
    )
    return members.join(large_groups, ["leader", "component"], "left").fillna(
        {"n_lanes": 1}
    )


def _candidate_member_pairs(
    pairs: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Expand group ``pairs`` into ``left`` and ``right`` members that pass the bitmap filter."""
    salt = F.pmod(F.xxhash64("node"), "n_lanes").alias("lane")
    summary = F.struct("node", "size", "n_shared", "bitmap")
    for key, side in (("first", "left"), ("second", "right")):
        salted = pairs.withColumn(
            "lane", F.explode(F.expr(f"sequence(0, {key}.n_lanes - 1)"))
        )
        side_members = members.select(
            F.struct(*_PART).alias(key), salt, summary.alias(side)
        )
        pairs = salted.join(side_members, [key, "lane"]).drop("lane")
    min_diff = symmetric_difference_lower_bound(
        F.col("left.bitmap"), F.col("right.bitmap")
    )
    max_overlap = F.shiftright(
        F.expr("bigint(left.n_shared) + right.n_shared") - min_diff, 1
    )
    candidates = pairs.filter(
        _meets_jaccard_threshold(max_overlap, F.expr("left.size + right.size"), percent)
    )
    return candidates.withColumns(
        {side: F.col(f"{side}.node") for side in ("left", "right")}
    )


def near_duplicate_components(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    block_bytes: int = BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
    lane_members: int = LANE_MEMBERS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``documents``.

    Text is split into words on ASCII whitespace, with only A to Z lower-cased. Each document is
    represented by its set of ``width``-word shingles, or by a single shingle if it has fewer words;
    shingles are compared by 64-bit hash. Two documents match when their Jaccard similarity is at
    least ``percent`` / 100. ``component_id`` is the smallest ``doc_id`` in the connected component.

    Null or blank text has no shingles and no matches. A row with a null ``doc_id`` has no matches
    and a null component. Rows with the same ``doc_id`` share a component, which any of their texts
    can extend. Other columns are ignored. The last three arguments tune task sizes and do not
    affect the result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and a similarity of 1 to 100 percent"
        )
    with workspace(documents.sparkSession) as keep:
        profiles = keep(
            shingle_profiles(documents, width, percent, block_bytes, max_fan_out)
        )
        eligible = profiles.dropna(subset=["doc_id", "set_key"])
        aggs = [
            F.first(name).alias(name)
            for name in ("size", "group_key", "shared", "bitmap")
        ]
        sets = keep(
            eligible.groupBy("set_key").agg(F.min("doc_id").alias("node"), *aggs)
        )
        same_set_edges = eligible.join(sets, "set_key").select("doc_id", "node")
        groups = keep(_build_groups(sets, percent))
        members = sets.select("group_key", "node", "bitmap").join(groups, "group_key")
        members = members.select("node", "leader", "size", "n_shared", "bitmap")

        candidates = _central_pairs(groups, percent, keep).union(
            members.select("node", "leader")
        )
        candidates = keep(candidates.filter("left != right").distinct())
        components = connected_components(
            _verify_pairs(candidates, sets, percent).union(same_set_edges), keep
        )

        members = _with_salt_count(
            keep(_with_component(members, "node", components)), lane_members, keep
        )
        subgroups = keep(groups.join(members.select(*_PART).distinct(), "leader"))
        pairs = keep(_unconnected_group_pairs(subgroups, percent, keep))
        pairs = _candidate_member_pairs(pairs, members, percent)
        edges = _verify_pairs(pairs, sets, percent).select(
            "first.component", "second.component"
        )
        merged = connected_components(edges.toDF("left", "right"), keep)

        result = _with_component(
            profiles.select("doc_id", "size"), "doc_id", components
        )
        result = _with_component(result, "component", merged).select(
            "doc_id", "size", "component"
        )
        return materialise(result.toDF("doc_id", "n_shingles", "component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` in each of :func:`near_duplicate_components`.

    Rows that share this id, and rows with a null id, are deduplicated by text.

    Most rows have a unique id and are kept. A Bloom filter of the other ids, capped at
    ``filter_bytes``, lets them skip the shuffle. Only possible matches go through an exact join.
    """
    keep_col = unique_column_name(documents, "stays")
    doc_id = F.col("doc_id").cast("long")
    by_id = near_duplicate_components(documents, width, percent).groupBy(
        "doc_id", "component_id"
    )
    duplicates = by_id.count().filter("count > 1 OR doc_id != component_id")
    duplicates = materialise(
        duplicates.selectExpr("doc_id", f"doc_id <=> component_id AS {keep_col}")
    )
    maybe_duplicate = bloom_might_contain(
        doc_id, duplicates.select("doc_id"), filter_bytes
    )
    deduplicated = left_join_lookup(
        documents.filter(maybe_duplicate), duplicates, doc_id=doc_id
    )
    deduplicated = deduplicated.filter(f"nvl({keep_col}, true)").drop(keep_col)
    if not duplicates.filter(keep_col).isEmpty():
        deduplicated = deduplicated.dropDuplicates(["doc_id", "text"])
    return documents.filter(~maybe_duplicate).union(deduplicated)
