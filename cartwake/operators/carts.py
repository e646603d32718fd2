"""Market basket analysis. A cart is the set of products added during a session."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions.text import extract_product
from cartwake.operators.graphs import components
from cartwake.operators.sequences import Sequences, last_before
from cartwake.storage import materialize

# Carts with at most this many frequent products are always cheap enough for pair generation.
_SMALL_CART_SIZE = 16

_STARTS_PER_BLOCK = 256


def get_cart_contents(actions: DataFrame) -> DataFrame:
    """Return the distinct (cart, product) pairs."""
    cart_adds = actions.filter(F.col("topic") == "added_to_cart")
    contents = cart_adds.select(
        F.col("session_id").alias("cart"), extract_product().alias("product")
    )
    return materialize(contents.filter(F.col("product").isNotNull()).distinct())


def find_product_groups(actions: DataFrame) -> DataFrame:
    """Find connected components of products, where an edge means at least two shared carts.

    Similar carts have the same adjacent products when sorted, so a first pass finds those edges
    cheaply. A second pass then searches only for edges between the resulting components.
    """
    contents = get_cart_contents(actions)
    products = materialize(
        contents.groupBy("product").agg(F.count("*").alias("cart_count"))
    )
    multi_cart_entries = contents.join(products.filter("cart_count > 1"), "product")
    members = products.withColumn("component", F.col("product"))
    members = _merge_components(members, _build_adjacent_edges(multi_cart_entries))
    members = _merge_components(
        members,
        _build_cross_component_edges(_get_cross_component_entries(contents, members)),
    )
    groups = materialize(
        members.groupBy("component").agg(
            F.min("product").alias("group_id"), F.count("*").alias("group_size")
        )
    )
    grouped = members.join(groups, "component")
    return grouped.select("product", "group_id", "group_size", "cart_count")


def _merge_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel `members` so that components connected by `edges` share one component ID."""
    component_mapping = components(edges.toDF("source", "target")).toDF(
        "component", "merged"
    )
    joined = members.join(component_mapping, "component", "left")
    return materialize(
        joined.withColumn("component", F.coalesce("merged", "component")).drop("merged")
    )


def _build_adjacent_edges(entries: DataFrame) -> DataFrame:
    sorted_carts = Sequences.of(entries, "cart", ["cart_count", "product"])
    pairs = (
        sorted_carts.scan(previous=last_before("product"))
        .groupBy("previous", "product")
        .count()
    )
    return pairs.filter("count > 1 AND previous IS NOT NULL").drop("count")


def _get_cross_component_entries(contents: DataFrame, members: DataFrame) -> DataFrame:
    """Return the entries of carts that span multiple components.

    `main` is the component with the most entries in a cart; `is_stray` flags entries outside it.
    """
    entries = contents.join(members.filter("cart_count > 1"), "product")
    main_component = F.max_by("component", F.struct("count", "component"))
    carts = materialize(
        entries.groupBy("cart", "component")
        .count()
        .groupBy("cart")
        .agg(
            F.sum("count").alias("size"),
            main_component.alias("main"),
            F.count("*").alias("parts"),
        )
        .filter("parts > 1")
    )
    is_non_main = F.col("component") != F.col("main")
    return materialize(entries.join(carts, "cart").withColumn("is_stray", is_non_main))


def _build_cross_component_edges(entries: DataFrame) -> DataFrame:
    """Build edges between components that preserve the product graph's connectivity.

    Two products in two carts form a 4-cycle. Each cycle is found from its highest-degree vertex
    via two-hop paths over lower-ranked ones (Chiba-Nishizeki ordering), so an entry costs
    min(cart size, product's cart count). A cycle that joins two components has a non-main entry
    in each cart, so paths between two main-component entries are skipped.
    """
    non_main_entries = entries.filter("is_stray")
    main_entries = entries.filter("NOT is_stray")
    product_ranks_higher = F.col("cart_count") >= F.col("size")

    find_paths_via_carts = functools.partial(
        _find_two_hop_paths, corner="product", over="cart"
    )
    product_pairs = find_paths_via_carts(
        non_main_entries.filter(product_ranks_higher), entries
    ).union(
        find_paths_via_carts(
            main_entries.filter(product_ranks_higher), non_main_entries
        )
    )
    product_edges = (
        product_pairs.filter("source != target")
        .groupBy("start", "end", "source", "target")
        .count()
        .filter("count > 1")
    )

    # Products shared by two carts form a clique, so a star is enough to preserve connectivity.
    cart_pairs = materialize(
        _find_two_hop_paths(
            non_main_entries.filter(~product_ranks_higher), entries, "cart", "product"
        )
    )
    star_centres = materialize(
        cart_pairs.groupBy("start", "end", "main").agg(F.min("source").alias("centre"))
    )
    non_main_edges = cart_pairs.join(star_centres, ["start", "end"]).select(
        "centre", "source"
    )
    main_edges = star_centres.join(
        entries.selectExpr("cart AS end", "component AS main", "product"),
        ["end", "main"],
    ).join(
        main_entries.selectExpr("cart AS start", "product"),
        ["start", "product"],
        "left_semi",
    )
    star_edges = non_main_edges.union(main_edges.select("centre", "main"))
    return product_edges.select("source", "target").union(star_edges)


def _find_two_hop_paths(
    starts: DataFrame, ends: DataFrame, corner: str, over: str
) -> DataFrame:
    """Join `starts` to `ends` on `over` to find two-hop paths to lower-ranked `corner` vertices.

    Vertices are ranked by degree, then ID. Returns both endpoints, the components of both entries
    as `source` and `target`, and the start's `main`. The join key is salted so that no single task
    generates all the paths for a hot key.
    """
    degree_rank = F.struct({"cart": "size", "product": "cart_count"}[corner], corner)
    block_counts = starts.groupBy(over).agg(
        F.ceil(F.count("*") / _STARTS_PER_BLOCK).alias("blocks")
    )
    starts = starts.join(block_counts, over)
    ends = ends.join(block_counts, over)
    starts = starts.select(
        over,
        F.pmod(F.xxhash64(corner), "blocks"),
        corner,
        degree_rank,
        "component",
        "main",
    ).toDF(over, "block", "start", "top", "source", "main")
    ends = ends.select(
        over,
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
        corner,
        degree_rank,
        "component",
    ).toDF(over, "block", "end", "height", "target")
    paths = starts.join(ends, [over, "block"]).filter("height < top")
    return paths.select("start", "end", "source", "target", "main")


def find_frequent_itemsets(
    actions: DataFrame,
    max_size: int = 4,
    min_carts: int = 3,
    support_divisor: int = 1000,
) -> DataFrame:
    """Find frequent itemsets of 2 to `max_size` products, with their support and lift.

    An itemset must appear in at least `min_carts` carts and 1 / `support_divisor` of all carts.
    Itemsets grow by one product per level. A cart is only checked against products that could
    extend a frequent itemset, so the cost of a large cart is bounded by the number of candidates.
    """
    contents = get_cart_contents(actions)
    total_carts = contents.select("cart").distinct().count()
    least = max(min_carts, -(-total_carts // support_divisor))
    frequent_items = materialize(
        contents.groupBy("product").count().filter(F.col("count") >= least)
    )
    # Array size is bounded by the number of frequent products: `support_divisor` * mean cart size.
    carts = materialize(
        contents.join(frequent_items, "product", "left_semi")
        .groupBy("cart")
        .agg(F.sort_array(F.collect_list("product")).alias("rest"))
        .filter(F.size("rest") > 1)
        .groupBy("rest")
        .agg(F.count("*").alias("carts"))
    )

    prefixes = carts.withColumn("members", F.array().cast("array<string>"))
    candidates = _generate_candidate_pairs(carts, least)
    levels = []
    for _ in range(2, max_size + 1):
        if levels:
            candidates = _generate_candidate_extensions(levels[-1])
        extensions = F.array_intersect("next", "rest").alias("rest")
        prefixes = (
            _extend_itemsets(prefixes)
            .join(candidates, "members")
            .select("members", extensions, "carts")
        )
        counts = (
            _extend_itemsets(prefixes)
            .groupBy("members")
            .agg(F.sum("carts").alias("cart_count"))
        )
        levels.append(materialize(counts.filter(F.col("cart_count") >= least)))

    support = F.col("cart_count") / total_carts
    return (
        functools.reduce(DataFrame.union, levels)
        .withColumn("product", F.explode("members"))
        .join(frequent_items, "product")
        .groupBy("members", "cart_count")
        .agg(F.product(F.col("count") / total_carts).alias("if_independent"))
        .select(
            F.array_join("members", "/").alias("products"),
            F.size("members").alias("set_size"),
            "cart_count",
            support.alias("support"),
            (support / F.col("if_independent")).alias("lift"),
        )
    )


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Explode `rest` into one row per product and append that product to `members`."""
    exploded = prefixes.withColumn("product", F.explode("rest"))
    return exploded.withColumn("members", F.array_append("members", F.col("product")))


def _generate_candidate_pairs(carts: DataFrame, least: int) -> DataFrame:
    """For each product, list the products sorted after it that may form a frequent pair with it.

    The largest carts are skipped as long as their number stays below the minimum support count,
    `least`. The threshold is lowered by that number, so no frequent pair is missed. Skipped carts
    still count towards the support of each candidate.
    """
    size_histogram = carts.groupBy(F.size("rest").alias("size")).agg(
        F.sum("carts").alias("carts")
    )
    max_cart_size, skipped_count = _SMALL_CART_SIZE, 0
    for size, count in sorted(
        size_histogram.filter(F.col("size") > _SMALL_CART_SIZE).collect(), reverse=True
    ):
        if skipped_count + count >= least:
            max_cart_size = size
            break
        skipped_count += count

    subsequent_products = F.slice("rest", F.col("index") + 2, F.size("rest"))
    return materialize(
        carts.filter(F.size("rest") <= max_cart_size)
        .select("*", F.posexplode("rest").alias("index", "first"))
        .select("first", F.explode(subsequent_products).alias("second"), "carts")
        .groupBy("first", "second")
        .agg(F.sum("carts").alias("carts"))
        .filter(F.col("carts") >= least - skipped_count)
        .groupBy(F.array("first").alias("members"))
        .agg(F.collect_list("second").alias("next"))
    )


def _generate_candidate_extensions(frequent_itemsets: DataFrame) -> DataFrame:
    """For each frequent itemset, list the products that extend its suffix to a frequent itemset.

    The suffix is the itemset without its first member.
    """
    overlap_size = F.size("members") - 1
    extensions = frequent_itemsets.groupBy(
        F.slice("members", 1, overlap_size).alias("overlap")
    ).agg(F.collect_list(F.element_at("members", -1)).alias("next"))
    itemsets = frequent_itemsets.select(
        "members", F.slice("members", 2, overlap_size).alias("overlap")
    )
    return materialize(itemsets.join(extensions, "overlap").select("members", "next"))
