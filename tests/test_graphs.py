"""Test page graph and cart operators against dense linear algebra and brute-force references."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from cartwake.operators import carts, graphs, navigation
from cartwake.plans.journeys import HOME_PAGE
from cartwake.session import SHUFFLE_PARTITIONS, temporary_settings
from cartwake.storage import materialize
from tests import awkward, plain
from tests.rows import LARGE_SCALE_CONF, make_action, to_multiset, item, make_table_df


def make_page_visits(paths, topic="page_loaded", first_session_id=1000) -> list[dict]:
    return [
        make_action(session_id, step_no, topic, url=url)
        for session_id, path in enumerate(paths, start=first_session_id)
        for step_no, url in enumerate(path)
    ]


def get_pages_and_transitions(actions: list[dict]) -> tuple[list[str], Counter]:
    pages, transitions = set(), Counter()
    for session in plain.sessions(actions).values():
        path = [page for row in session if (page := plain.page(row.get("url")))]
        pages.update(path)
        transitions.update(
            pair for pair in itertools.pairwise(path) if pair[0] != pair[1]
        )
    return sorted(pages), transitions


@pytest.mark.parametrize(
    ("actions", "settings"),
    [
        (
            awkward.generate_tables()["shopper_actions"]
            + make_page_visits(["abcbc", "z", "defgefge"]),
            LARGE_SCALE_CONF,
        ),
        (make_page_visits(["ab", "cc"]), {}),
    ],
    ids=["hubs and traps", "one move"],
)
def test_page_importance_matches_exact_pagerank(spark, actions, settings):
    pages, transitions = get_pages_and_transitions(actions)
    counts = np.array(
        [[transitions[source, target] for target in pages] for source in pages]
    )
    out_counts = counts.sum(axis=1, keepdims=True)
    size = len(pages)
    transition_matrix = np.where(
        out_counts > 0, counts / np.maximum(out_counts, 1), 1 / size
    )
    exact = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix.T, np.full(size, 0.15 / size)
    )

    with temporary_settings(spark, settings):
        scores_df = navigation.importance(
            make_table_df(spark, "shopper_actions", actions)
        )
        actual = scores_df.orderBy("page").toArrow().to_pydict()
    assert actual["page"] == pages
    assert actual["moves_in"] == counts.sum(axis=0).tolist()
    assert actual["moves_out"] == counts.sum(axis=1).tolist()
    assert actual["score"] == pytest.approx(exact, rel=1e-7)


def make_two_node_cycle(spark, weight: float) -> graphs.LinearSystem:
    nodes = spark.sql("VALUES ('a', 1D), ('b', 1D)").toDF("node", "base")
    edges = spark.sql(f"VALUES ('a', 'b', {weight}D), ('b', 'a', {weight}D)")
    return graphs.LinearSystem(nodes, edges.toDF("source", "target", "weight"))


def test_solve_does_not_modify_caller_spark_conf(spark, monkeypatch):
    original_conf = spark.conf.getAll

    def check_conf_and_materialize(*args):
        assert spark.conf.getAll == original_conf
        return materialize(*args)

    monkeypatch.setattr(graphs, "materialize", check_conf_and_materialize)
    solution_df = make_two_node_cycle(spark, 0.5).solve(1e-9)
    assert solution_df.sparkSession is spark
    assert [row.value for row in solution_df.collect()] == pytest.approx([2, 2])


@pytest.mark.parametrize("weight", [1.0, 1.5])
def test_solve_fails_fast_on_divergent_system(spark, weight):
    with pytest.raises(ArithmeticError, match="diverge"):
        make_two_node_cycle(spark, weight).solve(1e-9)


@pytest.mark.parametrize(
    "job", [navigation.importance, navigation.checkout_probability]
)
def test_page_level_tables_are_not_broadcast(spark, monkeypatch, capsys, job):
    def explain_and_materialize(df, *args):
        df.explain()
        return materialize(df, *args)

    for module in (graphs, navigation):
        monkeypatch.setattr(module, "materialize", explain_and_materialize)
    pages_df = job(
        make_table_df(spark, "shopper_actions", make_page_visits(["abc", "ac"]))
    )
    assert len(pages_df.collect()) == 3
    pages_df.explain()
    plans = capsys.readouterr().out
    assert "Join" in plans
    assert plans.count("BroadcastExchange") == 0


@pytest.mark.parametrize(("most_edges", "tasks_per_core"), [(1000, 1), (15, 2)])
def test_iteration_partitions_exceed_cores_only_above_edge_limit(
    spark, monkeypatch, most_edges, tasks_per_core
):
    cores = spark.sparkContext.defaultParallelism
    partition_counts = []

    def count_partitions_and_materialize(df, *args):
        if "previous" in df.columns:
            partition_counts.append(df.rdd.getNumPartitions())
        return materialize(df, *args)

    monkeypatch.setattr(graphs, "materialize", count_partitions_and_materialize)
    monkeypatch.setattr(graphs, "_LEAST_EDGES_PER_TASK", 1)
    monkeypatch.setattr(graphs, "_MOST_EDGES_PER_TASK", most_edges)
    size = 10 * cores
    ring = spark.range(size)
    nodes = ring.selectExpr("id AS node", "1D AS base")
    edges = ring.selectExpr(
        "id AS source", f"(id + 1) % {size} AS target", "0.5D AS weight"
    )
    with temporary_settings(spark, {SHUFFLE_PARTITIONS: str(4 * cores)}):
        values = graphs.LinearSystem(nodes, edges).iterate(2).collect()
    assert [row.value for row in values] == [1.75] * size
    assert partition_counts == [tasks_per_core * cores]


@pytest.mark.parametrize("home", [HOME_PAGE, "a page that nobody saw"])
def test_click_depth_matches_breadth_first_search(spark, home):
    path = [HOME_PAGE, *(f"deep/{n}" for n in random.Random(6).sample(range(999), 150))]
    extra_paths = [[path[20], path[60]], path[90:70:-1], ["island", HOME_PAGE]]
    actions = awkward.generate_tables()["shopper_actions"] + make_page_visits(
        [path, *extra_paths]
    )
    pages, transitions = get_pages_and_transitions(actions)
    visited = {home: (0, None)}
    for depth in range(len(pages)):
        for source, target in sorted(transitions):
            if visited.get(source, (None,))[0] == depth:
                visited.setdefault(target, (depth + 1, source))

    result_df = navigation.click_depth(
        make_table_df(spark, "shopper_actions", actions), home
    )
    assert to_multiset(result_df) == to_multiset(
        [(page, *visited.get(page, (None, None))) for page in pages]
    )


@pytest.fixture
def written(monkeypatch) -> list[int]:
    """Record the row count of each DataFrame materialized by the graph and cart operators."""
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    for module in (carts, graphs):
        monkeypatch.setattr(module, "materialize", materialize_and_count)
    return row_counts


def test_click_depth_needs_few_iterations_on_long_bidirectional_path(spark, written):
    path = [
        HOME_PAGE,
        *(f"deep/{n}" for n in random.Random(1).sample(range(9999), 999)),
    ]
    actions_df = make_table_df(
        spark, "shopper_actions", make_page_visits([path[::-1] + path])
    )
    expected = list(zip(path, range(1000), [None, *path]))
    assert to_multiset(navigation.click_depth(actions_df, HOME_PAGE)) == to_multiset(
        expected
    )
    assert len(written) < 30


def make_cart_adds_df(spark, baskets):
    cart_adds = make_page_visits([map(item, cart) for cart in baskets], "added_to_cart")
    return make_table_df(spark, "shopper_actions", cart_adds)


def test_product_groups_are_transitive_and_require_two_carts_per_edge(spark):
    chain = [f"c{n:03}" for n in random.Random(7).sample(range(60), 60)]
    large_cart = [f"x{n:03}" for n in range(300)]
    baskets = [*itertools.pairwise(chain)] * 2 + [
        large_cart + chain[:1],
        large_cart[200:],
        ["alone"],
    ]
    expected = [(product, "c000", 60) for product in chain]
    expected += [(product, "x200", 100) for product in large_cart[200:]]
    expected += [(product, product, 1) for product in (*large_cart[:200], "alone")]
    assert to_multiset(
        carts.find_product_groups(make_cart_adds_df(spark, baskets)).drop("cart_count")
    ) == to_multiset(expected)


def test_product_groups_avoid_pair_explosion_on_large_near_duplicate_carts(
    spark, written
):
    rng = random.Random(2)
    catalogue = [f"x{n:04}" for n in range(1000)]
    baskets = [[*rng.sample(catalogue, 990), f"own{n}"] for n in range(200)]
    baskets += [[f"own{n}", f"other{n}"] for n in range(200)] + [["own7", "x0500"]]
    groups_df = carts.find_product_groups(make_cart_adds_df(spark, baskets))
    assert to_multiset(groups_df.filter("group_size > 1"), "product") == to_multiset(
        [(p,) for p in (*catalogue, "own7")]
    )
    assert sum(written) < 3 * sum(map(len, baskets))


@pytest.mark.parametrize("seed", range(3))
def test_product_groups_match_brute_force(spark, at_scale, monkeypatch, seed):
    monkeypatch.setattr(carts, "_STARTS_PER_BLOCK", 1 + seed)
    rng = random.Random(seed)
    baskets = [
        {
            f"{shop}-{int(30 * rng.random() ** 2)}"
            for _ in range(rng.choice([2, 3, 5, 14]))
        }
        for shop in range(60)
        for _ in range(rng.randint(3, 12))
    ]
    pairs = Counter(
        pair for cart in baskets for pair in itertools.combinations(sorted(cart), 2)
    )
    groups = {product: {product} for cart in baskets for product in cart}
    for left, right in (pair for pair, count in pairs.items() if count > 1):
        merged = groups[left] | groups[right]
        groups.update(dict.fromkeys(merged, merged))
    expected = [(product, min(group), len(group)) for product, group in groups.items()]
    assert to_multiset(
        carts.find_product_groups(make_cart_adds_df(spark, baskets)).drop("cart_count")
    ) == to_multiset(expected)


def test_frequent_itemsets_include_large_carts(spark):
    rng = random.Random(8)
    catalogue = [f"p{n:02}" for n in range(24)]
    baskets = [catalogue] * 2 + [
        sorted(rng.sample(catalogue, 1 + n % 5)) for n in range(40)
    ]
    itemset_counts = Counter(
        "/".join(itemset)
        for cart in baskets
        for size in (2, 3, 4)
        for itemset in itertools.combinations(cart, size)
    )
    actual = to_multiset(
        carts.find_frequent_itemsets(make_cart_adds_df(spark, baskets)),
        "products",
        "cart_count",
    )
    assert actual == to_multiset(
        [(itemset, count) for itemset, count in itemset_counts.items() if count >= 3]
    )
