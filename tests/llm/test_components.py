import random

from loanloom.llm.components import connected_components
from tests.llm.corpus import find_connected_components
from tests.support import table


def test_components_match_reference_for_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(-20, 20), 40)
    edges = [*zip(path, path[1:]), *((5000, leaf) for leaf in range(1000, 1700))]
    edges += [tuple(rng.sample(range(100, 300), 2)) for _ in range(120)]
    result_df = connected_components(
        table(spark, "a long, b long", *edges, *edges[:5], (7000, 7000), (None, 1))
    )
    assert dict(result_df.collect()) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(table(spark, "a long, b long")).isEmpty()
