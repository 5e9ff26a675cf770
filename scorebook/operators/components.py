"""Connected components by iterative graph contraction.

In each iteration, every vertex merges into the vertex with the lowest hash among itself and its
neighbours. Reseeding the hash each iteration shrinks the graph by a constant factor regardless of
topology, so even a long chain needs only a logarithmic number of iterations (Bögeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.scratch import materialize, materialize_with_count
from scorebook.operators.skew import HotKeys, salted_join


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each `src, dst` edge in both directions, leaving the other columns unchanged."""
    forward = F.struct("src", "dst")
    reverse = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(F.inline(F.array(forward, reverse)), *other_cols)


def relabel_endpoints(
    edges: DataFrame, labels: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Replace both endpoints of each edge with their labels from the `id, label` mapping.

    The joins are salted to spread the edges of high-degree vertices across tasks. `hot_keys` is
    computed from the edges if not provided.
    """
    if hot_keys is None:
        hot_keys = HotKeys.of(symmetrize_edges(edges), ["src"])
    for endpoint, opposite in (("src", "dst"), ("dst", "src")):
        endpoint_labels = labels.select(
            F.col("id").alias(endpoint), F.col("label").alias(f"_new_{endpoint}")
        )
        edges = salted_join(
            edges, endpoint_labels, endpoint, spread_by=opposite, sized_by=hot_keys
        )
    return edges.drop("src", "dst").withColumnsRenamed(
        {"_new_src": "src", "_new_dst": "dst"}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `id, component, component_size` for every vertex of the undirected `src, dst` edges.

    A component is identified by its lowest vertex id. A self-loop adds only the vertex.
    """
    labels = materialize(
        compute_component_labels(materialize(edges.select("src", "dst")))
    )
    components = labels.groupBy("label").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    return salted_join(labels, components, "label", spread_by="id").drop("label")


def compute_component_labels(edges: DataFrame) -> DataFrame:
    """Return `id, label` for every vertex, where `label` is its component's representative vertex.

    `edges` is read twice. The graph is contracted until no edges remain.
    """
    contractions = []
    for iteration in count():
        candidates = symmetrize_edges(edges).select(
            F.col("src").alias("id"), F.explode(F.array("src", "dst")).alias("label")
        )
        # Order by id in the first iteration: many graphs are stars centred on their lowest id,
        # and these then contract in a single pass.
        sort_key = (
            F.xxhash64("label", F.lit(iteration)) if iteration else F.col("label")
        )
        representatives = candidates.groupBy("id").agg(
            F.min_by("label", sort_key).alias("label"),
            (F.count("*") / 2).alias("degree"),
        )
        merges, hot_keys = HotKeys.written_with(representatives, "id", "degree")
        contractions.append((merges.select("id", "label"), hot_keys))

        contracted = relabel_endpoints(edges, merges, hot_keys).where(
            F.col("src") != F.col("dst")
        )
        endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
            "dst"
        )
        edges, edge_count = materialize_with_count(
            contracted.select(*endpoints).distinct()
        )
        if not edge_count:
            break

    labels, _ = contractions.pop()
    for merges, hot_keys in reversed(contractions):
        roots = labels.toDF("label", "root")
        with_roots = salted_join(
            merges, roots, "label", "left", spread_by="id", sized_by=hot_keys
        )
        labels = with_roots.select("id", F.coalesce("root", "label").alias("label"))
    return labels
