"""Connected groups of leads linked through shared opportunities and accounts.

Nodes are lead, opportunity and account ids, tagged by kind so ids of
different kinds never match.  Components come from label propagation with
shortcuts.  Each round joins edges to labels, where adaptive execution splits
the partition of a hub (a chain deal can have a large share of all leads as
neighbours), and takes minima that are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.functions.parsing import present

# Kind tags sort leads first, so a component's smallest label is its
# smallest lead id whenever it holds a lead.
LEAD, OPPORTUNITY, ACCOUNT = "0", "1", "2"


def _node(kind: str, c: str) -> F.Column:
    return F.concat(F.lit(kind + ":"), F.col(c))


def link_graph(leads: DataFrame, opportunities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, undirected edges as both directions) of the lead-deal-account graph."""
    lead_links = leads.where(present("lead_id") & present("converted_opportunity_id")).select(
        _node(LEAD, "lead_id").alias("src"), _node(OPPORTUNITY, "converted_opportunity_id").alias("dst")
    )
    account_links = opportunities.where(present("opportunity_id") & present("account_id")).select(
        _node(OPPORTUNITY, "opportunity_id").alias("src"), _node(ACCOUNT, "account_id").alias("dst")
    )
    one_way = lead_links.unionByName(account_links).distinct()
    edges = one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    nodes = (
        leads.where(present("lead_id")).select(_node(LEAD, "lead_id").alias("node"))
        .unionByName(edges.select(F.col("src").alias("node")))
        .distinct()
    )
    return nodes, edges


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) with label = smallest node of the node's component.

    ``edges`` has (src, dst) in both directions; its nodes are the result's.
    Every node points at a parent, itself at first.  In each round a node
    takes the smallest grandparent among its neighbours and offers it to its
    own parent as well, so whole trees merge and paths halve: rounds grow
    with the logarithm of a component's length.  Labels and edges are
    checkpointed, so lineage stays one round deep.
    """
    edges = edges.checkpoint()
    labels = edges.groupBy(F.col("src").alias("node")).agg(
        F.least(F.min("dst"), F.first("src")).alias("parent")
    ).checkpoint()
    while True:
        above = labels.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        known = labels.join(above, "parent").select("node", "parent", "grand").checkpoint()
        offered = (
            edges.join(known.select(F.col("node").alias("dst"), "grand"), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("grand").alias("offer"))
        )
        offers = known.join(offered, "node").select(
            F.explode(F.array(
                F.struct("node", F.least("grand", "offer").alias("parent"), F.col("parent").alias("old")),
                F.struct(F.col("parent").alias("node"), F.col("offer").alias("parent"),
                         F.lit(None).cast(labels.schema["node"].dataType).alias("old")),
            )).alias("o")
        ).select("o.*")
        labels = offers.groupBy("node").agg(F.min("parent").alias("parent"), F.max("old").alias("old")).checkpoint()
        if labels.where("parent != old").isEmpty():
            return labels.select("node", F.col("parent").alias("label"))


def lead_account_components(leads: DataFrame, opportunities: DataFrame) -> DataFrame:
    nodes, edges = link_graph(leads, opportunities)
    linked = connected_components(edges)
    labels = nodes.join(linked, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
    kind = F.substring("node", 1, 1)
    sizes = labels.groupBy("label").agg(
        F.count_if(kind == LEAD).alias("component_leads"),
        F.count_if(kind == OPPORTUNITY).alias("component_opportunities"),
        F.count_if(kind == ACCOUNT).alias("component_accounts"),
    )
    lead_labels = labels.where(kind == LEAD)
    return lead_labels.join(sizes, "label").select(
        F.expr("substring(node, 3)").alias("lead_id"),
        F.expr("substring(label, 3)").alias("component_id"),
        "component_leads",
        "component_opportunities",
        "component_accounts",
    )
