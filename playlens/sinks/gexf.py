"""GEXF 1.2 export of a vertex and an edge table, written as ordered text parts.

The document is built as rows ``(section, key, text)``: its opening, one row
per node, the opening of the edges, one row per edge, its end. The rows are
range-partitioned on ``(section, key)``, so the part files, read in name
order, are the document; no single task holds the whole graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The parts around the nodes and the edges, by section.
FRAME = {
    0: """<gexf version="1.2" xmlns="http://www.gexf.net/1.2draft" xmlns:viz="http://www.gexf.net/1.2draft/viz">
<graph defaultedgetype="directed">
<attributes class="node"><attribute id="kind" title="Kind" type="string"/></attributes>
<nodes>""",
    2: "</nodes><edges>",
    4: "</edges></graph></gexf>",
}
USER_COLOUR = {"r": 31, "g": 119, "b": 180}
OTHER_COLOUR = {"r": 255, "g": 127, "b": 14}


def _element(tag: str, **parts: Column) -> Column:
    """An XML element; parts that start with an underscore are its attributes."""
    row = F.struct(*[part.alias(name.replace("viz_", "viz:")) for name, part in parts.items()])
    return F.to_xml(row, {"rowTag": tag, "validateName": "false"})  # the check rejects the colon of a prefix


def _attributes(**values: Column) -> Column:
    return F.struct(*[value.alias(f"_{name}") for name, value in values.items()])


def _coordinate(axis: str) -> Column:
    """A repeatable pseudo-random coordinate in [-10000, 9999] from the vertex id."""
    return F.pmod(F.xxhash64("id", F.lit(axis)), F.lit(20000)) - 10000


def gexf_rows(vertices: DataFrame, edges: DataFrame, edge_label: str, positions: bool = False) -> DataFrame:
    """Rows ``(section, key, text)`` of a directed GEXF document.

    ``vertices`` has ``id, kind, name, weight``; ``edges`` has ``src, dst`` and
    the ``edge_label`` column. Nodes are coloured by kind and sized by weight.
    """
    is_user = F.col("kind") == "user"
    look = {"viz_color": _attributes(**{c: F.when(is_user, USER_COLOUR[c]).otherwise(OTHER_COLOUR[c]) for c in USER_COLOUR}),
            "viz_size": _attributes(value=F.col("weight"))}
    if positions:
        look["viz_position"] = _attributes(x=_coordinate("x"), y=_coordinate("y"), z=F.lit(0))
    kind = F.struct(_attributes(**{"for": F.lit("kind"), "value": F.col("kind")}).alias("attvalue"))
    nodes = vertices.select(F.lit(1).alias("section"), F.col("id").cast("bigint").alias("key"), _element(
        "node", _id=F.col("id"), _label=F.col("name"), attvalues=kind, **look).alias("text"))
    links = edges.withColumn("key", F.monotonically_increasing_id()).select(F.lit(3).alias("section"), "key", _element(
        "edge", _id=F.col("key"), _source=F.col("src"), _target=F.col("dst"),
        _label=F.coalesce(F.col(edge_label).cast("string"), F.lit(""))).alias("text"))
    frame = vertices.sparkSession.createDataFrame([(k, 0, text) for k, text in FRAME.items()], nodes.schema)
    return frame.unionByName(nodes).unionByName(links)


def write_gexf(rows: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the document as ordered part files; AQE sizes their number unless ``partitions`` is given."""
    ranged = (rows.repartitionByRange(partitions, "section", "key") if partitions
              else rows.repartitionByRange("section", "key"))
    ordered = ranged.sortWithinPartitions("section", "key")
    ordered.select("text").write.text(path)
