"""Road network from OSM XML extract files stored one text line per row.

Nodes are single lines, so they are read with a regular expression on the
opening tag. Ways span many lines: which way owns an `<nd>` or `<tag>` line
is decided by a blocked prefix scan over line numbers (see
`roadsnap.functions.scan`), and ref order within a way by a running count of
`<nd>` lines, so neither a file nor a way is ever gathered into one task.
Consecutive refs become segments through an equi-join on (way, seq + 1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsnap.functions.components import connected_components
from roadsnap.functions.scan import blocked_prefix
from roadsnap.session import materialize

NODE_COLUMNS = ["node_id", "lon", "lat", "version"]
EDGE_COLUMNS = ["way_id", "seq", "edge_id", "src_id", "dst_id", "ax", "ay", "bx", "by_", "highway"]


def attr(tag: Column, name: str) -> Column:
    """Value of attribute `name` in an XML tag, single or double quoted."""
    pattern = r"""(?:^|\s)""" + name + r"""\s*=\s*(?:"([^"]*)"|'([^']*)')"""
    dq = F.regexp_extract(tag, pattern, 1)
    sq = F.regexp_extract(tag, pattern, 2)
    found = F.regexp_extract(tag, pattern, 0) != F.lit("")
    return F.when(found, F.when(dq != F.lit(""), dq).otherwise(sq))


def number(tag: Column, name: str, kind: str) -> Column:
    """Value of attribute `name` as a number; null when it is missing or none."""
    return F.regexp_extract(tag, rf"""(?s)(?:^|\s){name}\s*=\s*(["'])(.*?)\1""", 2).try_cast(kind)


def unescape(text: Column) -> Column:
    """Decode the five predefined XML entities."""
    out = text
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        out = F.replace(out, F.lit(ent), F.lit(ch))
    return out


def classify(osm_lines: DataFrame) -> DataFrame:
    """Add `kind` (node, way, way_end, nd, tag or null) and `tag` (opening tag)."""
    v = F.ltrim(F.regexp_replace(F.col("value"), r"^\s+", ""))
    kind = (
        F.when(v.startswith("<node "), F.lit("node"))
        .when(v.startswith("<way "), F.lit("way"))
        .when(v.startswith("</way>"), F.lit("way_end"))
        .when(v.startswith("<nd "), F.lit("nd"))
        .when(v.startswith("<tag "), F.lit("tag"))
    )
    return osm_lines.withColumn("kind", kind).withColumn(
        "tag", F.substring_index(v, ">", 1)
    )


def node_lines(classified: DataFrame) -> DataFrame:
    """Every node element line with its attributes (duplicates kept)."""
    t = F.col("tag")
    return classified.where(F.col("kind") == "node").select(
        "file",
        "line_id",
        number(t, "id", "bigint").alias("node_id"),
        number(t, "lon", "double").alias("lon"),
        number(t, "lat", "double").alias("lat"),
        F.coalesce(number(t, "version", "int"), F.lit(0)).alias("version"),
    )


def parse_nodes(osm_lines: DataFrame) -> DataFrame:
    """One row per node id: the node line of highest version, then line_id."""
    lines = node_lines(classify(osm_lines)).where(
        F.col("node_id").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull()
    )
    best = F.max(F.struct("version", "line_id", "lon", "lat")).alias("b")
    return lines.groupBy("node_id").agg(best).select(
        "node_id", F.col("b.lon").alias("lon"), F.col("b.lat").alias("lat"),
        F.col("b.version").alias("version"),
    )


def way_members(osm_lines: DataFrame, block: int | None = None) -> DataFrame:
    """Lines of every way element: way starts, their nd and tag lines.

    Columns: file, line_no, line_id, kind ('way', 'nd', 'tag'), way_line
    (line_no of the owning way's opening line), way_id, ref (nd lines),
    k, v (tag lines), seq (1-based number of an nd line within its way).
    """
    c = classify(osm_lines)
    t = F.col("tag")
    self_closed = F.rtrim(F.col("value")).endswith("/>")
    way_id = number(t, "id", "bigint")
    marker = (
        F.when(
            (F.col("kind") == "way") & ~self_closed,
            F.struct(F.col("line_no"), way_id.alias("way_id")),
        )
        .when(
            (F.col("kind") == "way_end") | ((F.col("kind") == "way") & self_closed),
            F.struct(F.col("line_no"), F.lit(None).cast("bigint").alias("way_id")),
        )
    )
    c = c.where(F.col("kind").isin("way", "way_end", "nd", "tag")).select(
        "file", "line_no", "line_id", "kind", "tag", "value",
        marker.alias("marker"),
        (F.col("kind") == "nd").cast("long").alias("is_nd"),
    )
    kwargs = {"block": block} if block else {}
    scanned = blocked_prefix(
        c, ["file"], "line_no", max_cols={"owner": "marker"}, sum_cols={"nd_before": "is_nd"},
        **kwargs,
    )
    ways = scanned.where(F.col("kind") == "way").select(
        "file",
        F.col("line_no").alias("way_line"),
        way_id.alias("way_id"),
        F.col("nd_before").alias("way_nd_base"),
    )
    owned = scanned.where(
        F.col("kind").isin("nd", "tag") & F.col("owner.way_id").isNotNull()
    ).select(
        "file", "line_no", "line_id", "kind", "tag",
        F.col("owner.line_no").alias("way_line"),
        F.col("nd_before"),
    )
    members = owned.join(ways, on=["file", "way_line"], how="inner")
    return members.select(
        "file", "line_no", "line_id", "kind", "way_line", "way_id",
        F.when(F.col("kind") == "nd", number(t, "ref", "bigint")).alias("ref"),
        F.when(F.col("kind") == "tag", unescape(attr(t, "k"))).alias("k"),
        F.when(F.col("kind") == "tag", unescape(attr(t, "v"))).alias("v"),
        F.when(F.col("kind") == "nd", (F.col("nd_before") - F.col("way_nd_base")).cast("int"))
        .alias("seq"),
    )


def refs_of(members: DataFrame) -> DataFrame:
    """nd lines of ways: file, way_line, way_id, seq, ref."""
    return members.where(F.col("kind") == "nd").select("file", "way_line", "way_id", "seq", "ref")


def consecutive_refs(refs: DataFrame) -> DataFrame:
    """Pairs (ref k, ref k+1) of each way, by an equi-join on seq + 1."""
    a = refs.select("file", "way_line", "way_id", "seq", F.col("ref").alias("src_id"))
    b = refs.select(
        "file", "way_line", (F.col("seq") - 1).alias("seq"), F.col("ref").alias("dst_id")
    )
    return a.join(b, on=["file", "way_line", "seq"], how="inner")


def edges_from(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Segments of consecutive distinct refs whose both nodes are known."""
    pairs = consecutive_refs(refs_of(members)).where(F.col("src_id") != F.col("dst_id"))
    src = nodes.select(F.col("node_id").alias("src_id"), F.col("lon").alias("ax"),
                       F.col("lat").alias("ay"))
    dst = nodes.select(F.col("node_id").alias("dst_id"), F.col("lon").alias("bx"),
                       F.col("lat").alias("by_"))
    highway = (
        members.where((F.col("kind") == "tag") & (F.col("k") == "highway"))
        .groupBy("file", "way_line")
        .agg(F.min(F.struct("line_no", "v")).alias("h"))
        .select("file", "way_line", F.col("h.v").alias("highway"))
    )
    return (
        pairs.join(src, "src_id").join(dst, "dst_id")
        .join(highway, on=["file", "way_line"], how="left")
        .select(
            "file",
            "way_id",
            "seq",
            F.concat(F.col("way_id").cast("string"), F.lit("-"), F.col("seq").cast("string"))
            .alias("edge_id"),
            "src_id", "dst_id", "ax", "ay", "bx", "by_", "highway",
        )
    )


def parse_edges(osm_lines: DataFrame) -> DataFrame:
    """Road segments: one row per pair of consecutive, distinct, known refs."""
    nodes = parse_nodes(osm_lines)
    return edges_from(way_members(osm_lines), nodes).select(*EDGE_COLUMNS)


def parse_report(osm_lines: DataFrame) -> DataFrame:
    """Per extract file: lines, node and way elements, refs, missing and
    repeated refs, and segments kept."""
    c = classify(osm_lines)
    per_file = c.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("kind") == "node", 1)).alias("nodes"),
        F.count(F.when(F.col("kind") == "way", 1)).alias("ways"),
    )
    nodes = parse_nodes(osm_lines)
    members = way_members(osm_lines)
    refs = refs_of(members)
    known = nodes.select(F.col("node_id").alias("ref"), F.lit(True).alias("known"))
    ref_counts = (
        refs.join(known, on="ref", how="left")
        .groupBy("file")
        .agg(
            F.count(F.lit(1)).alias("refs"),
            F.count(F.when(F.col("known").isNull(), 1)).alias("missing_refs"),
        )
    )
    repeated = (
        consecutive_refs(refs)
        .where(F.col("src_id") == F.col("dst_id"))
        .groupBy("file")
        .agg(F.count(F.lit(1)).alias("repeated_refs"))
    )
    segments = edges_from(members, nodes).groupBy("file").agg(
        F.count(F.lit(1)).alias("segments")
    )
    out = (
        per_file.join(ref_counts, "file", "left")
        .join(repeated, "file", "left")
        .join(segments, "file", "left")
    )
    return out.select(
        "file", "lines", "nodes", "ways",
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
          for n in ("refs", "missing_refs", "repeated_refs", "segments")],
    )


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per node: the smallest node id that segments lead to, in either
    direction, and the number of nodes in that component."""
    roots = connected_components(edges.select("src_id", "dst_id"))
    rooted = nodes.select("node_id").join(roots, F.col("node_id") == F.col("node"), "left").select(
        "node_id", F.coalesce("root", "node_id").alias("component"))
    rooted = materialize(rooted, "road-components")
    sizes = rooted.groupBy("component").agg(F.count(F.lit(1)).alias("nodes"))
    return rooted.join(materialize(sizes, "component-sizes"), "component").select("node_id", "component", "nodes")
