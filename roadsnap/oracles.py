"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each view is named after an input table (track_lines, osm_text, gps_fixes,
result_lines). The statements restate the definitions independently of the
Spark code, for comparison in the tests.
"""

from __future__ import annotations

from roadsnap.plans.sql import (
    BATCH_EXTENT_SQL,
    CLEAN_FIXES_SQL,
    DATASET_EXTENT_SQL,
    EXPLODE_POINTS_SQL,
    FIX_QUALITY_REPORT_SQL,
    MATCH_EXHAUSTIVE_SQL,
    MATCH_NODE_SQL,
    PARSE_OSM_NODES_SQL,
    QUADTREE_CELLS_SQL,
    QUARANTINE_FIXES_SQL,
    READ_MATCH_RESULTS_SQL,
    REJECT_TRAJECTORY_LINES_SQL,
    TRAJECTORY_MBR_SQL,
)

ORACLE_SQL = {
    "explode_points": EXPLODE_POINTS_SQL,
    "reject_trajectory_lines": REJECT_TRAJECTORY_LINES_SQL,
    "dataset_extent": DATASET_EXTENT_SQL,
    "trajectory_mbr": TRAJECTORY_MBR_SQL,
    "batch_extent": BATCH_EXTENT_SQL,
    "parse_osm_nodes": PARSE_OSM_NODES_SQL,
    "quadtree_cells": QUADTREE_CELLS_SQL,
    "match_exhaustive": MATCH_EXHAUSTIVE_SQL,
    "match_node": MATCH_NODE_SQL,
    "clean_fixes": CLEAN_FIXES_SQL,
    "quarantine_fixes": QUARANTINE_FIXES_SQL,
    "fix_quality_report": FIX_QUALITY_REPORT_SQL,
    "read_match_results": READ_MATCH_RESULTS_SQL,
}
