"""Derived inputs shared by the queries and jobs of one run.

Parsed points and nodes feed many steps of a query (assignment, matching,
benchmarks). They are written once to the shared checkpoint folder and read
back, so each later step starts from stored columns instead of re-parsing
the raw text, and a lost executor does not replay the parse.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roadsnap.config import DEFAULT, MatchConfig
from roadsnap.operators import cells as C
from roadsnap.session import load_table, materialize
from roadsnap.sources import fixes as FX
from roadsnap.sources import osm
from roadsnap.sources.trajectories import explode_parsed, parse_lines


class Inputs:
    def __init__(self, spark: SparkSession, data_dir: str, cfg: MatchConfig = DEFAULT,
                 stage: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = cfg
        self.stage = stage

    def _keep(self, df: DataFrame, label: str) -> DataFrame:
        return materialize(df, label) if self.stage else df

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.data_dir, name)

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("track_lines")

    @cached_property
    def parsed(self) -> DataFrame:
        return self._keep(parse_lines(self.lines), "parsed-lines")

    @cached_property
    def points(self) -> DataFrame:
        return self._keep(explode_parsed(self.parsed), "points")

    @cached_property
    def osm_lines(self) -> DataFrame:
        return self.table("osm_text")

    @cached_property
    def nodes(self) -> DataFrame:
        return self._keep(osm.parse_nodes(self.osm_lines), "nodes")

    @cached_property
    def edges(self) -> DataFrame:
        members = osm.way_members(self.osm_lines)
        return self._keep(osm.edges_from(members, self.nodes), "edges")

    @cached_property
    def leaves(self) -> DataFrame:
        return self.leaves_for(self.cfg)

    def leaves_for(self, cfg: MatchConfig) -> DataFrame:
        return self._keep(C.build_quadtree(self.points, cfg), "leaves")

    @cached_property
    def fix_rows(self) -> DataFrame:
        return self.table("gps_fixes")

    @cached_property
    def clean(self) -> DataFrame:
        return self._keep(FX.clean_fixes(self.fix_rows), "clean-fixes")

    @cached_property
    def result_lines(self) -> DataFrame:
        return self.table("result_lines")
