"""Partition shingle sets across R-trees of bounded size without missing any similar pair.

A tile is the partition indexed by one tree. Two sets can match only if they share one of their
`rarest` shingles (prefix filtering), so such sets are assigned to the same home tile as capacity
allows. When such a shingle spans several tiles, sets are also replicated to the other tiles to
probe their trees.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.shingle_sets import SimilaritySettings
from ebbwatch.session import get_shuffle_partitions
from ebbwatch.sources.scratch import Materializer

# A set's weight is its shingle count plus this overhead, which bounds both sets and bytes per tile.
_SET_WEIGHT = 1024
# Approximate number of sets in a multi-tile family that are replicated to all of its tiles.
_SCOUTS = 16


class Tiling:
    """Assigns distinct shingle sets, each identified by a `node` id, to tiles.

    Joins on shingle or family use materialized tables so that adaptive query execution can split
    skewed keys across tasks.

    Attributes:
        seats: Tile assignments: `node`, `tile`, `home` (whether this is the set's home tile) and
            `scout` (whether the set is replicated to all of its family's tiles). Sets that share
            no rare shingle with another set are omitted.
    """

    def __init__(
        self,
        sets: DataFrame,
        similarity: SimilaritySettings,
        tile_weight: int,
        store: Materializer,
    ) -> None:
        self._sets = sets
        self._threshold = similarity.fraction
        self._tile_weight = tile_weight
        self._store = store
        self._postings = store(self._common_postings())
        self.seats = self._seats()

    def search(
        self, assignments: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Join `assignments` to their sets and apply `func` to each (`tile`, `party`) group."""
        sets = self._sets.select("node", "n_shingles", "shared").hint("merge")
        tiles = assignments.join(sets, "node").groupBy("tile", "party")
        return tiles.applyInArrow(lambda tile: func(tile), schema)

    def visits(self, home_tiles: DataFrame) -> DataFrame:
        """Return assignments for the cross-tile comparisons that remain after the per-tile search.

        Sets with the same label are already connected and need no comparison. For each shingle,
        sets in the largest component stay in their home tile and only the others are replicated.

        Args:
            home_tiles: Each `node` with its home `tile`, component `label` and the size of that
                component, `class_size`.

        Returns:
            `tile`, `party`, `node`, `label` and `probe`, which is true for sets from other tiles.
            A tile's probes are split into batches (`party`) of bounded weight, and the tile's own
            sets are replicated to every batch.
        """
        probes = self._store(self._visitors(home_tiles))
        batches = self._store(
            probes.groupBy("tile").agg(self._tiles_filled().alias("parties"))
        )
        salt = F.pmod(F.xxhash64("node"), "parties").alias("party")
        salts = F.explode(F.sequence(F.lit(0), F.col("parties") - 1)).alias("party")
        probe_df = probes.join(batches, "tile").select(
            "tile", salt, "node", "label", F.lit(True)
        )
        build_df = home_tiles.join(batches, "tile").select(
            "tile", salts, "node", "label", F.lit(False)
        )
        return probe_df.union(build_df).toDF("tile", "party", "node", "label", "probe")

    def _common_postings(self) -> DataFrame:
        """Return a row per set and rare shingle that could be a matching pair's first shared one.

        `rest` counts the set's shingles from that one onward, an upper bound on the pair's overlap.
        `leads` means that `rest` meets the threshold against a set of the same size, which must
        hold for the smaller set of a matching pair.
        """
        size = F.col("n_shingles")
        suffix_length = F.col("n_shared") - F.col("place")
        exploded = F.posexplode("rarest").alias("place", "shingle")
        postings = self._sets.select("node", "n_shingles", "n_shared", exploded).select(
            "shingle",
            "node",
            "n_shingles",
            (F.col("n_shared") + _SET_WEIGHT).alias("weight"),
            suffix_length.alias("rest"),
            self._is_enough(suffix_length, size + size).alias("leads"),
        )
        shared_shingles = (
            postings.groupBy("shingle")
            .agg(
                F.min("node").alias("first"),
                F.count("*").alias("n"),
                F.max("leads").alias("led"),
            )
            .filter((F.col("n") > 1) & F.col("led"))
            .select("shingle", "first")
        )
        return postings.hint("merge").join(self._store(shared_shingles), "shingle")

    def _seats(self) -> DataFrame:
        """Assign each family (sets with the same minimum neighbour id) to consecutive tiles."""
        members = self._store(
            self._postings.groupBy("node", "weight").agg(F.min("first").alias("family"))
        )
        families = self._store(
            members.groupBy("family").agg(
                F.sum("weight").alias("weight"),
                self._tiles_filled().alias("pieces"),
                F.ceil(F.count("*") / _SCOUTS).alias("per_scout"),
            )
        )
        min_tiles = families.agg(self._tiles_filled()).first()[0] or 0
        n_tiles = max(2 * min_tiles, get_shuffle_partitions(members.sparkSession))

        home_salt = F.pmod(F.xxhash64("node"), "pieces")
        is_replicated = (F.col("pieces") > 1) & (
            F.pmod(F.hash("node"), "per_scout") == 0
        )
        all_salts = F.sequence(F.lit(0), F.col("pieces") - 1)
        salts = F.when(is_replicated, all_salts).otherwise(F.array(home_salt))
        tile = (F.pmod(F.xxhash64("family"), n_tiles) + F.col("piece")) % n_tiles
        return (
            members.join(families.drop("weight"), "family")
            .withColumn("piece", F.explode(salts))
            .select(
                "node",
                tile.alias("tile"),
                F.lit(0).alias("party"),
                (F.col("piece") == home_salt).alias("home"),
                is_replicated.alias("scout"),
            )
        )

    def _visitors(self, home_tiles: DataFrame) -> DataFrame:
        """Pair each `node` with every other `tile` that may hold a match with a different label."""
        postings = self._postings.join(home_tiles, "node")
        tile_stats = self._store(
            postings.groupBy("shingle", F.col("tile").alias("host")).agg(
                F.min("label").alias("low"),
                F.max("label").alias("high"),
                F.max("class_size").alias("largest"),
                F.max_by("label", "class_size").alias("main"),
                F.max("rest").alias("most_rest"),
                F.min("n_shingles").alias("smallest"),
                F.max("leads").alias("led"),
            )
        )
        needs_probing = (F.count("*") > 1) & (F.min("low") < F.max("high"))
        cross_tile_shingles = self._store(
            tile_stats.groupBy("shingle")
            .agg(
                F.max_by("main", "largest").alias("resident"),
                needs_probing.alias("contested"),
            )
            .filter("contested")
        )
        label = F.col("label")
        probes = self._store(
            postings.join(cross_tile_shingles, "shingle").filter(
                label != F.col("resident")
            )
        )
        # At least one posting in a matching pair must have `leads` set.
        lead_keys = F.when(F.col("led"), F.lit([True, False])).otherwise(F.lit([True]))
        overlap = F.least("rest", "most_rest")
        total_size = F.col("n_shingles") + F.greatest("smallest", overlap)
        return (
            probes.join(
                tile_stats.withColumn("leads", F.explode(lead_keys)),
                ["shingle", "leads"],
            )
            .filter(
                (F.col("host") != F.col("tile")) & self._is_enough(overlap, total_size)
            )
            .filter((F.col("low") != label) | (F.col("high") != label))
            .select("node", "label", "weight", F.col("host").alias("tile"))
            .distinct()
        )

    def _tiles_filled(self) -> Column:
        return F.ceil(F.sum("weight") / self._tile_weight)

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        union_size = total_size - overlap
        return (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )
