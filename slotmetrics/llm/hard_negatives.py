"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

The search is exact. Anchors and rows are hash-partitioned by id into blocks of bounded size, so neither a frequent
label nor a frequent vector causes skew. Each task compares one anchor block with one row block, prunes pairs using
segment bounds, and emits only the top-k rows per anchor. Nothing is broadcast or collected. The search runs twice:
once for the positives, and once for the negatives in the score band below each positive.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from slotmetrics.llm.segment_bounds import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    SegmentIndex,
    top_k_per_band,
)
from slotmetrics.llm.spans import make_struct
from slotmetrics.operators.ordering import top_n_per_group
from slotmetrics.sources.storage import materialize


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings, including the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``low_percent`` and ``high_percent`` of its positive's score. Vector components are
    quantised (multiplied by ``scale`` and floored), which makes scores exact. A block holds about ``block_values``
    components; the block size does not affect the result.
    """

    positives: int = 5
    negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    scale: int = 256
    block_values: int = 1 << 22

    def __post_init__(self):
        if min(self.positives, self.negatives, self.scale, self.block_values) < 1:
            raise ValueError("counts and sizes must be at least 1")
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("the band must lie between 0 and 100 percent")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and both scores.

    The score is the inner product with the anchor. Rows are ranked by descending score, with ties broken by the
    smaller id. Positives are the other rows with the anchor's label. An anchor with no positives, or a positive with
    no negatives in its band, produces no output.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated by
    id, keeping the first when ordered by label and vector. Shorter vectors, including empty ones, are zero-padded.
    Components and scores that overflow 64 bits are clamped. Other columns are ignored.
    """
    rows = materialize(
        _quantise_embeddings(
            embeddings, is_anchor, config.scale, id_col, vector_col, label
        )
    )
    grid = _Grid.around(rows, config.block_values)
    anchors = rows.filter("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")

    unbounded_band = {
        "lows": array(lit(LOWEST_SCORE)),
        "highs": array(lit(HIGHEST_SCORE)),
    }
    positives = grid.search(
        anchors.withColumns(unbounded_band), rows, config.positives, same_label=True
    )
    positives = materialize(
        positives.select("anchor_id", (col("rank") - 1).alias("band"), "id", "score")
    )

    def scale_score(percent: int) -> Column:
        return col("score").cast("decimal(19,0)") * percent / 100

    band = make_struct(
        band=col("band"),
        low=ceil(scale_score(config.low_percent)),
        high=floor(scale_score(config.high_percent)),
    )
    bands = positives.groupBy(col("anchor_id").alias("id")).agg(
        sort_array(collect_list(band)).alias("bands")
    )
    bands = bands.select(
        "id",
        *(
            col("bands")[bound].cast("array<bigint>").alias(f"{bound}s")
            for bound in ("low", "high")
        ),
    )
    negatives = grid.search(
        anchors.join(bands.hint("merge"), "id"),
        rows,
        config.negatives,
        same_label=False,
    )

    def add_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed({"id": f"{prefix}_id", "score": f"{prefix}_score"})

    triplets = add_prefix(negatives, "negative").join(
        add_prefix(positives, "positive").hint("merge"), ["anchor_id", "band"]
    )
    return triplets.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _quantise_embeddings(
    embeddings: DataFrame,
    is_anchor: Column,
    scale: int,
    id_col: str,
    vector_col: str,
    label: str,
) -> DataFrame:
    """Return one row per valid ``id``, with its ``label``, quantised ``vector`` and ``is_anchor`` flag."""
    values = col(vector_col).cast("array<double>")
    # Spark orders NaN above infinity, and a null component makes the predicate null, so both are filtered out.
    is_finite = forall(values, lambda value: F.abs(value) < math.inf)
    valid_df = embeddings.filter(
        col(id_col).isNotNull() & col(label).isNotNull() & is_finite
    )
    row = make_struct(
        label=col(label),
        vector=transform(values, lambda x: floor(x * scale)),
        is_anchor=is_anchor,
    )
    rows = valid_df.select(col(id_col).cast("bigint").alias("id"), row.alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


@dataclass(frozen=True)
class _Grid:
    """The block counts for a search. Each (anchor block, row block) pair is one tile, processed by one task."""

    anchor_blocks: int
    row_blocks: int

    @classmethod
    def around(cls, rows: DataFrame, block_values: int) -> "_Grid":
        """Return the smallest grid that respects the block size and has at least one tile per core."""
        n_rows, n_anchors, max_dim = rows.agg(
            count("*"), count_if("is_anchor"), F.max(size("vector"))
        ).first()
        rows_per_block = max(1, block_values // (max_dim or 1))
        anchor_blocks = max(1, math.ceil(n_anchors / rows_per_block))
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        return cls(
            anchor_blocks,
            math.ceil(max(n_rows / rows_per_block, n_cores / anchor_blocks)),
        )

    def search(
        self, anchors: DataFrame, rows: DataFrame, k: int, same_label: bool
    ) -> DataFrame:
        """Return the ``id``, ``score`` and ``rank`` of the top ``k`` rows per ``anchor_id`` and ``band``."""
        n_tiles = self.anchor_blocks * self.row_blocks

        def group_by_tile(
            df: DataFrame, n_blocks: int, stride: int, replicas: int, step: int
        ) -> GroupedData:
            first_tile = pmod(xxhash64("id"), lit(n_blocks)).cast("int") * stride
            tiled = df.withColumn(
                "tile",
                explode(
                    sequence(first_tile, first_tile + (replicas - 1) * step, lit(step))
                ),
            )
            # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
            return (
                tiled.toDF(*tiled.columns)
                .repartitionById(n_tiles, "tile")
                .groupBy("tile")
            )

        def search_tile(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
            return _search_tile(anchor_block, row_block, k, same_label)

        anchor_tiles = group_by_tile(
            anchors,
            self.anchor_blocks,
            stride=self.row_blocks,
            replicas=self.row_blocks,
            step=1,
        )
        row_tiles = group_by_tile(
            rows,
            self.row_blocks,
            stride=1,
            replicas=self.anchor_blocks,
            step=self.row_blocks,
        )
        candidates = anchor_tiles.cogroup(row_tiles).applyInArrow(
            search_tile, "anchor_id bigint, band bigint, id bigint, score bigint"
        )
        return top_n_per_group(
            candidates, ["anchor_id", "band"], [desc("score"), "id"], k, "rank"
        )


def _search_tile(
    anchors: pa.Table, rows: pa.Table, k: int, same_label: bool
) -> pa.Table:
    anchor_idx = band = row_idx = score = np.empty(0, np.int64)
    if anchors.num_rows and rows.num_rows:
        # Sort so that adjacent anchors share candidate rows, and ties broken by row position favour the smaller id.
        anchors, rows = anchors.sort_by("label"), rows.sort_by("id")
        labels = pc.unique(anchors["label"])
        anchor_labels, row_labels = (
            pc.index_in(table["label"], labels).fill_null(-1).to_numpy()
            for table in (anchors, rows)
        )
        anchor_ids = anchors["id"].to_numpy()
        row_ids = rows["id"].to_numpy()

        def is_eligible(anchor_batch: np.ndarray, row_batch: np.ndarray) -> np.ndarray:
            return (
                (anchor_labels[anchor_batch, None] == row_labels[row_batch])
                == same_label
            ) & (anchor_ids[anchor_batch, None] != row_ids[row_batch])

        width = _max_list_length(anchors["vector"])
        indexes = (
            SegmentIndex(_to_padded_matrix(table["vector"], width, 0))
            for table in (anchors, rows)
        )
        n_bands = _max_list_length(anchors["lows"])
        lows = _to_padded_matrix(anchors["lows"], n_bands, HIGHEST_SCORE)
        highs = _to_padded_matrix(anchors["highs"], n_bands, LOWEST_SCORE)
        anchor_idx, band, row_idx, score = np.hstack(
            list(top_k_per_band(*indexes, is_eligible, lows, highs, k))
        )
    return pa.table(
        {
            "anchor_id": anchors["id"].take(anchor_idx),
            "band": band,
            "id": rows["id"].take(row_idx),
            "score": score,
        }
    )


def _max_list_length(lists: pa.ChunkedArray) -> int:
    return max(1, pc.max(pc.list_value_length(lists)).as_py())


def _to_padded_matrix(
    lists: pa.ChunkedArray, width: int, fill_value: int
) -> np.ndarray:
    """Pad or truncate each list to ``width``. Components beyond the longest anchor would only be multiplied by zero."""
    padded = pc.list_flatten(
        pc.list_slice(lists, 0, width, return_fixed_size_list=True)
    ).fill_null(fill_value)
    return padded.to_numpy().reshape(-1, width)
