"""Find the independent blocks of a sparse matrix using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tillworks.matrices.sparse import indices
from tillworks.operators.components import connected_components
from tillworks.operators.skew import lookup_join
from tillworks.workspace import checkpoint


def find_independent_blocks(cells: DataFrame) -> DataFrame:
    """Return each ``index`` with its ``block_id`` (the block's smallest index) and ``block_size``."""
    cells = checkpoint(cells.select("row_index", "col_index"))
    labelled = indices(cells).join(
        connected_components(cells).toDF("index", "label"), "index", "left"
    )
    members = checkpoint(labelled.withColumn("label", coalesce("label", "index")))
    blocks = members.groupBy("label").agg(
        F.min("index").alias("block_id"), count("*").alias("block_size")
    )
    return lookup_join(members, blocks, "label").drop("label")
