"""Connected components of a table of links.

They are found by randomised contraction (Bögeholz, Brand and Todor, 2020). In each step, every node
joins whichever of itself and its neighbours has the lowest hash. That shrinks chains and hubs alike
by a constant factor, so the steps grow with the logarithm of a component's size, not with its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, explode, expr, lit, min_by, xxhash64

from tillworks.operators.skew import MIN_HOT_ROWS, HotKeys
from tillworks.workspace import estimate_file_count, scratch_folder, stored, written


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked ``node`` a ``label``: one member of its component, the same for all of them.

    ``links`` has two columns of one type. Direction and repeats do not matter. A link from a node to
    itself or to null is no link.
    """
    with scratch_folder(links.sparkSession, "contraction") as folder:
        labels = _label_components(
            _deduplicate_edges(links.toDF("a", "b")), folder, step=0
        )
        return stored(labels, "components", compact=True)


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    return (
        links.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _label_components(links: DataFrame, folder: str, step: int) -> DataFrame:
    # A written table has a known size. A checkpoint would hand on estimates that grow at each join.
    links = written(links, f"{folder}/links-{step}", compact=step == 0)
    link_count = links.count()
    if link_count == 0:
        return links.toDF("node", "label")

    lower = expr(f"if(xxhash64({step}, a) < xxhash64({step}, b), a, b)")
    ends = links.select(explode(array("a", "b")).alias("node"), lower.alias("label"))
    lowest = min_by("label", xxhash64(lit(step), "label"))
    # The tables shrink with every step, and so does the number of their files.
    files = estimate_file_count(link_count)
    leaders = ends.groupBy("node").agg(lowest.alias("label")).coalesce(files)
    leaders = written(leaders, f"{folder}/leaders-{step}")
    # Only a node with many links can be hot, whether as either end or as a leader.
    salts = HotKeys.find(ends, "node").salts if link_count >= MIN_HOT_ROWS else {}

    def relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
        joined = HotKeys(column, salts).join(rows, labels.toDF(column, "new"), "left")
        return joined.withColumn(column, coalesce("new", column)).select(*rows.columns)

    merged = _deduplicate_edges(
        relabel(relabel(links, "a", leaders), "b", leaders)
    ).coalesce(files)
    return relabel(leaders, "label", _label_components(merged, folder, step + 1))
