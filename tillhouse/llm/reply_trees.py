"""Select the highest-scoring root-to-leaf paths of reply trees, using pointer-doubling self-joins.

Messages have ``conv_id``, ``message_id``, ``parent_id`` and ``score``. Only those columns take part in the joins. The
number of iterations is logarithmic in the tree depth, and a tree is never collected in one place, regardless of size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import enable_skew_split
from tillhouse.scratch import materialize
from tillhouse.session import union_all


def chain_messages(messages: DataFrame) -> DataFrame:
    """Build a linear reply chain per ``conv_id``, in which each distinct ``message_id`` replies to the previous one."""
    previous_id = F.lag("message_id").over(
        Window.partitionBy("conv_id").orderBy("message_id")
    )
    ids = messages.select("conv_id", "message_id").distinct()
    return ids.select("*", previous_id.alias("parent_id"), F.lit(0.0).alias("score"))


def best_paths(messages: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Return the messages on the top ``max_branches`` paths of each conversation, or on all paths if it is ``None``.

    The output columns are ``conv_id``, ``branch`` (1-based rank), the path's ``score``, ``position`` (1 at the root)
    and ``message_id``. A path's score is the mean of its message scores, treating null as 0. Ties go to the longer
    path, then to the smaller leaf id. A message whose parent is null or missing is a root. Rows with the same id are
    merged into one message, using the minimum parent id and maximum score. Messages with a null message or
    conversation id are excluded, as are messages in a cycle and their descendants.
    """
    valid_messages = messages.select(
        "conv_id", "message_id", "parent_id", "score"
    ).dropna(subset=["conv_id", "message_id"])
    nodes = valid_messages.groupBy("conv_id", "message_id").agg(
        F.expr("min(parent_id) AS above"),
        F.expr("1L AS depth"),
        F.expr("coalesce(double(max(score)), 0) AS total"),
    )
    steps = _run_pointer_doubling(materialize(nodes))

    resolved = union_all(step.filter("above IS NULL") for step in steps)
    parents = enable_skew_split(
        steps[0].selectExpr("conv_id", "above AS message_id").distinct(), "message_id"
    )
    leaves = resolved.join(parents, ["conv_id", "message_id"], "left_anti").withColumn(
        "score", F.expr("total / depth")
    )
    window = Window.partitionBy("conv_id").orderBy(
        F.desc("score"), F.desc("depth"), "message_id"
    )
    paths = leaves.select(
        "conv_id",
        F.row_number().over(window).alias("branch"),
        "score",
        "depth",
        "message_id",
    )
    if max_branches is not None:
        paths = paths.filter(F.col("branch") <= max_branches)

    # Reconstruct paths from the leaves by binary lifting: longest jumps first, then shorter ones to fill in the gaps.
    for level, step in reversed(list(enumerate(steps[:-1]))):
        ancestors = step.filter("above IS NOT NULL").select(
            "conv_id", "message_id", "above"
        )
        endpoints = f"array(struct(depth, message_id), named_struct('depth', depth - {1 << level}, 'message_id', above))"
        with_ancestors = paths.join(ancestors, ["conv_id", "message_id"], "left")
        paths = with_ancestors.select(
            "conv_id", "branch", "score", F.inline(F.expr(endpoints))
        ).filter("depth > 0")
    return paths.withColumnRenamed("depth", "position")


def _run_pointer_doubling(nodes: DataFrame) -> list[DataFrame]:
    """Run pointer doubling and return the materialized result of each step.

    Step n holds the messages that had not yet reached a root. ``depth`` and ``total`` are the count and score sum of
    up to 2 ** n messages, from the message itself towards the root. ``above`` is the next ancestor, or null once the
    root has been reached.
    """
    steps, previous_count = [nodes], None
    # If a step resolves no messages, only cycles and their descendants remain.
    while (unresolved_count := steps[-1].filter("above IS NOT NULL").count()) not in (
        0,
        previous_count,
    ):
        all_nodes = union_all(
            [*(step.filter("above IS NULL") for step in steps[:-1]), steps[-1]]
        )
        ancestors = all_nodes.selectExpr(
            "conv_id", "message_id AS above", "struct(above, depth, total) AS upper"
        )
        with_ancestors = (
            steps[-1]
            .filter("above IS NOT NULL")
            .join(ancestors, ["conv_id", "above"], "left")
        )
        sum_exprs = (
            "depth + coalesce(upper.depth, 0) AS depth",
            "total + coalesce(upper.total, 0) AS total",
        )
        steps.append(
            materialize(
                with_ancestors.selectExpr(
                    "conv_id", "message_id", "upper.above", *sum_exprs
                )
            )
        )
        previous_count = unresolved_count
    return steps
