"""Helpers for measuring shuffle volume in a physical plan."""

from collections import Counter

from penumbra.runtime.frames import session_options

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def count_shuffled_values(df):
    """Execute ``df`` and return the number of values written by its shuffles per column name."""

    def count_in_subtree(node):
        children = node.children()
        counts = sum(
            (count_in_subtree(children.apply(i)) for i in range(children.size())),
            Counter(),
        )
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            counts.update(dict.fromkeys(node.schema().fieldNames(), records_written))
        return counts

    with session_options(df.sparkSession, FORCE_SHUFFLE_CONF):
        replanned_df = df.select("*")
        replanned_df.collect()
        return count_in_subtree(replanned_df._jdf.queryExecution().executedPlan())
