"""Paginated sorted lists per key, so many rows can look up a list prefix without shuffling one row per entry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.frames import union_by_name
from cartlake.operators.joins import lookup, salted_lookup
from cartlake.operators.ordered import with_preceding_aggregates
from cartlake.scratch import materialize, materialize_with_metrics

PAGE_ENTRIES = 1000


class PagedLists:
    """Distinct (``key``, ``entry``) rows, grouped into ``pages`` of ``entries`` in ascending order.

    Each page has a zero-based ``page`` number, its ``start`` offset in the list, the list's ``length`` and
    ``first`` entry, and a ``list_id`` that can serve as a surrogate for a wide key. Lists longer than one
    page are ranked across tasks and never collected into a single row.
    """

    def __init__(self, rows: DataFrame, key: str, page_entries: int = PAGE_ENTRIES):
        self.page_entries = page_entries
        rows = materialize(rows.select(key, "entry"))
        multi_page_df = (
            rows.groupBy(key)
            .agg(F.count("*").alias("length"))
            .filter(F.col("length") > page_entries)
        )
        self._long, metrics = materialize_with_metrics(
            multi_page_df.withColumn("list_id", -1 - F.monotonically_increasing_id()),
            lists=F.count("*"),
        )
        joined_df = lookup(rows, self._long, key)
        single_page_df = joined_df.filter("length IS NULL")
        multi_page_df = joined_df.filter("length IS NOT NULL")
        entries = F.sort_array(F.collect_list("entry")).alias("entries")
        # Repartition first: map-side aggregation would sort every input split and barely reduce the shuffle size.
        pages_df = (
            single_page_df.select(key, "entry")
            .repartition(key)
            .groupBy(key)
            .agg(entries)
            .withColumns(
                {
                    "page": F.lit(0).cast("long"),
                    "list_id": F.monotonically_increasing_id(),
                    "length": F.size("entries").cast("long"),
                    "first": F.col("entries")[0],
                }
            )
        )
        if metrics["lists"]:
            ranked_df = with_preceding_aggregates(
                multi_page_df, [key], ["entry"], {"place": F.lit(1)}
            )
            page = F.floor(F.col("place") / page_entries).alias("page")
            first_entries_df = multi_page_df.groupBy(key).agg(
                F.min("entry").alias("first")
            )
            pages_df = union_by_name(
                [
                    pages_df,
                    lookup(
                        ranked_df.groupBy(key, "list_id", "length", page).agg(entries),
                        first_entries_df,
                        key,
                    ),
                ]
            )
        self.pages = materialize(pages_df).withColumn(
            "start", F.col("page") * page_entries
        )

    def heads(self, df: DataFrame, on: str, spread_by: str) -> DataFrame:
        """Join each row to the first ``depth`` (at least 1) ``entries`` of its list, returning one row per page.

        ``on`` is the key column or ``list_id``. ``df`` is scanned twice, and hot keys are salted by ``spread_by``.
        """
        last_index = F.least("depth", F.coalesce("length", F.lit(1))) - 1
        page = F.explode(F.sequence(F.lit(0), F.floor(last_index / self.page_entries)))
        requests_df = lookup(df, self._long.select(on, "length"), on).select(
            *df.columns, page.alias("page")
        )
        joined_df = salted_lookup(
            requests_df,
            self.pages.select(on, "page", "entries"),
            [on, "page"],
            spread_by,
            "inner",
        )
        prefix = F.slice(
            "entries",
            1,
            (F.col("depth") - F.col("page") * self.page_entries).cast("int"),
        )
        return joined_df.select(*df.columns, prefix.alias("entries"))
