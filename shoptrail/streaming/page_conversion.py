"""Streaming daily conversion rates for a page flow, with support for out-of-order actions."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, first, inline, lag, lit, struct, when

from shoptrail.functions.times import DAY_S, format_epoch_day, period_index
from shoptrail.operators.sequences import lead_value, per_slice
from shoptrail.parameters import CHECKOUT_FLOW, PageFlow, flow_hops
from shoptrail.plans.flows import conversion_rate
from shoptrail.plans.views import scan_sessions, aggregate_page_views
from shoptrail.sinks.tables import AppendTable, KeyedTable, newest
from shoptrail.streaming.job import StreamJob
from shoptrail.workspace import cached

_RATE_KEY = ["view_date", "from_page", "to_page"]
_VIEW_COLUMNS = ["session_id", "second", "page_id", "copies"]


class DailyPageConversion(StreamJob):
    """Maintain daily view counts and next-page transition (hop) counts for a page flow.

    A late view can only add or remove hops adjacent to it. Each batch therefore reads the stored
    views for the affected session days only, plus the first and last view of those sessions' other
    days. It counts hops over these rows with and without the new views and applies the delta,
    which avoids re-sorting a session's full history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        flow: PageFlow = CHECKOUT_FLOW,
    ) -> None:
        super().__init__(spark, folder)
        self.hops = flow_hops(flow)
        if not self.hops:
            raise ValueError("the flow needs two neighbouring pages")
        self.views = AppendTable(
            spark,
            self.path("views"),
            "day bigint, session_id string, second bigint, page_id bigint, copies bigint",
        )
        self.day_ends = KeyedTable(
            spark,
            self.path("day_ends"),
            """
            day bigint, session_id string,
            first struct<second: bigint, page_id: bigint>,
            last struct<second: bigint, page_id: bigint>
            """,
            first=F.min,
            last=F.max,
        )
        self.rates = KeyedTable(
            spark,
            self.path("rates"),
            """
            view_date string, from_page bigint, to_page bigint,
            views bigint, hops bigint, conversion_rate double
            """,
            **dict.fromkeys(["views", "hops", "conversion_rate"], newest),
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("session_id", "action_time", "page_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.views.write(
            aggregate_page_views(batch_df).withColumn(
                "day", period_index("second", DAY_S)
            ),
            batch_id,
        )
        new_df = self.views.rows_of(batch_id).select(*_VIEW_COLUMNS)
        if batch_id == 0:
            # The first batch needs no history lookup, so day boundaries and hops share one pass.
            with cached(self._session_hours(new_df)) as hourly_df:
                self.day_ends.write(
                    _get_day_boundary_views(hourly_df, "first_second", "first_page"),
                    batch_id,
                )
                self._add_to_rates(self._tally(hourly_df, sign=1), batch_id)
        else:
            self.day_ends.write(
                _get_day_boundary_views(new_df, "second", "page_id"), batch_id
            )
            existing_df = self._surroundings(batch_id)
            additions_df = self._tally(
                self._session_hours(existing_df.unionByName(new_df)), sign=1
            )
            retractions_df = self._tally(self._session_hours(existing_df), sign=-1)
            self._add_to_rates(additions_df.unionByName(retractions_df), batch_id)

    def result(self) -> DataFrame:
        return self.rates.read()

    def _surroundings(self, batch_id: int) -> DataFrame:
        """Return views from earlier batches that may be adjacent to this batch's views."""
        affected_keys_df = self.day_ends.rows_of(batch_id).select("day", "session_id")
        same_days_df = self.views.lookup(affected_keys_df, before=batch_id)
        other_days_df = (
            self.day_ends.lookup(affected_keys_df.select("session_id"), before=batch_id)
            .join(affected_keys_df, affected_keys_df.columns, "left_anti")
            .select(
                "session_id", inline(array("first", "last")), lit(1).alias("copies")
            )
        )
        return same_days_df.select(*_VIEW_COLUMNS).unionByName(other_days_df)

    def _session_hours(self, views_df: DataFrame) -> DataFrame:
        """Return one row per session hour: last view, first view and counts excluding the last."""

        def sum_lagged_counts(
            hop: tuple[int, int], metric: str, window: WindowSpec
        ) -> Column:
            # Using lag computes the counts after the sort, so they do not widen the sorted rows.
            page = lag("page_id").over(window)
            copies = lag("copies").over(window)
            return F.sum(
                _view_and_hop_counts(hop, page, copies, col("page_id"))[metric]
            )

        return scan_sessions(
            views_df,
            ends_only=True,
            next_page=lead_value("page_id"),
            first_second=per_slice(lambda _: first("second")),
            first_page=per_slice(lambda _: first("page_id")),
            **{
                f"{metric}_{hop_index}": per_slice(
                    partial(sum_lagged_counts, hop, metric)
                )
                for hop_index, hop in enumerate(self.hops)
                for metric in ("views", "hops")
            },
        )

    def _tally(self, hourly_df: DataFrame, sign: int) -> DataFrame:
        """Return view and hop counts per session hour and page pair, multiplied by ``sign``."""
        parts = []
        for hop_index, hop in enumerate(self.hops):
            last_counts = _view_and_hop_counts(
                hop, col("page_id"), col("copies"), col("next_page")
            )
            totals = [
                sign * (col(f"{metric}_{hop_index}") + last_counts[metric])
                for metric in last_counts
            ]
            parts.append(struct(*map(lit, hop), *totals))
        return hourly_df.select(
            format_epoch_day(period_index("second", DAY_S)).alias("view_date"),
            inline(array(*parts)).alias("from_page", "to_page", "views", "hops"),
        ).filter("views != 0")

    def _add_to_rates(self, counts_df: DataFrame, batch_id: int) -> None:
        with cached(_sum_views_and_hops(counts_df)) as deltas_df:
            changed_df = deltas_df.filter("views != 0 OR hops != 0")
            existing_df = self.rates.lookup(
                changed_df.select(*_RATE_KEY), before=batch_id
            )
            totals_df = _sum_views_and_hops(
                changed_df.unionByName(existing_df.drop("conversion_rate"))
            )
            self.rates.write(totals_df.select("*", conversion_rate()), batch_id)


def _view_and_hop_counts(
    hop: tuple[int, int], page: Column, copies: Column, next_page: Column
) -> dict[str, Column]:
    """Return the ``views`` and ``hops`` a view and its duplicates contribute to one page pair."""
    from_page, to_page = hop
    next_page_hops = next_page.eqNullSafe(to_page).cast("int")
    self_hops = copies - 1 if from_page == to_page else 0
    return {
        "views": when(page == from_page, copies).otherwise(0),
        "hops": when(page == from_page, next_page_hops + self_hops).otherwise(0),
    }


def _get_day_boundary_views(
    spans_df: DataFrame, first_second_col: str, first_page_col: str
) -> DataFrame:
    """Return the first and last view per session day, given the first and last view per span."""
    first_view = struct(
        col(first_second_col).alias("second"), col(first_page_col).alias("page_id")
    )
    return spans_df.groupBy(
        period_index("second", DAY_S).alias("day"), "session_id"
    ).agg(
        F.min(first_view).alias("first"),
        F.max(struct("second", "page_id")).alias("last"),
    )


def _sum_views_and_hops(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_RATE_KEY).agg(
        F.sum("views").alias("views"), F.sum("hops").alias("hops")
    )
