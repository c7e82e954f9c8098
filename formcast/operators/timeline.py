"""Skew-tolerant window calculations over each entity's ordered rows.

A standard window processes all rows of an entity in one task. This is the cheapest plan, and
:class:`Timeline` uses it when histories are known to be short. Otherwise it splits each history into
segments, processes them in parallel, and passes only boundary rows or totals between segments.
Both plans give the same result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from formcast.functions.scalars import add_present

SEGMENT_ROWS = 65_536

# A weight of 2^-100 is far below double precision, while 2^100 is well short of overflow.
_LOOKBACK_HALFLIVES = 100

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def earlier(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_segmented_window(
    df: DataFrame,
    entity_cols: Sequence[str],
    segment_col: str,
    sort_cols: Sequence[str],
    build_columns: WindowColumns,
    behind: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Add window columns that read at most ``behind`` preceding and ``ahead`` following rows.

    ``segment_col`` splits each entity's ordered rows into contiguous segments. Most rows are
    computed within their segment. Rows whose frame crosses a segment boundary are computed in a
    second window over only the boundary rows.
    """
    segment_window = Window.partitionBy(*entity_cols, segment_col).orderBy(*sort_cols)
    unbounded_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_num = F.row_number().over(segment_window)
    numbered_df = df.withColumns(
        {
            "_before": row_num - 1,
            "_after": F.count("*").over(unbounded_window) - row_num,
        }
    )
    is_interior = (F.col("_before") >= behind) & (F.col("_after") >= ahead)
    boundary_df = numbered_df.filter(F.least("_before", "_after") < behind + ahead)
    interior_result = numbered_df.withColumns(build_columns(segment_window)).filter(
        is_interior
    )
    boundary_result = boundary_df.withColumns(
        build_columns(Window.partitionBy(*entity_cols).orderBy(*sort_cols))
    )
    return interior_result.unionByName(boundary_result.filter(~is_interior)).drop(
        "_before", "_after"
    )


@dataclass(frozen=True)
class Timeline:
    """Window operations per ``entity``, ordered by an integer column that is unique within it.

    ``longest`` is an upper bound on the rows per entity, and ``span`` is the maximum number of rows
    per window partition. Frames are row-based, so gaps in ``order`` do not affect them.
    """

    entity: str
    order: str
    longest: float = math.inf
    span: float = SEGMENT_ROWS

    def measured(self, df: DataFrame) -> "Timeline":
        """Return a copy with ``longest`` derived from the range of the order column in ``df``."""
        min_order, max_order = df.agg(F.min(self.order), F.max(self.order)).first()
        return replace(
            self, longest=0 if min_order is None else max_order - min_order + 1
        )

    def with_neighbours(
        self,
        df: DataFrame,
        build_columns: WindowColumns,
        behind: int = 0,
        ahead: int = 0,
    ) -> DataFrame:
        """Add window columns that read at most ``behind`` preceding and ``ahead`` following rows."""
        if not self._segmented:
            return df.withColumns(build_columns(self._window))
        return with_segmented_window(
            self._cut(df),
            [self.entity],
            "_segment",
            [self.order],
            build_columns,
            behind,
            ahead,
        ).drop("_segment")

    def with_running_sums(
        self, df: DataFrame, columns: Mapping[str, Column]
    ) -> DataFrame:
        """Add each column's inclusive running sum, which is null until its first non-null value."""
        window = cumulative_window(self._window)
        running_sums = {
            name: F.sum(expr).over(window) for name, expr in columns.items()
        }
        if not self._segmented:
            return df.withColumns(running_sums)
        carry_aggs = {
            name: F.sum(F.sum(expr)).over(earlier(self._segments))
            for name, expr in columns.items()
        }
        totals = {
            name: add_present(running_sums[name], F.col("_carry")[name])
            for name in columns
        }
        return self._with_carry(df, carry_aggs, totals)

    def with_least(self, df: DataFrame, output_col: str, input_col: str) -> DataFrame:
        """Add the per-entity minimum of ``input_col`` as ``output_col``."""
        entity_window = Window.partitionBy(self.entity)
        if not self._segmented:
            return df.withColumn(output_col, F.min(input_col).over(entity_window))
        carry_aggs = {output_col: F.min(F.min(input_col)).over(entity_window)}
        return self._with_carry(
            df, carry_aggs, {output_col: F.col("_carry")[output_col]}
        )

    def with_ewma(
        self, df: DataFrame, columns: Mapping[str, str], halflife: float
    ) -> DataFrame:
        """Add exponentially weighted moving averages, with weight ``0.5^(d/halflife)`` at lag ``d``.

        A null repeats the previous result but still decays earlier values. The average is a ratio
        of two running sums whose weights grow instead of decaying. Weights reset in each segment to
        avoid overflow, and segments are long enough that only the previous one affects the result.
        """
        if halflife <= 0:
            raise ValueError("halflife must be positive")
        span = math.ceil(_LOOKBACK_HALFLIVES * halflife)
        step_timeline = Timeline(self.entity, "_step", self.longest, span)
        df = self.with_running_sums(df, {"_step": F.lit(1)})
        df = df.withColumn("_step", F.col("_step") - 1)
        df = df.withColumn("_weight", F.pow(2.0, F.col("_step") % span / halflife))
        # Avoid an extra sort: Spark cannot infer that ``_step`` increases with the order column.
        weight = F.col("_weight")
        window = cumulative_window((step_timeline if self._segmented else self)._window)
        sums = {
            name: (
                F.sum(weight * F.col(input_col)),
                F.sum(F.when(F.col(input_col).isNotNull(), weight)),
            )
            for name, input_col in columns.items()
        }
        if step_timeline._segmented:
            smoothed_df = step_timeline._with_segmented_ratios(
                df, sums, decay=0.5 ** (span / halflife)
            )
        else:
            smoothed_df = df.withColumns(
                {
                    name: numerator.over(window) / denominator.over(window)
                    for name, (numerator, denominator) in sums.items()
                }
            )
        return smoothed_df.drop("_step", "_weight")

    def _with_segmented_ratios(
        self, df: DataFrame, sums: Mapping[str, tuple[Column, Column]], decay: float
    ) -> DataFrame:
        """Add ratios of running sums, seeded with the previous segment's totals times ``decay``."""
        window = cumulative_window(self._window)
        carry_aggs, ratios = {}, {}
        for name, (numerator, denominator) in sums.items():
            prev_numerator = F.lag(numerator).over(self._segments) * decay
            prev_denominator = F.lag(denominator).over(self._segments) * decay
            closing_ratio = F.when(
                denominator.isNotNull(),
                add_present(numerator, prev_numerator)
                / add_present(denominator, prev_denominator),
            )
            carry_aggs[name] = F.struct(
                prev_numerator.alias("top"),
                prev_denominator.alias("bottom"),
                closing_ratio.alias("closing"),
            )
            carry = F.col("_carry")[name]
            ratio = add_present(numerator.over(window), carry["top"]) / add_present(
                denominator.over(window), carry["bottom"]
            )
            ratios[name] = F.when(
                denominator.over(window).isNotNull(), ratio
            ).otherwise(carry["opening"])

        def with_opening_ratios(summary_df: DataFrame) -> DataFrame:
            carry = F.col("_carry")
            for name in sums:
                closing_ratio = F.last(
                    F.col("_carry")[name]["closing"], ignorenulls=True
                )
                carry = carry.withField(
                    f"`{name}`.opening", closing_ratio.over(earlier(self._segments))
                )
            return summary_df.withColumn("_carry", carry)

        return self._with_carry(df, carry_aggs, ratios, with_opening_ratios)

    def _with_carry(
        self,
        df: DataFrame,
        carry_aggs: Mapping[str, Column],
        columns: Mapping[str, Column],
        transform_summary: Callable[
            [DataFrame], DataFrame
        ] = lambda summary_df: summary_df,
    ) -> DataFrame:
        """Add ``columns``, which can read the per-segment ``carry_aggs`` from the ``_carry`` struct."""
        df = self._cut(df)
        keys = [self.entity, "_segment"]
        carry_struct = F.struct(
            *[expr.alias(name) for name, expr in carry_aggs.items()]
        )
        summary_df = transform_summary(
            df.groupBy(*keys).agg(carry_struct.alias("_carry"))
        )
        return df.join(summary_df, keys).withColumns(columns).drop("_segment", "_carry")

    def _cut(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_segment", F.floor(F.col(self.order) / self.span))

    @property
    def _segmented(self) -> bool:
        return self.longest > self.span

    @property
    def _window(self) -> WindowSpec:
        keys = [self.entity, "_segment"] if self._segmented else [self.entity]
        return Window.partitionBy(*keys).orderBy(self.order)

    @property
    def _segments(self) -> WindowSpec:
        return Window.partitionBy(self.entity).orderBy("_segment")
