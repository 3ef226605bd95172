"""Histograms with equal-width bins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.sources.literals import create_literal_df


def compute_histograms(
    df: DataFrame,
    series_col: str,
    value_col: str,
    bounds: Mapping[str, tuple[float, float]],
    num_bins: int,
) -> DataFrame:
    """Count values per series and bin, including empty bins.

    `bounds` maps each series to its (min, max). Bins exclude their upper edge, except for the
    last one. Returns the series column, `bin`, `bin_start`, `bin_end` and `row_count`.
    """
    ranges = {name: (low, (high - low) or 1) for name, (low, high) in bounds.items()}
    all_bins = create_literal_df(
        df.sparkSession,
        [
            (
                name,
                index,
                low + width * index / num_bins,
                low + width * (index + 1) / num_bins,
            )
            for name, (low, width) in ranges.items()
            for index in range(num_bins)
        ],
        f"{series_col} string, bin int, bin_start double, bin_end double",
    )
    bin_position = F.lit(None).cast("double")
    for name, (low, width) in ranges.items():
        scaled = (F.col(value_col) - low) * num_bins / width
        bin_position = F.when(F.col(series_col) == name, scaled).otherwise(bin_position)
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(
            series_col,
            F.least(F.floor(bin_position), F.lit(num_bins - 1))
            .cast("int")
            .alias("bin"),
        )
        .agg(F.count("*").alias("row_count"))
    )
    return all_bins.join(counts, [series_col, "bin"], "left").fillna(0, ["row_count"])
