"""Read text files as numbered lines and reassemble multiline CSV records, splitting each file across tasks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillstar.functions.csv_fields import (
    ends_inside_quotes,
    is_complete_record,
    strip_trailing_cr,
)
from tillstar.operators.joins import join_summary
from tillstar.sources.scratch import materialize

FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
FILE_PATH = "_metadata.file_path"


def read_lines(
    spark: SparkSession, path: str | os.PathLike, file_id: str = FILE_NAME
) -> DataFrame:
    """Read all lines under a path as `fichier`, `no_ligne` (1-based), `ligne` and any partition columns.

    Large files are read as parallel input splits. Each task numbers its own lines, and the line
    counts of the file's preceding splits provide the offset to file-level line numbers.
    """
    text_df = spark.read.text(os.fspath(path), lineSep="\n")
    position_exprs = (
        f"{file_id} AS fichier",
        "_metadata.file_block_start AS _split",
        "monotonically_increasing_id() AS _id",
    )
    # Materialize because the generated IDs are only consistent within a single scan of the files.
    lines_df = materialize(text_df.selectExpr(*position_exprs, "*"))
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("fichier").orderBy("_split")
    )
    offsets_df = (
        lines_df.groupBy("fichier", "_split")
        .agg(F.count("*").alias("lines"), F.max("_id").alias("last_id"))
        .select(
            "fichier", "_split", (cumulative_lines - F.col("last_id")).alias("_shift")
        )
    )
    joined_df = join_summary(lines_df, materialize(offsets_df), ["fichier", "_split"])
    return joined_df.selectExpr(
        "fichier", "_id + _shift AS no_ligne", "value AS ligne", *text_df.columns[1:]
    )


def join_quoted_lines(lines_df: DataFrame, block_lines: int = 10_000) -> DataFrame:
    """Merge each multiline record into a single row that keeps the number of its first line.

    Lines that do not form a correctly quoted record of at most `block_lines` lines remain separate
    rows, so a stray or unclosed quote invalidates only its own line.
    """
    other_columns = [
        name for name in lines_df.columns if name not in ("no_ligne", "ligne")
    ]
    records_df = (
        _with_record_starts(lines_df, block_lines)
        .groupBy(
            *other_columns,
            F.expr(
                f"if(no_ligne - _start < {block_lines}, _start, no_ligne) AS _start"
            ),
        )
        .agg(F.expr("sort_array(collect_list(struct(no_ligne, ligne))) AS _lines"))
        .withColumn("_joined", F.array_join("_lines.ligne", "\n"))
    )
    merged_record = F.expr("array(struct(_start AS no_ligne, _joined AS ligne))")
    output_rows = F.when(
        is_complete_record(strip_trailing_cr("_joined")), merged_record
    ).otherwise(F.col("_lines"))
    return records_df.select(*other_columns, F.inline(output_rows)).select(
        lines_df.columns
    )


def _with_record_starts(lines_df: DataFrame, block_lines: int) -> DataFrame:
    """Add `_start`, the first line number of the record that each line belongs to.

    Whether a line starts inside quotes depends on all preceding lines. Each block of lines is
    therefore evaluated for both initial states, outside (0) and inside (1) quotes. A second pass
    over one summary row per block then resolves the actual initial state.
    """
    continuation_expr = f"""concat('"', {strip_trailing_cr("ligne")})"""
    stays_in_quotes = ends_inside_quotes(continuation_expr)
    ends_record = is_complete_record(continuation_expr)
    opens_quote = ends_inside_quotes("ligne")
    transitions_df = lines_df.withColumns(
        {
            "_block": F.expr(f"no_ligne DIV {block_lines}"),
            "_restarts": ~stays_in_quotes & ~ends_record,
            "_after_0": opens_quote.cast("int"),
            "_after_1": (stays_in_quotes | ~ends_record & opens_quote).cast("int"),
        }
    )
    block_window = Window.partitionBy("fichier", "_block").orderBy("no_ligne")
    transitions_df = _accumulate_state_transitions(transitions_df, block_window)
    for state in (0, 1):
        starts_record = F.col("_restarts") | (
            F.lag(f"_after_{state}", default=state).over(block_window) == 0
        )
        transitions_df = transitions_df.withColumn("_begins", starts_record)
        transitions_df = transitions_df.withColumn(
            f"_start_{state}",
            F.expr("max(if(_begins, no_ligne, NULL))").over(block_window),
        )
    transitions_df = materialize(transitions_df)

    block_aggs = (
        F.max_by(name, "no_ligne").alias(name)
        for name in ("_after_0", "_after_1", "_start_0", "_start_1")
    )
    file_window = Window.partitionBy("fichier").orderBy("_block")
    record_start = F.expr("if(_entered = 1, _start_1, _start_0)")
    initial_states_df = (
        _accumulate_state_transitions(
            transitions_df.groupBy("fichier", "_block").agg(*block_aggs), file_window
        )
        .withColumn("_entered", F.lag("_after_0", default=0).over(file_window))
        .withColumn(
            "_earlier",
            F.max(record_start).over(
                file_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select("fichier", "_block", "_entered", "_earlier")
    )
    return transitions_df.join(initial_states_df, ["fichier", "_block"]).withColumn(
        "_start", F.coalesce(record_start, "_earlier")
    )


def _accumulate_state_transitions(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Compose state transitions cumulatively over `window`. Each preserves the state, flips it or sets a constant."""
    flip_counts_df = transitions_df.withColumn(
        "_swaps", F.expr("count_if(_after_0 > _after_1)").over(window)
    )
    last_reset = F.expr(
        "last(if(_after_0 = _after_1, _after_0 + _swaps, NULL), true)"
    ).over(window)
    end_states = {
        f"_after_{state}": (F.coalesce(last_reset, F.lit(state)) + F.col("_swaps")) % 2
        for state in (0, 1)
    }
    return flip_counts_df.withColumns(end_states).drop("_swaps")
