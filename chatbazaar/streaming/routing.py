"""Route a stream of extract lines into one typed table per resource."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatbazaar.operators.frames import union_with_tag
from chatbazaar.schemas import RESOURCES, Table
from chatbazaar.sources.lines import (
    REJECTED,
    route_lines,
    split_routed,
    with_line_numbers,
)
from chatbazaar.stores import Append, Store, read_or_empty
from chatbazaar.streaming.runtime import MicroBatch, Sink, start


def route_envelopes(lines: DataFrame, sink: Sink) -> StreamingQuery:
    """Append each line to its resource's table or to `rejected`, and record per-batch metrics."""

    def route_batch(batch_df: DataFrame) -> DataFrame:
        return route_lines(with_line_numbers(batch_df))

    def process_batch(batch: MicroBatch) -> None:
        tables = split_routed(batch.rows)
        # The first batch creates every table. Later batches skip tables with no new rows.
        if batch.number > 0:
            destinations = batch.rows.select("destination").distinct().take(len(tables))
            tables = {name: tables[name] for (name,) in destinations}
        writes = [Append(*table) for table in tables.items()]
        batch.publish(sink.store, writes, rejected=F.col("destination") == REJECTED)

    return start(
        lines, sink, process_batch, prepare=route_batch, partition_by="destination"
    )


def routing_totals(store: Store) -> DataFrame:
    """Return the line count and line number range for each destination."""
    lines_by_destination = {
        name: read_or_empty(store, Table(name, (), {"line_no": "bigint"})).select(
            "line_no"
        )
        for name in (*RESOURCES, REJECTED)
    }
    return (
        union_with_tag("destination", lines_by_destination)
        .groupBy("destination")
        .agg(
            F.count("*").alias("lines"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
    )
