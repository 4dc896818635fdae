"""Stream-stream join of order lines to order headers.

Spark's stateful join fixes its partitioning on the first run and cannot split a key, so a hot order
key on either side would permanently bottleneck one task. Instead, the join state is buffered in
logs alongside the output table, and each micro-batch runs a regular batch join, which Spark can
size and split using runtime statistics.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit
from pyspark.sql.streaming import DataStreamWriter

from tallyveil.errors import LateDataError
from tallyveil.functions.dates import epoch_micros
from tallyveil.incremental.appends import PART, append_rows
from tallyveil.incremental.batch_log import BatchLog
from tallyveil.models import staging
from tallyveil.operators.frames import labelled, union_all
from tallyveil.operators.joins import skew_join
from tallyveil.operators.keys import KeySet
from tallyveil.sources.tables import LOADED_AT
from tallyveil.storage.annotations import Annotations
from tallyveil.storage.scratch import materialize
from tallyveil.storage.target import Target
from tallyveil.streaming.feeds import BATCH_ID, is_new_batch, idempotent_batch_writer

TABLE = "matched_lines"
LATE_HEADERS = "late_order_headers"

# Timestamps are in microseconds since the Unix epoch.
_MICROSECOND = timedelta(microseconds=1)
_MATCH_LOOKBACK_MICROS = timedelta(days=60) // _MICROSECOND
_MATCH_LOOKAHEAD_MICROS = timedelta(days=2) // _MICROSECOND
_DAWN, _END = -(2**62), 2**62

_LINE_COLUMNS = ("order_key", "line_number", "line_loaded_at", "net_amount")
_HEADER_COLUMNS = ("order_key", "customer_key", "order_loaded_at")
_MATCHED_LINES_ANNOTATIONS = Annotations(
    "Order lines with each header that came in time, or alone if none did."
)
_LATE_HEADERS_ANNOTATIONS = Annotations(
    "Headers that came after lines that they might match had stopped waiting."
)


@dataclass(frozen=True)
class _WatermarkState:
    """Each stream's latest load time, and the watermark (``closed``) for late headers."""

    lines: int = _DAWN
    headers: int = _DAWN
    closed: int = _DAWN

    @classmethod
    def of(cls, target: Target) -> _WatermarkState:
        return cls(**target.properties(TABLE).get("clock", {}))


def match_lines(
    lines: DataFrame,
    orders: DataFrame,
    target: Target,
    watermark_delay: timedelta = timedelta(days=1),
    stop_if_late: bool = True,
) -> DataStreamWriter:
    """Left join each line to its order's headers loaded from 60 days before it to 2 days after it.

    An unmatched line is appended with null header columns once both streams are ``watermark_delay``
    past its join window. Lines can arrive arbitrarily late and still match their headers. A header
    older than the watermark may have missed lines, so it is recorded in the quarantine table
    ``LATE_HEADERS``. If ``stop_if_late`` is set, the stream then fails with ``LateDataError`` and
    resumes when restarted.
    """
    line_stream = staging.LINES.stage(lines, f"{LOADED_AT} AS line_loaded_at").select(
        *_LINE_COLUMNS, epoch_micros("line_loaded_at").alias("line_time")
    )
    header_stream = staging.ORDERS.stage(
        orders, f"{LOADED_AT} AS order_loaded_at"
    ).select(*_HEADER_COLUMNS, epoch_micros("order_loaded_at").alias("header_time"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, "arrived")
        prev_state = _WatermarkState.of(target)
        is_late = col("header_time") < prev_state.closed
        min_line_time, max_line_time, max_header_time, late_count = batch_df.agg(
            least(F.min("line_time"), lit(prev_state.closed - _MATCH_LOOKAHEAD_MICROS)),
            greatest(F.max("line_time"), lit(prev_state.lines)),
            greatest(F.max("header_time"), lit(prev_state.headers)),
            count_if(is_late),
        ).first()
        watermark = max(
            prev_state.closed,
            min(max_line_time, max_header_time) - watermark_delay // _MICROSECOND,
        )
        progress = {BATCH_ID: batch_id}
        if late_count and is_new_batch(
            quarantine := target.area("quarantine"), LATE_HEADERS, batch_id
        ):
            append_rows(
                quarantine,
                LATE_HEADERS,
                batch_df.filter(is_late).select(*_HEADER_COLUMNS),
                _LATE_HEADERS_ANNOTATIONS,
                progress,
            )
        _append_join_results(
            target,
            batch_df.filter("is_line").select(*_LINE_COLUMNS, "line_time"),
            batch_df.filter("NOT is_line").select(*_HEADER_COLUMNS, "header_time"),
            min_line_time,
            _WatermarkState(max_line_time, max_header_time, watermark),
            progress,
        )
        if late_count and stop_if_late:
            raise LateDataError(
                f"{late_count} headers came too far out of order; see {LATE_HEADERS}"
            )

    combined_stream = labelled(line_stream, is_line=True).unionByName(
        labelled(header_stream, is_line=False), allowMissingColumns=True
    )
    return idempotent_batch_writer(combined_stream, target, TABLE, process_batch)


def flush_pending_lines(target: Target) -> None:
    """Mark the header stream as complete and append the remaining unmatched lines."""
    target.version(TABLE)
    state = _WatermarkState.of(target)
    empty_lines, empty_headers = (log.read().limit(0) for log in _logs(target, state))
    _append_join_results(
        target,
        empty_lines,
        empty_headers,
        state.closed - _MATCH_LOOKAHEAD_MICROS,
        replace(state, closed=_END),
        {},
    )


def matched_lines(target: Target) -> DataFrame:
    return target.read(TABLE).drop(PART)


def _append_join_results(
    target: Target,
    new_lines: DataFrame,
    new_headers: DataFrame,
    min_line_time: int,
    clock: _WatermarkState,
    progress: Mapping[str, int],
) -> None:
    """Append matches involving a new row, and unmatched lines whose join window has expired."""
    prev_state = _WatermarkState.of(target)
    line_log, header_log = _logs(target, clock)
    buffered_lines = line_log.read_like(new_lines).filter(
        col("line_time") >= prev_state.closed - _MATCH_LOOKAHEAD_MICROS
    )
    buffered_headers = header_log.read_like(new_headers).filter(
        col("header_time") >= min_line_time - _MATCH_LOOKBACK_MICROS
    )
    is_window_open = coalesce(
        col("line_time") >= clock.closed - _MATCH_LOOKAHEAD_MICROS, lit(False)
    )
    expired_lines = buffered_lines.unionByName(new_lines).filter(~is_window_open)
    affected_keys = KeySet(
        union_all(
            df.select("order_key") for df in (new_lines, new_headers, expired_lines)
        ),
        "order_key",
    )

    def build_join_input(
        buffered_df: DataFrame, new_df: DataFrame, is_new_col: str
    ) -> DataFrame:
        return labelled(affected_keys.select(buffered_df), **{is_new_col: False}).union(
            labelled(new_df, **{is_new_col: True})
        )

    lines = build_join_input(buffered_lines, new_lines, "new_line")
    headers = build_join_input(buffered_headers, new_headers, "new_header")
    in_window = (col("header_time") - col("line_time")).between(
        -_MATCH_LOOKBACK_MICROS, _MATCH_LOOKAHEAD_MICROS
    )
    is_new_match = in_window & (col("new_line") | col("new_header"))
    matched_df = skew_join(lines, headers, "order_key", condition=is_new_match).select(
        *_LINE_COLUMNS, *_HEADER_COLUMNS[1:]
    )
    unmatched_df = skew_join(
        expired_lines, headers, "order_key", "left_anti", in_window
    ).select(*_LINE_COLUMNS)

    line_log.append(new_lines.filter(is_window_open))
    header_log.append(new_headers)
    properties = {
        **progress,
        "clock": asdict(clock),
        **line_log.properties,
        **header_log.properties,
    }
    append_rows(
        target,
        TABLE,
        matched_df.unionByName(unmatched_df, allowMissingColumns=True),
        _MATCHED_LINES_ANNOTATIONS,
        properties,
    )


def _logs(target: Target, clock: _WatermarkState) -> tuple[BatchLog, BatchLog]:
    def drop_expired_lines(lines: DataFrame) -> DataFrame:
        return lines.filter(col("line_time") >= clock.closed - _MATCH_LOOKAHEAD_MICROS)

    return (
        BatchLog(target, TABLE, "waiting_lines", "line_time", drop_expired_lines),
        BatchLog(target, TABLE, "headers", "header_time"),
    )
