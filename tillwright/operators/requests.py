"""Order the report request queue, match requests to drawers and mark them as completed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwright.functions.dates import parse_business_date
from tillwright.functions.frames import join_lookup
from tillwright.functions.sql import exprs, case_when_label, literal
from tillwright.operators.ordering import with_position
from tillwright.operators.receipts import with_layout
from tillwright.schemas import DRAWER_KEY

QUEUE_ORDER = ("submitted_at", "request_id")

# A request without a workstation produces a receipt for each drawer of its store-day, regardless of report type.
OUTPUT_KIND = case_when_label(
    {
        "receipt": "ws IS NULL OR report_type = 'Receipt'",
        "report": "report_type = 'Report'",
    }
)

# Workers log one line per step, formatted as '{step} at yyyy-MM-dd HH:mm:ss +HHMM'.
LOGGED_STEPS = ("start", "reading start", "finished")
_LOG_LINE_PATTERN = r"(?s)\A.+ at \d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4}\z"
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss +HHMM")


def with_business_date(requests: DataFrame) -> DataFrame:
    """Add ``dt``, the date parsed from ``dt_text``; null if it cannot be parsed."""
    return requests.select("*", *exprs(dt=parse_business_date("dt_text")))


def waiting(requests: DataFrame) -> DataFrame:
    """Return the requests that no worker has claimed yet."""
    return requests.where("status = 'waiting'")


def get_oldest_requests(requests: DataFrame, limit: int = 100) -> DataFrame:
    """Return the oldest ``limit`` waiting requests. Each task emits only its local top ``limit`` rows."""
    oldest_df = waiting(requests).orderBy(*QUEUE_ORDER).limit(limit)
    position_expr = f"row_number() OVER (ORDER BY {', '.join(QUEUE_ORDER)}) AS position"
    return oldest_df.selectExpr(
        position_expr,
        "request_id",
        "store",
        "dt_text",
        "ws",
        "report_type",
        "submitted_at",
    )


def get_queue_positions(requests: DataFrame) -> DataFrame:
    """Return ``request_id`` and queue ``position`` for all given requests. Scales to queues of any size."""
    return with_position(requests.select(*QUEUE_ORDER), QUEUE_ORDER).select(
        "request_id", "position"
    )


def mark_completed(
    queue: DataFrame, results: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the queue with the requests in ``results`` marked completed at ``run_time`` and their steps logged.

    ``results`` has one row per ``request_id`` and may include its ``position`` in the run. Requests that are
    already completed are not updated, so the merge is idempotent.
    """
    null_position = "CAST(NULL AS BIGINT)"
    if "position" not in queue.columns:
        queue = queue.select("*", *exprs(position=null_position))
    processed_df = results.select(
        "request_id",
        *exprs(
            served="true",
            served_as="position" if "position" in results.columns else null_position,
        ),
    )
    log_text = "".join(
        f"\r\n{step} at {run_time:%Y-%m-%d %H:%M:%S} +0000" for step in LOGGED_STEPS
    )
    updates = {
        "position": "served_as",
        "status": "'completed'",
        "run_at": literal(run_time),
        "completed_at": literal(run_time),
        "run_log": f"concat(run_log, {literal(log_text)})",
    }
    needs_update = "served AND status IS DISTINCT FROM 'completed'"
    columns = {
        name: (
            f"IF({needs_update}, {updates[name]}, {name})" if name in updates else name
        )
        for name in queue.columns
    }
    return queue.join(processed_df, "request_id", "left").select(*exprs(**columns))


def parse_logged_steps(log_col: str) -> str:
    """Build SQL that parses the well-formed lines of a run log, in order, into ``step`` and ``stamp`` (timestamp text)."""
    lines = rf"filter(split({log_col}, '\r\n'), line -> line RLIKE {literal(_LOG_LINE_PATTERN)})"
    step = f"left(line, length(line) - {len(' at ') + _TIMESTAMP_LENGTH})"
    return f"transform({lines}, line -> named_struct('step', {step}, 'stamp', right(line, {_TIMESTAMP_LENGTH})))"


def parse_last_step(log_col: str) -> str:
    """Build SQL that extracts the last logged step; null if there is none."""
    return f"try_element_at({parse_logged_steps(log_col)}, -1).step"


def join_requests_to_drawers(requests: DataFrame, drawers: DataFrame) -> DataFrame:
    """Return one row per request and matching drawer, with ``request_id``, output ``kind`` and the drawer's columns.

    Each drawer is exploded into two rows, one keyed by its workstation and one by null, so a single equi-join
    handles both drawer and store-day requests and ``requests`` can be a streaming DataFrame.
    """
    request_keys_df = requests.select(
        "request_id",
        *exprs(
            kind=OUTPUT_KIND,
            asked_store="store",
            asked_dt=parse_business_date("dt_text"),
            asked_ws="ws",
        ),
    )
    exploded_df = drawers.selectExpr("*", "explode(array(ws, NULL)) AS offered_as")
    join_condition = expr(
        "asked_store = store AND asked_dt = dt AND asked_ws <=> offered_as"
    )
    return (
        request_keys_df.where("kind IS NOT NULL")
        .join(exploded_df, join_condition)
        .select("request_id", "kind", *drawers.columns)
    )


def with_outcome(
    requests: DataFrame, drawers: DataFrame, store_layouts: DataFrame | None = None
) -> DataFrame:
    """Add ``outcome`` (``written`` or a failure reason) to drawer requests or, without ``ws``, store-day requests.

    Pass ``store_layouts`` if the output requires the store to have a layout.
    """
    join_key = [column for column in DRAWER_KEY if column in requests.columns]
    joined_df = join_lookup(
        requests,
        drawers.select(*join_key).distinct().selectExpr("*", "true AS has_data"),
        join_key,
        "left",
    )
    error_conditions = {
        "bad_request": "store IS NULL OR dt IS NULL",
        "no_data": "has_data IS NULL",
    }
    if store_layouts is not None:
        joined_df = with_layout(joined_df, store_layouts, "left")
        error_conditions["no_layout"] = "layout IS NULL"
    return joined_df.select(
        *requests.columns,
        *exprs(outcome=case_when_label(error_conditions, otherwise="written")),
    )
