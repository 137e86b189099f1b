"""Render the output for each request: a text receipt or the JSON document used to generate the full report."""

from pyspark.sql import DataFrame

from tillwright.functions.frames import join_lookup
from tillwright.functions.sql import exprs, named_struct
from tillwright.operators.conventions import CURRENT_STYLE, ReportStyle
from tillwright.operators.formatting import format_documents
from tillwright.operators.receipts import RECEIPT_FILE, text_body, with_layout, xml_body
from tillwright.operators.requests import QUEUE_ORDER, join_requests_to_drawers
from tillwright.operators.snapshots import REPORT_FILE, build_json_body
from tillwright.schemas import DRAWER_KEY, STORE_DAY_KEY


def requested_reports(
    requests: DataFrame, documents: DataFrame, style: ReportStyle = CURRENT_STYLE
) -> DataFrame:
    """Render one output per request and matching drawer. ``requests`` may be a batch or streaming DataFrame.

    Formatting and rendering run after the join to avoid processing documents that were not requested.
    """
    formatted = format_documents(join_requests_to_drawers(requests, documents), style)
    output_cols = exprs(
        file_name=f"IF(kind = 'receipt', {RECEIPT_FILE}, {REPORT_FILE})",
        net_sales="net_sales",
        body=f"IF(kind = 'receipt', {text_body()}, {build_json_body(formatted)})",
    )
    return formatted.select("request_id", *DRAWER_KEY, "kind", *output_cols)


def build_receipt_files(
    requests: DataFrame,
    documents: DataFrame,
    layouts: DataFrame,
    style: ReportStyle = CURRENT_STYLE,
) -> DataFrame:
    """Render one receipt per requested file name, using the last request in queue order.

    ``requests`` must be receipt requests with a business date. They are pre-aggregated to a count and the last
    request, so each drawer joins to at most two rows.
    """
    last_request = f"max(struct({', '.join(QUEUE_ORDER)}))"
    request_stats = requests.groupBy(*DRAWER_KEY).agg(
        *exprs(asks=named_struct(last=last_request, n="count(*)"))
    )
    drawer_requests = with_layout(
        request_stats.where("ws IS NOT NULL"), layouts
    ).withColumnRenamed("asks", "own")
    store_day_requests = request_stats.where("ws IS NULL").selectExpr(
        *STORE_DAY_KEY, "asks AS whole_day"
    )
    joined = join_lookup(
        documents.join(drawer_requests, list(DRAWER_KEY), "left"),
        store_day_requests,
        STORE_DAY_KEY,
        "left",
    )
    request_cols = exprs(
        file_name=RECEIPT_FILE,
        last="greatest(own.last, whole_day.last)",
        requests="coalesce(own.n, 0) + coalesce(whole_day.n, 0)",
        layout="IF(whole_day IS NULL OR own.last > whole_day.last, layout, 'text')",
    )
    # Store and workstation codes may contain underscores and dates, so file names can collide across drawers.
    candidates = (
        joined.select(*documents.columns, *request_cols)
        .where("requests > 0")
        .selectExpr(
            "* EXCEPT (requests)",
            "sum(requests) OVER (PARTITION BY file_name) AS requests",
            "max(last) OVER (PARTITION BY file_name) AS very_last",
        )
    )
    formatted = format_documents(candidates.where("last = very_last"), style)
    xml = xml_body(spaced="layout = 'xml_spaced'")
    body = exprs(body=f"IF(layout = 'text', {text_body()}, {xml})")
    return formatted.select("file_name", "last.request_id", "requests", "layout", *body)
