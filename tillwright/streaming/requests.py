"""Process report requests incrementally as they arrive."""

from pyspark.sql import DataFrame

from tillwright.jobs.reports import ReportRun
from tillwright.operators.delivery import requested_reports
from tillwright.operators.requests import waiting, with_business_date
from tillwright.operators.selection import Scope
from tillwright.schemas import STORE_DAY_KEY
from tillwright.sources.table import Table
from tillwright.streaming.runner import ChangeSet, IncrementalMergeStream, run_streams


def incremental_reports(run: ReportRun, output: str) -> Table:
    """Generate reports for pending requests not processed by an earlier run and append them to ``requested_reports``.

    Only the store-days referenced by new requests are read, and progress is tracked by the checkpoint instead of
    status updates. Each request is processed once: if its drawer has no rows at that time, it produces no output.
    """
    requests_df = waiting(run.inputs.stream("report_requests")).select(
        "request_id", "store", "dt_text", "ws", "report_type"
    )

    def build_changes(batch_df: DataFrame) -> ChangeSet:
        store_days = Scope(with_business_date(batch_df).select(*STORE_DAY_KEY))
        return ChangeSet(
            requested_reports(
                batch_df, run.documents(store_days.keep(run.ledger())), run.style
            )
        )

    stream = IncrementalMergeStream(
        requests_df, output, "requested_reports", (), build_changes
    )
    run_streams(stream)
    return stream.table
