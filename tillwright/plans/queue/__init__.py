"""Plans for processing and monitoring the report request queue."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwright.analytics import queue
from tillwright.operators import delivery, requests
from tillwright.operators.selection import Scope
from tillwright.plans import RUN_TIME
from tillwright.schemas import STORE_DAY_KEY
from tillwright.session import create_scratch_folder
from tillwright.sources.inputs import InputTables
from tillwright.sources.named_files import with_file_text


def oldest_requests(spark: SparkSession, folder: str, count: int = 100) -> DataFrame:
    """Return the ``count`` oldest pending requests."""
    return requests.get_oldest_requests(
        InputTables(spark, folder).read("report_requests"), count
    )


def queue_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the queue's hourly arrivals, starts, backlog and maximum wait time."""
    return queue.queue_backlog(InputTables(spark, folder).read("report_requests"))


def request_step_timings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the duration of each logged report step."""
    return queue.request_step_timings(
        InputTables(spark, folder).read("report_requests")
    )
