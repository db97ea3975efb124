"""Run history for a store. Each run's metrics are committed atomically with its data changes."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from chaintally.operators.small import literal_table
from chaintally.sources.store import Snapshot, Transaction

RUNS = "runs"
MAX_RETAINED_RUNS = 100


def record_run(transaction: Transaction, job: str, **counts: int) -> None:
    """Append a job's counts to the run history, keeping the last ``MAX_RETAINED_RUNS`` runs.

    Older runs remain available in earlier versions of the store.
    """
    run = [transaction.version + 1, job, datetime.now(UTC).isoformat(), counts]
    transaction.marks[RUNS] = [*transaction.marks.get(RUNS, []), run][
        -MAX_RETAINED_RUNS:
    ]


def read_runs(snapshot: Snapshot) -> DataFrame:
    """Return each recorded run's committed ``version``, ``job``, ``finished_at`` and ``counts``."""
    runs = [
        (version, job, datetime.fromisoformat(finished_at), counts)
        for version, job, finished_at, counts in snapshot.marks.get(RUNS, [])
    ]
    schema = "version long, job string, finished_at timestamp, counts map<string, long>"
    return literal_table(snapshot.store.spark, runs, schema)
