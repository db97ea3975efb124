"""Taint analysis that traces tokens forward in time from flagged accounts."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, lit

from chaintally.graph.model import sending_along
from chaintally.ledger.events import CHAIN_ORDER, get_payments
from chaintally.ledger.labels import get_addresses_in_categories, get_service_addresses
from chaintally.operators.joins import join_dimension
from chaintally.operators.keyed import union_by_name
from chaintally.operators.ordering import with_increasing_id
from chaintally.operators.running import accumulate, highest, last_non_null
from chaintally.operators.staging import Staged, stage

HOPS_PER_PASS = 5


def trace_flagged_funds(
    events: DataFrame, labels: DataFrame, category: str = "scam"
) -> DataFrame:
    """Return each recipient's first tainted transfer, tainted transfer count and tainted value.

    A transfer is tainted if its sender is flagged or previously received a tainted transfer.
    Services can receive taint but do not propagate it.
    """
    payments = get_payments(events).selectExpr(
        "sender AS src", "receiver AS dst", "value", *CHAIN_ORDER
    )
    non_service_payments = join_dimension(
        payments,
        stage(get_service_addresses(labels)).renamed(address="src"),
        ["src"],
        "left_anti",
    )
    edges = stage(
        with_increasing_id(stage(non_service_payments).frame, CHAIN_ORDER, "moment")
    )
    flagged = get_addresses_in_categories(labels, category).selectExpr(
        "address AS src", "-1L AS since"
    )
    tainted = compute_earliest_arrivals(edges, flagged)
    return (
        join_dimension(edges, tainted, ["src"], "inner")
        .filter("moment > since")
        .groupBy(expr("dst AS address"))
        .agg(
            expr("min_by(id, moment) AS first_event_id"),
            expr("min(block_number) AS first_block"),
            expr("count(1) AS tainted_transfers"),
            expr("sum(value) AS tainted_value"),
        )
    )


def compute_earliest_arrivals(edges: Staged, starts: DataFrame) -> Staged:
    """Compute the earliest arrival time (``since``) for each reachable ``src``.

    A path leaves a node in ``starts`` after its ``since`` and follows edges of increasing
    ``moment``. Edges to an account with no later outgoing payment cannot be extended, so they are
    traversed only once, at the end. Each iteration over the remaining edges adds shortcuts twice as
    long as the previous iteration's.
    """
    last_payments = stage(
        edges.frame.groupBy(expr("src AS dst")).agg(expr("max(moment) AS active_until"))
    )
    non_terminal_edges = last_payments.replaced_by(
        join_dimension(edges, last_payments, ["dst"], "inner").filter(
            "moment < active_until"
        )
    )
    # Self-loops carry forward the results of earlier hops, so each iteration is a single chain of
    # joins in which no hop is read twice.
    self_loops = non_terminal_edges.frame.selectExpr("dst AS src", "dst").distinct()
    direct_edges = non_terminal_edges.frame.selectExpr(
        "src", "moment", "dst", "moment AS arrival"
    )
    steps = stage(union_by_name(direct_edges, self_loops))
    shortcut_levels = _build_shortcut_edges(non_terminal_edges)
    state = stage(starts.withColumn("fell", lit(True)), fell=count_if("fell"))
    while (state := _spread(state, steps, last_payments.rows)).measures["fell"]:
        if shortcuts := next(shortcut_levels, None):
            steps = Staged(
                union_by_name(steps.frame, shortcuts.frame), steps.rows + shortcuts.rows
            )
    last_hops = join_dimension(edges, state, ["src"], "inner").filter("moment > since")
    arrivals = union_by_name(
        state.frame, last_hops.selectExpr("dst AS src", "moment AS since")
    )
    return state.replaced_by(arrivals.groupBy("src").agg(expr("min(since) AS since")))


def _spread(state: Staged, steps: Staged, payers: int) -> Staged:
    """Propagate ``HOPS_PER_PASS`` hops from accounts whose arrival time just decreased (``fell``)."""
    receiver = expr("dst AS src")
    arrival = expr("min(coalesce(arrival, since)) AS since")
    with sending_along(steps, max(payers, state.rows)) as join_edges:
        frontier = state.frame.filter("fell").drop("fell")
        for _ in range(HOPS_PER_PASS):
            valid_edges = join_edges(frontier).filter(
                "moment IS NULL OR moment > since"
            )
            frontier = valid_edges.groupBy(receiver).agg(arrival)
        previous_arrivals = state.frame.selectExpr("src", "since", "since AS former")
        candidates = union_by_name(previous_arrivals, frontier).groupBy("src")
        earliest_arrivals = candidates.agg(
            expr("min(since) AS since"), expr("NOT min(since) <=> min(former) AS fell")
        )
        return state.replaced_by(earliest_arrivals, fell=count_if("fell"))


def _build_shortcut_edges(edges: Staged) -> Iterator[Staged]:
    """Yield shortcut edges for paths of length 2, 4, 8... These do not change reachability.

    Laundering can move funds through a chain of thousands of accounts. Paths are built backwards,
    from each outgoing payment to an earlier incoming one, so they cover all branches at once and
    cannot be diverted by side payments. One set uses the latest incoming payment, another the
    largest.
    """
    account_transfers = edges.frame.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (account, other, pays)",
        "block_number",
        "moment",
        "value",
    )
    incoming = expr("if(pays, NULL, struct(value, moment, other))")
    with_funding = accumulate(
        account_transfers,
        ["account"],
        ["block_number", "moment"],
        last=last_non_null(incoming),
        top=highest(incoming),
    )
    shortcuts = stage(
        with_funding.filter("pays AND last IS NOT NULL")
        .selectExpr(
            "other AS dst",
            "moment AS arrival",
            "posexplode(array(last, top)) (rule, by)",
        )
        .selectExpr("rule", "by.other AS src", "by.moment", "dst", "arrival")
    )
    while shortcuts.rows:
        yield shortcuts.select("src", "moment", "dst", "arrival")
        path_prefixes = shortcuts.select("rule", "src", "moment", "arrival AS via")
        path_suffixes = shortcuts.select("rule", "moment AS via", "dst", "arrival")
        shortcuts = stage(
            join_dimension(path_suffixes, path_prefixes, ["rule", "via"], "inner").drop(
                "via"
            )
        )
